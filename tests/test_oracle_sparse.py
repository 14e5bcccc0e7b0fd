"""LIBSVM and dense-vector queries against independent DuckDB SQL (including the odd copy)."""

import os

import pytest

from tabfit.plans import sparse, sparse_sql, vectors
from tests.oracle import compare, duck

KEYS = {
    "sparse_points": (sparse, ["line_id"]),
    "sparse_line_rejects": (sparse, ["line_id"]),
    "sparse_label_counts": (sparse, ["label"]),
    "sparse_width_profile": (sparse, ["points"]),
    "sparse_feature_moments": (sparse, ["feature"]),
    "sparse_upload_quality": (sparse, ["file_name", "reason"]),
    "dense_vectors": (vectors, ["line_id"]),
    "vector_line_rejects": (vectors, ["line_id"]),
    "vector_feature_moments": (vectors, ["feature"]),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(KEYS))
def test_query_matches_sql(spark, data_dir, folder, name):
    module, key = KEYS[name]
    tables = os.path.join(data_dir, folder)
    got = [r.asDict() for r in getattr(module, name)(spark, tables).collect()]
    cols, want = duck(tables, sparse_sql.ORACLE_SQL[name])
    assert got and set(got[0]) == set(cols)
    assert compare(got, want, key) == []
