"""Census queries against independent DuckDB SQL over the same tables (including the odd copy)."""

import os

import pytest

from tabfit.plans import census, census_sql
from tests.oracle import compare, duck

KEYS = {
    "census_records": ["line_id"],
    "census_line_rejects": ["line_id"],
    "census_encoded": ["line_id"],
    "census_encoded_trimmed": ["line_id"],
    "census_split_counts": ["split"],
    "census_label_counts": ["split", "label"],
    "census_fallback_rates": ["field", "split"],
    "census_majority_baseline": ["majority_label"],
    "census_naive_bayes_fit": ["label", "feature"],
    "census_naive_bayes_predictions": ["line_id"],
    "census_naive_bayes_accuracy": ["rows"],
    "census_naive_bayes_confusion": ["label", "prediction"],
    "census_misclassified": ["line_id"],
    "census_feature_profile": ["split", "field"],
    "census_upload_quality": ["file_name", "reason"],
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(KEYS))
def test_census_query_matches_sql(spark, data_dir, folder, name):
    tables = os.path.join(data_dir, folder)
    got = [r.asDict() for r in getattr(census, name)(spark, tables).collect()]
    cols, want = duck(tables, census_sql.ORACLE_SQL[name])
    assert got and set(got[0]) == set(cols)
    assert compare(got, want, KEYS[name]) == []
