"""Song queries against independent DuckDB SQL over the same tables (including the odd copy)."""

import os

import pytest

from tabfit.plans import song, song_sql
from tests.oracle import compare, duck

KEYS = {
    "song_points": ["line_id"],
    "song_line_rejects": ["line_id"],
    "song_width_profile": ["width"],
    "song_year_counts": ["label"],
    "song_feature_moments": ["feature"],
    "song_label_correlations": ["feature"],
    "song_selected_features": ["feature"],
    "song_first_rows": ["line_id"],
    "song_split_assignment": ["line_id"],
    "song_split_counts": ["split"],
    "song_mean_baseline_mse": ["rows"],
    "song_upload_quality": ["file_name", "reason"],
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(KEYS))
def test_song_query_matches_sql(spark, data_dir, folder, name):
    tables = os.path.join(data_dir, folder)
    got = [r.asDict() for r in getattr(song, name)(spark, tables).collect()]
    cols, want = duck(tables, song_sql.ORACLE_SQL[name])
    assert got and set(got[0]) == set(cols)
    assert compare(got, want, KEYS[name]) == []
