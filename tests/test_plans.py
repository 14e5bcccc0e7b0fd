"""Physical-plan properties that matter at scale: column pruning, partial aggregation, no all-pairs joins."""

import os
import re

import pytest

from tabfit.plans import census, song, sparse, vectors


def _plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_points_scan_reads_only_needed_columns(spark, data_dir, capsys):
    tables = os.path.join(data_dir, "sf0.001")
    plan = _plan(song.song_points(spark, tables), capsys)
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan
    plan = _plan(song.song_year_counts(spark, tables), capsys)
    assert "ReadSchema: struct<line:string>" in plan


def test_hot_keys_meet_a_partial_aggregate_before_the_shuffle(spark, data_dir, capsys):
    tables = os.path.join(data_dir, "sf0.001")
    for df in (song.song_year_counts(spark, tables), census.census_label_counts(spark, tables)):
        plan = _plan(df, capsys)
        # formatted plans list operators bottom-up: the partial aggregate is numbered before the exchange
        partial = plan.index("[partial_count(1)]")
        assert re.search(r"^\(\d+\) Exchange", plan[partial:], re.M)


@pytest.mark.parametrize(
    "query",
    [
        song.song_points, song.song_line_rejects, song.song_label_correlations, song.song_feature_moments,
        song.song_split_counts, song.song_upload_quality, census.census_records, census.census_line_rejects,
        census.census_fallback_rates, census.census_majority_baseline, sparse.sparse_points,
        sparse.sparse_width_profile, sparse.sparse_upload_quality, vectors.dense_vectors,
        vectors.vector_feature_moments,
    ],
)
def test_no_all_pairs_joins(spark, data_dir, capsys, query):
    plan = _plan(query(spark, os.path.join(data_dir, "sf0.001")), capsys)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
