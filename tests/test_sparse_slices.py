"""Sparse vectors of any width, clusters of later uploads, and reports on groups and repeated songs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabfit.operators.features import densify
from tabfit.operators.stats import sparse_moments
from tabfit.plans import census, song, sparse
from tests.conftest import lines_frame

ENTRIES = "line_id bigint, indices array<int>, values array<double>"


def test_densify(spark):
    rows = [(1, [0, 3], [5.0, 6.0]), (2, [], []), (3, [4], [7.0]), (4, [1, 2], [8.0, 9.0])]
    df = spark.createDataFrame(rows, ENTRIES).select("line_id", densify(F.col("indices"), F.col("values"), 5).alias("x"))
    assert {r["line_id"]: r["x"] for r in df.collect()} == {
        1: [5.0, 0, 0, 6.0, 0], 2: [0.0] * 5, 3: [0, 0, 0, 0, 7.0], 4: [0, 8.0, 9.0, 0, 0]
    }


def test_moments_of_stored_entries_equal_dense_ones(spark):
    rng = np.random.RandomState(1)
    dense = np.where(rng.rand(50, 6) < 0.4, rng.normal(3, 2, (50, 6)), 0.0)
    dense[:, 4], dense[:, 5] = 0.1, 0.0
    rows = [(i, np.flatnonzero(x).tolist(), x[x != 0].tolist()) for i, x in enumerate(dense)]
    got = sparse_moments(spark.createDataFrame(rows, ENTRIES), 50, 6).orderBy("feature").collect()
    assert [r["mean"] for r in got] == pytest.approx(dense.mean(axis=0))
    assert [r["std"] for r in got[:4]] == pytest.approx(dense.std(axis=0, ddof=1)[:4])
    assert [r["std"] for r in got[4:]] == [0.0, 0.0]


def test_moments_at_great_width(spark):
    rows = [(1, [2, 999_999], [1.0, 4.0]), (2, [2], [3.0])]
    got = sparse_moments(spark.createDataFrame(rows, ENTRIES), 2, 1_000_000)
    assert got.count() == 1_000_000
    found = {r["feature"]: (r["mean"], r["std"]) for r in got.where("std > 0").collect()}
    assert found == {2: (2.0, pytest.approx(2**0.5)), 999_999: (2.0, pytest.approx(8**0.5))}


def test_later_uploads_join_the_clusters_of_earlier_ones(spark, tmp_path):
    old = ["1 1:0 2:1", "1 1:0.2 2:1", "2 1:9 2:1", "2 1:9.2 2:1"]
    table = lines_frame(spark, [*old, "1 1:1", "2 1:8 2:5", "2 9:1", "1 1:3"])
    days = F.when(F.col("line_id") <= 4, "up/2026-08-31/a").when(F.col("line_id") < 8, "up/2026-09-01/b").otherwise("up/2026-02-30/c")
    table.withColumn("file_name", days).write.parquet(f"{tmp_path}/sparse_lines.parquet")
    got = {r["line_id"]: r for r in sparse.sparse_new_upload_clusters(spark, str(tmp_path), num_features=2, k=2).collect()}
    std = np.std([0, 0.2, 9, 9.2], ddof=1)
    assert got.keys() == {5, 6}
    assert got[5]["features"] == pytest.approx([1 / std, 0]) and got[5]["centre"] == pytest.approx([0.1 / std, 0])
    assert got[6]["features"] == pytest.approx([8 / std, 0]) and got[6]["distance"] == pytest.approx(1.1 / std)
    assert sparse.sparse_new_upload_clusters(spark, str(tmp_path), cut="2020-01-01", num_features=2).count() == 0


def test_cluster_labels_cover_all_points(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    found = sparse.sparse_cluster_labels(spark, tables).groupBy("label").agg(F.sum("points").alias("points"))
    assert sorted(found.collect()) == sorted(sparse.sparse_label_counts(spark, tables).collect())


def test_songs_shared_with_the_training_split(spark, tmp_path):
    song_line = ",".join(["2001", "-0.0", *["1"] * 89])
    texts = [song_line if i % 2 else song_line.replace("-0.0", "0") for i in range(60)]
    texts += [",".join(["1990", str(i), *["2"] * 89]) for i in range(60)]
    lines_frame(spark, texts).write.parquet(f"{tmp_path}/song_lines.parquet")
    splits = {r["line_id"]: r["split"] for r in song.song_split_assignment(spark, str(tmp_path)).collect()}
    for r in song.song_split_leakage(spark, str(tmp_path)).collect():
        own = [i for i, s in splits.items() if s == r["split"]]
        assert (r["points"], r["also_in_train"]) == (len(own), sum(i <= 60 for i in own))
        assert r["share"] == r["also_in_train"] / r["points"]


def test_error_slices_count_each_test_record_once_a_field(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    slices = census.census_error_slices(spark, tables).groupBy("field").agg(F.sum("rows").alias("rows"), F.sum("wrong").alias("wrong")).collect()
    rows, wrong = census.census_naive_bayes_predictions(spark, tables).count(), census.census_misclassified(spark, tables).count()
    assert len(slices) == 8 and {(r["rows"], r["wrong"]) for r in slices} == {(rows, wrong)}


def test_mixture_fits_may_take_a_thousand_steps(monkeypatch):
    asked = []
    monkeypatch.setattr(sparse, "unit_variance", lambda spark, tables: (None, None))
    monkeypatch.setattr(sparse, "fit_gmm", lambda points, k, tol, steps, *rest, **named: asked.append((tol, steps)))
    sparse.fitted_mixture(None, "")
    assert asked == [(1e-3, 1000)]
