"""Sparse vectors of great width against the same steps on dense ones."""

import numpy as np
import pytest

from tabfit.operators.bayes import fit_naive_bayes
from tabfit.operators.sparse import fit_scaling, fit_sparse_bayes, fit_sparse_kmeans, nearest, predict_sparse_bayes, scaled_entries
from tabfit.plans.vectors import cluster_vector_lines
from tabfit.plans.wide import classify_wide_lines, cluster_wide_lines
from tabfit.sources.files import read_libsvm
from tests.conftest import lines_frame

WIDTH = 1_000_000


def made_up_points(n=200, seed=2):
    """Three groups that fill positions of their own, and a position that is always 2 and all that the first point fills."""
    rng = np.random.default_rng(seed)
    rows = [(0, 1.0, [7], [2.0])]
    for i in range(1, n):
        at = sorted({7, *(int(a) for a in rng.choice([10 + i % 3, 400_000 + i % 3, 999_990 + i % 3, 500], 3, replace=False))})
        rows.append((i, float(i % 3), at, [2.0 if a == 7 else float(rng.integers(1, 9)) for a in at]))
    return rows


def dense(rows):
    used = sorted({a for r in rows for a in r[2]})
    x = np.zeros((len(rows), len(used)))
    for k, r in enumerate(rows):
        x[k, [used.index(a) for a in r[2]]] = r[3]
    return used, x


SCHEMA = "line_id long, label double, indices array<int>, values array<double>"


def test_scaling_and_clusters_equal_dense(spark):
    rows = made_up_points()
    points = spark.createDataFrame(rows, SCHEMA).repartition(4)
    used, x = dense(rows)
    scaling = fit_scaling(points)
    std = x.std(axis=0, ddof=1)
    assert scaling.positions.tolist() == [a for a, s in zip(used, std) if s > 0]
    z = x[:, std > 0] / std[std > 0]
    scaled = scaled_entries(points, scaling)
    for r in scaled.collect():
        row = np.zeros(z.shape[1])
        row[r.indices] = r["values"]
        assert row == pytest.approx(z[r.line_id])
        centred = row - scaling.offset
        assert centred == pytest.approx((x[r.line_id] - x.mean(axis=0))[std > 0] / std[std > 0])
    centres = fit_sparse_kmeans(scaled, z.shape[1], 3)
    squares = ((z[:, None] - centres) ** 2).sum(axis=2)
    found = {r.line_id: r.n for r in scaled.select("line_id", nearest(centres).alias("n")).collect()}
    for i, row in enumerate(squares):
        assert row[found[i].centre] == pytest.approx(row.min(), abs=1e-9) and found[i].distance == pytest.approx(row.min() ** 0.5, abs=1e-6)
    assert squares.min(axis=1).sum() < ((z - z.mean(axis=0)) ** 2).sum()


def test_bayes_equals_dense(spark):
    rows = [(0, 1.0, [], []), *made_up_points()[1:]]
    used, x = dense(rows)
    points = spark.createDataFrame(rows, SCHEMA)
    model = fit_sparse_bayes(points, len(used))
    full = fit_naive_bayes(spark.createDataFrame([(r[1], v.tolist()) for r, v in zip(rows, x)], "label double, features array<double>"), len(used))
    filled = [used.index(a) for a in model.positions.tolist()]
    assert model.log_prior == pytest.approx(np.array(full.log_prior)) and model.log_prob == pytest.approx(np.array(full.log_prob)[:, filled])
    wide = fit_sparse_bayes(points.where("line_id % 2 = 0"), WIDTH)
    scores = np.array(wide.log_prior) + np.array([
        [sum(v * (wide.log_prob[c, wide.positions.tolist().index(a)] if a in wide.positions else wide.log_other[c]) for a, v in zip(r[2], r[3])) for c in range(3)]
        for r in rows
    ])
    got = {r.line_id: r.p for r in points.select("line_id", predict_sparse_bayes(wide).alias("p")).collect()}
    assert got == {r[0]: float(np.argmax(s)) for r, s in zip(rows, scores)}
    with pytest.raises(ValueError, match="non-negative"):
        fit_sparse_bayes(spark.createDataFrame([(1, 0.0, [3], [-1.0])], SCHEMA), WIDTH)


def test_bayes_on_many_dense_positions(spark):
    rows = spark.createDataFrame([(float(c),) for c in (0, 1, 1)], "label double").selectExpr("label", "array_repeat(label, 100000) AS features")
    model = fit_naive_bayes(rows, 100_000)
    assert len(model.log_prob[1]) == 100_000 and model.log_prob[1][0] == pytest.approx(np.log(1e-5))


def test_wide_jobs(spark, tmp_path):
    texts = [" ".join([str(r[1]), *(f"{a + 1}:{v}" for a, v in zip(r[2], r[3]))]) for r in made_up_points()]
    lines = lines_frame(spark, texts + ["1 1000001:2", "x 1:1", "# note"])
    got = cluster_wide_lines(lines, WIDTH, 3, f"{tmp_path}/clusters").collect()
    assert sum(r.points for r in got) == len(texts) and all(7 not in r.indices for r in got)
    rejects = {r.line_id: r.reason for r in spark.read.parquet(f"{tmp_path}/clusters/rejects").collect()}
    assert rejects == {len(texts) + 1: "beyond_width", len(texts) + 2: "bad_label"}
    found = classify_wide_lines(lines, WIDTH, out=f"{tmp_path}/bayes")
    assert 0 < found.count() < len(texts) / 2 and spark.read.parquet(f"{tmp_path}/bayes/accuracy").first().accuracy > 0.8
    nothing = lines_frame(spark, ["x"])
    assert cluster_wide_lines(nothing, WIDTH).count() == classify_wide_lines(nothing, WIDTH).count() == 0


def test_two_files_share_a_width(spark, tmp_path):
    spark.createDataFrame([("1 2:1 9:3",), ("2 1:1",)], "value string").write.text(f"{tmp_path}/lines")
    assert [r["values"] for r in read_libsvm(spark, f"{tmp_path}/lines", num_features=8).collect()] == [[1.0]]
    assert [r.reason for r in read_libsvm(spark, f"{tmp_path}/lines", rejects=True, num_features=8).collect()] == ["beyond_width"]


def test_vector_clusters(spark, tmp_path):
    rng = np.random.default_rng(4)
    texts = [" ".join(f"{v:.3f}" for v in rng.normal(size=3) + 20 * (i % 2)) for i in range(80)] + ["1 2", "a b c"]
    got = cluster_vector_lines(lines_frame(spark, texts), 2, 3, f"{tmp_path}/out").collect()
    assert len(got) == 80 and len({(r.line_id % 2, tuple(r.centre)) for r in got}) == 2
    for r in got:
        assert r.distance == pytest.approx(np.linalg.norm(np.array(r.features) - r.centre))
    assert spark.read.parquet(f"{tmp_path}/out/rejects").count() == 2
    assert cluster_vector_lines(lines_frame(spark, ["a"]), 2, 3).count() == 0
