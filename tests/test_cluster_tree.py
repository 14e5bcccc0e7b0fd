"""Clustering, nearest-centre scoring and the decision tree on tiny inputs with known answers."""

import numpy as np
import pytest

from tabfit.operators import cluster
from tabfit.operators.cluster import (
    best_run,
    cluster_costs,
    density_unit,
    fit_gmm,
    gmm_components,
    gmm_probabilities,
    kmeans_restarts,
    label_centroids,
    most_probable,
    nearest_centre,
    ordered_centres,
)
from tabfit.operators.tree import fit_tree, predict_tree, tree_rules
from tabfit.plans import sparse

SQUARE = [(0.0, 0.0), (0.0, 4.0), (20.0, 0.0), (20.0, 4.0)]


@pytest.fixture(scope="module")
def square(spark):
    return spark.createDataFrame([(i, [a, b]) for i, (a, b) in enumerate(SQUARE)], "line_id bigint, features array<double>")


def test_cluster_costs(square):
    centres = np.array([[0.0, 2.0], [20.0, 2.0]])
    (sse, dist), = cluster_costs(square, [centres])
    assert sse == 16.0 and dist == 8.0


def test_kmeans_restarts_find_the_best(square):
    runs = kmeans_restarts(square, [2], starts=6, max_iter=10, seed=42)
    assert len(runs) == 6
    best = best_run(runs)
    assert best.sse == pytest.approx(16.0)
    assert ordered_centres(best.centres) == [[0.0, 2.0], [20.0, 2.0]]
    assert all(r.sse >= best.sse for r in runs)


def test_more_kmeans_sizes_take_no_more_passes(spark, square):
    def jobs(sizes):
        before = len(spark.sparkContext.statusTracker().getJobIdsForGroup())
        runs = kmeans_restarts(square, sizes, starts=2, max_iter=1)
        assert [(r.k, len(r.centres)) for r in runs] == [(k, k) for k in sizes for _ in range(2)]
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup()) - before

    assert jobs([4]) == jobs([1, 2, 3, 4])


def test_nearest_centre_ties_go_to_first(spark):
    df = spark.createDataFrame([(1, 5.0, [1.0]), (2, 1.0, [0.0]), (3, 5.0, [3.0])], "line_id bigint, label double, features array<double>")
    labels, centres = label_centroids(df, 1)
    assert labels == [1.0, 5.0]
    out = {r["line_id"]: r for r in nearest_centre(df, labels, centres, ["line_id", "label"]).collect()}
    assert out[1]["nearest"] == 1.0 and out[1]["distance"] == 1.0  # equidistant from 0 and 2
    assert out[3]["nearest"] == 5.0 and out[3]["distance"] == 1.0


def test_gmm_invariants(spark):
    xs = [-11.0, -10.0, -9.0, 9.0, 10.0, 11.0]
    df = spark.createDataFrame([(i, [x]) for i, x in enumerate(xs)], "line_id bigint, features array<double>").repartition(1)
    model = fit_gmm(df, 2, 1e-3, 1000, 1)
    comps = gmm_components(spark, model).collect()
    assert len(comps) == 2
    assert sum(r["weight"] for r in comps) == pytest.approx(1.0, abs=1e-9)
    for r in comps:
        cov = np.array(r["covariance"])
        assert np.allclose(cov, cov.T) and np.linalg.eigvalsh(cov).min() >= -1e-12
    assert sorted(r["mean"][0] for r in comps) == pytest.approx([-10.0, 10.0])
    assert [r["covariance"][0][0] for r in comps] == pytest.approx([2 / 3, 2 / 3], abs=1e-5)
    probs = gmm_probabilities(model, df).collect()
    assert all(abs(sum(r["probabilities"]) - 1) < 1e-9 for r in probs)


def log_density(x, mean, cov):
    gap = x - mean
    return -0.5 * (np.einsum("ni,ij,nj->n", gap, np.linalg.inv(cov), gap) + np.linalg.slogdet(2 * np.pi * cov)[1])


@pytest.mark.parametrize("width", [3, 40])
def test_gmm_beats_a_single_gaussian(spark, width):
    rng = np.random.RandomState(0)
    pts = np.vstack([rng.normal(loc=c, scale=0.5, size=(40 * width // 3, width)) for c in (0.0, 4.0, 8.0)])
    df = spark.createDataFrame([(i, [float(v) for v in p]) for i, p in enumerate(pts)], "line_id bigint, features array<double>")
    model = fit_gmm(df, 3, 1e-3, 200, 42)
    parts = gmm_components(spark, model).collect()
    joint = [np.log(p["weight"]) + log_density(pts, np.array(p["mean"]), np.array(p["covariance"])) for p in parts]
    single = log_density(pts, pts.mean(axis=0), np.cov(pts.T, bias=True))
    assert np.logaddexp.reduce(joint).mean() >= single.mean() - 1e-6
    sizes = sorted(int(round(p["weight"] * len(pts))) for p in parts)
    assert sizes == [len(pts) // 3] * 3
    found = most_probable(gmm_probabilities(model, df)).groupBy("component").count().collect()
    assert sorted(r["count"] for r in found) == sizes


def test_known_clusters_of_unit_variance_with_the_settings_of_the_job(spark):
    rng = np.random.RandomState(3)
    means = rng.choice([-1.5, 1.5], (5, 40))
    sizes = [100, 150, 200, 250, 300]
    pts = np.vstack([rng.normal(m, 1, (n, 40)) for m, n in zip(means, sizes)])
    pts /= pts.std(axis=0, ddof=1)
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(pts)], "line_id bigint, features array<double>")
    assert density_unit(df) == pytest.approx(np.sqrt(2 * np.pi * np.e))
    model = fit_gmm(df, sparse.GMM_K, sparse.GMM_TOL, sparse.GMM_MAX_ITER, sparse.SEED, starts=sparse.GMM_STARTS)
    parts = gmm_components(spark, model).collect()
    joint = [np.log(p["weight"]) + log_density(pts, np.array(p["mean"]), np.array(p["covariance"])) for p in parts]
    single = log_density(pts, pts.mean(axis=0), np.cov(pts.T, bias=True))
    assert np.logaddexp.reduce(joint).mean() > single.mean() + 1
    assert len({tuple(np.round(p["mean"], 3)) for p in parts}) == 5


def test_mixture_fits_from_several_starts_share_their_passes(spark, monkeypatch):
    pts = np.random.RandomState(1).normal(size=(60, 2)) * (1, 5) + (0, 100)
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(pts)], "line_id bigint, features array<double>")
    passes, pass_over = [], cluster.mixture_sums
    monkeypatch.setattr(cluster, "mixture_sums", lambda *given: passes.append(1) or pass_over(*given))
    model = fit_gmm(df, 2, -np.inf, 3, starts=4)
    assert len(passes) == 3
    parts = gmm_components(spark, model).collect()
    joint = np.array([np.log(p["weight"]) + log_density(pts, np.array(p["mean"]), np.array(p["covariance"])) for p in parts])
    found = [r["probabilities"] for r in gmm_probabilities(model, df).orderBy("line_id").collect()]
    assert np.allclose(found, np.exp(joint - np.logaddexp.reduce(joint)).T, atol=1e-9)


def test_mixture_of_equal_or_no_points(spark):
    for count in (0, 1, 4):
        df = spark.createDataFrame([(i, [2.0, 0.0]) for i in range(count)], "line_id bigint, features array<double>")
        model = fit_gmm(df, 2)
        assert [r["mean"] for r in gmm_components(spark, model).collect()] == [[2.0, 0.0]] * (2 if count else 0)
        assert all(sum(r["probabilities"]) == pytest.approx(1) for r in gmm_probabilities(model, df).collect())


def test_tree_stump(spark):
    df = spark.createDataFrame([(i, float(l), [float(x)]) for i, (x, l) in enumerate([(1, 0), (2, 0), (3, 1), (4, 1)])], "line_id bigint, label double, features array<double>")
    model = fit_tree(df, "gini", 10, 32)
    pred = {r["line_id"]: r["prediction"] for r in predict_tree(model, df).collect()}
    assert pred == {0: 0.0, 1: 0.0, 2: 1.0, 3: 1.0}
    rules = [r["rule"] for r in tree_rules(spark, model).orderBy("line_no").collect()]
    assert rules[0] == "If (feature 0 <= 2.5)"
    assert len([r for r in rules if r.startswith("Predict")]) == 2
