"""Models, statistics and metrics checked against hand-worked values and brute-force NumPy."""

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabfit.functions.hashing import unit_hash
from tabfit.operators import passes, stats
from tabfit.operators.bayes import fit_naive_bayes, predict_naive_bayes
from tabfit.operators.linear import LIMB_BITS, fit_linear, fit_linear_from_gram, fit_logistic, gram, gram_mse, limbs, ridge_closed_form
from tabfit.operators.metrics import accuracy, confusion_counts, error_rate, min_max_scaled
from tabfit.operators.tuning import Candidate, pick_best

# Six-row table: x0, x1, y, cls
SIX = [(0, 1, 0, 0), (1, 0, 3, 1), (1, 1, 2, 0), (2, 1, 4, 1), (2, 3, 2, 0), (3, 2, 5, 1)]


@pytest.fixture(scope="module")
def six(spark):
    rows = [(i, float(y), float(c), [float(a), float(b)]) for i, (a, b, y, c) in enumerate(SIX)]
    return spark.createDataFrame(rows, "id bigint, y double, cls double, features array<double>")


def _brute_linear(iterations, step, reg):
    x = np.array([[a, b, 1.0] for a, b, _, _ in SIX])
    y = np.array([r[2] for r in SIX], dtype=float)
    w = np.array([0.0, 0.0, 1.0])
    ran = 0
    for t in range(1, iterations + 1):
        eta = step / math.sqrt(t)
        g = np.array([np.mean((x @ w - y) * x[:, j]) for j in range(3)])
        new = w * (1 - eta * reg) - eta * g
        ran = t
        stop = t > 1 and np.linalg.norm(new - w) < 0.001 * max(np.linalg.norm(new), 1)
        w = new
        if stop:
            break
    return w, ran


@pytest.mark.parametrize(
    "iterations, step, expected, stops",
    [
        (1, 0.1, (0.383333333, 0.233333333, 1.156666667), 1),
        (5, 0.1, (0.661548757, 0.255268076, 1.213279934), 5),
        (500, 0.1, (1.391124088, -0.378073689, 1.041827913), 184),
        (500, 1e-5, (0.000065438, 0.000039831, 1.000026744), 2),
        (5, 1.0, (98.869371659, 87.311278548, 51.549780534), 5),
    ],
)
def test_linear_descent(six, iterations, step, expected, stops):
    m = fit_linear(six.select(F.col("y").alias("label"), "features"), 2, iterations, step, 0.1)
    got = list(m.weights) + [m.intercept]
    assert m.iterations_run == stops
    assert got == pytest.approx(list(expected), rel=1e-8, abs=1e-8)
    brute, ran = _brute_linear(iterations, step, 0.1)
    assert ran == stops and got == pytest.approx(list(brute), rel=1e-10)


def test_gram_mse_matches_rows(six):
    df = six.select(F.col("y").alias("label"), "features")
    g = gram(df, 2)
    m = fit_linear_from_gram(g, 5, 0.1, 0.1)
    x = np.array([[a, b] for a, b, _, _ in SIX], dtype=float)
    y = np.array([r[2] for r in SIX], dtype=float)
    direct = np.mean((x @ m.weights + m.intercept - y) ** 2)
    assert gram_mse(g, m) == pytest.approx(direct, rel=1e-12)


def test_ridge_closed_form_is_the_minimiser(six):
    df = six.select(F.col("y").alias("label"), "features")
    m = ridge_closed_form(gram(df, 2), 0.1)
    x = np.array([[a, b, 1.0] for a, b, _, _ in SIX], dtype=float)
    y = np.array([r[2] for r in SIX], dtype=float)
    w = np.array(list(m.weights) + [m.intercept])
    grad = x.T @ (x @ w - y) / len(y) + 0.1 * w
    assert np.abs(grad).max() < 1e-10


def test_logistic_descent(six):
    m = fit_logistic(six.select(F.col("cls").alias("label"), "features"), 2)
    assert m.iterations_run == 100
    assert list(m.weights) == pytest.approx([1.741481863, -1.864920789], rel=1e-8)


def test_logistic_is_partition_independent(six):
    df = six.select(F.col("cls").alias("label"), "features")
    a = fit_logistic(df.repartition(1), 2, iterations=30, step=3.0)
    b = fit_logistic(df.repartition(5), 2, iterations=30, step=3.0)
    assert list(a.weights) == list(b.weights)


def test_gradient_terms_add_up_exactly():
    terms = np.random.RandomState(2).uniform(-1, 1, 1000) * 2.0 ** -np.arange(1000).clip(0, 20)
    whole = limbs(terms).sum(axis=1).tolist()
    total = sum(Fraction(part, 2 ** (LIMB_BITS * (i + 1))) for i, part in enumerate(whole))
    assert total == sum(map(Fraction, terms.tolist()))


def test_naive_bayes(spark, six):
    df = six.where("id < 5").select(F.col("cls").alias("label"), "features")
    m = fit_naive_bayes(df, 2, 1.0)
    assert m.labels == [0.0, 1.0]
    assert [math.exp(p) for p in m.log_prior] == pytest.approx([4 / 7, 3 / 7])
    assert [math.exp(p) for p in m.log_prob[0]] == pytest.approx([0.4, 0.6])
    assert [math.exp(p) for p in m.log_prob[1]] == pytest.approx([2 / 3, 1 / 3])
    pred = df.select("features", predict_naive_bayes(m, F.col("features")).alias("p")).collect()
    for r in pred:
        x = np.array(r["features"])
        scores = [m.log_prior[c] + x @ np.array(m.log_prob[c]) for c in range(2)]
        assert r["p"] == m.labels[int(np.argmax(scores))]


def test_naive_bayes_rejects_negative_features(spark):
    df = spark.createDataFrame([(0.0, [1.0, -2.0]), (1.0, [1.0, 2.0])], "label double, features array<double>")
    with pytest.raises(ValueError):
        fit_naive_bayes(df, 2)


def test_metrics(spark):
    scored = spark.createDataFrame([(1.0, 1.0), (1.0, 0.0), (0.0, 0.0), (0.0, 0.0)], "label double, prediction double")
    a = accuracy(scored).first()
    assert (a["rows"], a["correct"], a["accuracy"]) == (4, 3, 0.75)
    assert error_rate(scored).first()["test_error"] == 0.25
    cells = {(r["label"], r["prediction"]): r["rows"] for r in confusion_counts(scored).collect()}
    assert cells == {(1.0, 1.0): 1, (1.0, 0.0): 1, (0.0, 0.0): 2}
    se = spark.createDataFrame([(0.0,), (1.0,), (4.0,)], "se double")
    assert sorted(r["s"] for r in min_max_scaled(se, "se", "s").collect()) == [0.0, 0.25, 1.0]
    flat = spark.createDataFrame([(2.0,), (2.0,)], "se double")
    assert [r["s"] for r in min_max_scaled(flat, "se", "s").collect()] == [0.0, 0.0]


def test_unit_hash_split_values(spark):
    df = spark.range(5).select(F.col("id").alias("k"))
    got = [round(r["u"] * 2**32) for r in df.select(unit_hash(F.col("k"), 42).alias("u")).orderBy("k").collect()]
    assert got == [2836948935, 1494077868, 2010484695, 1061633326, 2667536447]


def test_moments_and_correlations(spark):
    rng = np.random.RandomState(0)
    x = rng.normal(size=(50, 3))
    x[:, 2] = 7.0  # constant feature
    y = 2 * x[:, 0] - x[:, 1] + rng.normal(size=50)
    df = spark.createDataFrame([(float(a), [float(v) for v in b]) for a, b in zip(y, x)], "label double, features array<double>")
    mom = {r["feature"]: r for r in stats.vector_moments(df, 3).collect()}
    cor = {r["feature"]: r["r"] for r in stats.label_correlations(df, 3).collect()}
    for j in range(3):
        assert mom[j]["mean"] == pytest.approx(x[:, j].mean())
        assert mom[j]["std"] == pytest.approx(x[:, j].std(ddof=1), abs=1e-12)
    assert cor[0] == pytest.approx(np.corrcoef(y, x[:, 0])[0, 1])
    assert cor[1] == pytest.approx(np.corrcoef(y, x[:, 1])[0, 1])
    assert cor[2] is None
    sel = {r["feature"] for r in stats.select_correlated(stats.label_correlations(df, 3), 0.15).collect()}
    assert sel == {0, 1}


def test_moments_of_too_few_rows(spark):
    one = spark.createDataFrame([(1.0, [1.0, 2.0])], "label double, features array<double>")
    rows = {r["feature"]: r for r in stats.vector_moments(one, 2).collect()}
    assert rows[0]["std"] is None and rows[1]["mean"] == 2.0
    assert all(r["r"] is None for r in stats.label_correlations(one, 2).collect())


def test_pick_best_keeps_earlier_on_ties_and_skips_nulls():
    c = [Candidate("baseline", 1, None, None), Candidate("reg", 2, None, 5.0), Candidate("reg", 3, None, 5.0), Candidate("reg", 4, None, None)]
    assert pick_best(c) == 1
    c = [Candidate("baseline", 1, None, 3.0), Candidate("reg", 2, None, 3.0)]
    assert pick_best(c) == 0


def test_packed_rows_keep_all_numbers_in_few_blocks(spark):
    df = spark.range(0, 5000, 1, 2).selectExpr("double(id) AS label", "array(double(id), 1d, -double(id)) AS features")
    blocks = passes.packed(df, 3)
    assert blocks.count() == 4  # 2,500 rows in each of two partitions

    def fold(label, features):
        x = features.reshape(3, len(label))
        assert (x[0] == label).all() and (x[2] == -label).all()
        return np.append(x.sum(axis=1), len(label))

    total = 4999 * 2500
    assert passes.summed(blocks, fold, 4).tolist() == [total, 5000, -total, 5000]
