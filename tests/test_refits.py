"""Repeated fits from summaries against fits on the rows themselves."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabfit.operators.linear import fit_converged_logistic, logistic_loss
from tabfit.plans import jobs, song_refits
from tests.conftest import lines_frame


def made_up_songs(n=300, width=5, seed=3):
    """Rows of line_id, label, features; the third feature is constant in the first hundred, the last one always."""
    rng = np.random.default_rng(seed)
    x = np.round(rng.normal(size=(n, width)) * [1, 100, 5, 0.01, 1] + [0, 5000, 3, 0, 0], 4)
    x[:100, 2], x[:, 4] = 0.1, 0.7
    y = np.round(2000 + x[:, 0] * 3 + x[:, 1] * 0.05 + rng.normal(size=n))
    return [(1000 + i, float(b), a.tolist()) for i, (a, b) in enumerate(zip(x, y))]


def ridge_error(train, test, reg=0.1, without=None):
    """Validation error of a ridge fit on standardised rows, by a solver that knows nothing of summaries."""
    x, y = np.array([r[2] for r in train]), np.array([r[1] for r in train])
    x_, y_ = np.array([r[2] for r in test]), np.array([r[1] for r in test])
    std = np.where(x.min(axis=0) == x.max(axis=0), np.inf, x.std(axis=0, ddof=1))
    if without is not None:
        std[without] = np.inf
    z, z_ = (x - x.mean(axis=0)) / std, (x_ - x.mean(axis=0)) / std
    n = len(y)
    stacked = np.vstack([z / math.sqrt(n), math.sqrt(reg) * np.eye(x.shape[1])])
    w = np.linalg.lstsq(stacked, np.concatenate([(y - y.mean()) / math.sqrt(n), np.zeros(x.shape[1])]), rcond=None)[0]
    return float(np.mean((z_ @ w + y.mean() - y_) ** 2)), float(np.mean((y.mean() - y_) ** 2))


def test_backtest_equals_a_refit_for_each_month(spark):
    songs = made_up_songs()
    months = [None if i % 50 == 7 else f"2026-{6 + i // 100:02d}" for i in range(len(songs))]
    points = spark.createDataFrame([(m, *s[1:]) for m, s in zip(months, songs)], "upload_month string, label double, features array<double>")
    got = song_refits.monthly_backtest(points.repartition(5), 5).orderBy("upload_month").collect()
    assert [r.upload_month for r in got] == ["2026-07", "2026-08"]
    for r in got:
        train = [s for m, s in zip(months, songs) if m and m < r.upload_month]
        test = [s for m, s in zip(months, songs) if m == r.upload_month]
        assert (r.train_rows, r.test_rows) == (len(train), len(test))
        assert (r.mse, r.baseline_mse) == pytest.approx(ridge_error(train, test), rel=1e-8)
    assert song_refits.monthly_backtest(points.limit(0), 5).count() == 0


def test_necessity_equals_refits_without_each_feature(spark):
    songs = made_up_songs()
    names = ["validation" if i % 4 == 0 else "train" for i in range(len(songs))]
    points = spark.createDataFrame([(n, *s[1:]) for n, s in zip(names, songs)], "split string, label double, features array<double>")
    got = {r.feature: r.mse for r in song_refits.feature_necessity(points, 5).collect()}
    parts = [[s for n, s in zip(names, songs) if n == name] for name in ("train", "validation")]
    assert got == {i: pytest.approx(ridge_error(*parts, without=i)[0], rel=1e-8) for i in (None, *range(5))}
    assert got[4] == got[None]
    assert song_refits.feature_necessity(points.where("split = 'validation'"), 5).count() == 0


def test_batches_equal_a_loop_over_updates(spark):
    songs = [(i, y - 2000, x) for i, y, x in made_up_songs()]
    names = ["validation" if i % 4 == 0 else "train" for i in range(len(songs))]
    points = spark.createDataFrame([(n, *s) for n, s in zip(names, songs)], "split string, line_id long, label double, features array<double>")
    got = {r.batch_fraction: r for r in song_refits.minibatch_errors(points.repartition(7), 5, (0.02, 0.5, 1.0), 20).collect()}
    train, test = ([s for n, s in zip(names, songs) if n == name] for name in ("train", "validation"))
    x = np.array([s[2] for s in train])
    std = np.where(x.min(axis=0) == x.max(axis=0), np.inf, x.std(axis=0, ddof=1))
    design = lambda part: np.column_stack([(np.array([s[2] for s in part]) - x.mean(axis=0)) / std, np.ones(len(part))])
    z, y = design(train), np.array([s[1] for s in train])
    for fraction, row in got.items():
        w, used = np.array([0.0] * 5 + [1.0]), 0
        for t in range(1, 21):
            drawn = [int(hashlib.md5(f"42:{t}:{s[0]}".encode()).hexdigest()[:8], 16) / 2**32 < fraction for s in train]
            used += sum(drawn)
            if any(drawn):
                eta = 0.5 / math.sqrt(t)
                w = w * (1 - eta * 1e-10) - eta * z[drawn].T @ (z[drawn] @ w - y[drawn]) / sum(drawn)
        assert row.rows_used == used
        assert row.mse == pytest.approx(np.mean((design(test) @ w - [s[1] for s in test]) ** 2), rel=1e-8)


def test_logistic_fit_has_no_gradient_left(spark):
    rng = np.random.default_rng(8)
    x = rng.integers(0, 90, (400, 3)).astype(float)
    y = (x[:, 0] + rng.normal(size=400) * 30 > 60).astype(float)
    rows = spark.createDataFrame([(float(b), a.tolist()) for a, b in zip(x, y)], "label double, features array<double>")
    model = fit_converged_logistic(rows)
    error = 1 / (1 + np.exp(-(x @ model.weights + model.intercept))) - y
    assert np.abs(x.T @ error / 400 + 0.01 * model.weights).max() < 1e-4 and abs(error.mean()) < 1e-6
    assert model.iterations_run < 100
    with pytest.raises(ValueError, match="both labels"):
        fit_converged_logistic(rows.where("label = 1"))
    z = spark.createDataFrame([(1e6, 0.0), (-1e6, 1.0), (1e6, 1.0)], "z double, label double")
    assert [r[0] for r in z.select(logistic_loss(F.col("label"), F.col("z"))).collect()] == [1e6, 1e6, 0.0]


def test_regression_finds_the_width(spark):
    texts = [f"{2000 + i % 9},{i % 7}.5,{i % 5},{i * i % 11}" for i in range(120)] + ["2001,1,2", "bad", None]
    got = jobs.regression_report(spark, lines_frame(spark, texts)).collect()
    assert len(got) == 8 and {r.features for r in got} == {3} and sum(r.chosen for r in got) == 1
    assert jobs.regression_report(spark, lines_frame(spark, ["bad", None])).count() == 0
