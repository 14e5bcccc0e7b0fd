"""Long lines, odd line ends, constant features, many centres and very large values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabfit.functions.numbers import delimited_numbers
from tabfit.functions.vectors import argmin_index
from tabfit.operators import linear, stats
from tabfit.sources import libsvm
from tests.conftest import lines_frame


def test_lines_of_any_length_and_odd_ends(spark):
    long_line = ",".join(["1.5"] * 50_000)
    lines = spark.createDataFrame([(long_line,), ("2001,1,2\u0085",), ("1,2",)], "line string")
    ok, values = delimited_numbers(F.col("line"), ",", " \t\r")
    assert [tuple(r) for r in lines.select(ok, F.size(values)).collect()] == [(True, 50_000), (False, 3), (True, 2)]
    items = "3 " + " ".join(f"{i}:0.5" for i in range(1, 50_001))
    got = libsvm.sparse_points(lines_frame(spark, [items, "1 2:3\u0085"])).collect()
    assert len(got) == 1 and len(got[0].indices) == 50_000


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_constant_features(spark, parts):
    rows = spark.range(1000).select(F.col("id").cast("double").alias("label"), F.array(F.lit(0.1), F.rand(1)).alias("features"))
    rows = rows.repartition(parts)
    moments = {r.feature: r for r in stats.vector_moments(rows, 2).collect()}
    assert (moments[0].mean, moments[0]["std"]) == (0.1, 0.0) and moments[1]["std"] > 0.2
    r = {x.feature: x.r for x in stats.label_correlations(rows, 2).collect()}
    assert r[0] is None and r[1] is not None


def test_counts_of_an_empty_table_have_a_total(spark):
    empty = spark.createDataFrame([], "split string")
    assert [tuple(r) for r in stats.counts_with_total(empty, "split", "n").collect()] == [("all", 0)]


def test_nearest_of_many(spark):
    values = [F.abs(F.col("id") - 3 * k) for k in range(200)]
    index, least = argmin_index(values)
    assert [tuple(r) for r in spark.range(5, 8).select(index, least).collect()] == [(2, 1), (2, 0), (2, 1)]


def test_logistic_fit_with_a_very_large_value(spark):
    rows = [(1.0, [3e10, 1.0]), (0.0, [1.0, 2.0]), (1.0, [2.0, 0.5]), (0.0, [1.0, 2.0])]
    got = linear.fit_logistic(spark.createDataFrame(rows, "label double, features array<double>"), 2, iterations=3)
    x, y, w = np.array([r[1] for r in rows]), np.array([r[0] for r in rows]), np.zeros(2)

    def grad(w):
        return ((1 / (1 + np.exp(-np.clip(x @ w, -700, 700))) - y)[:, None] * x).mean(axis=0)

    want, _ = linear.descend(grad, w, 3, 1.0, 0.01)
    assert np.all(np.isfinite(got.weights)) and np.allclose(got.weights, want, rtol=1e-6)
