"""The year model fitted many times: for each upload month, without each feature, and on random batches.

All fits follow from Gram matrices that one pass over the songs gives.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions.plan import persisted
from tabfit.operators.batches import batch_grams, descend_batches
from tabfit.operators.linear import Gram, LinearModel, gram_mse, grams, standardized_ridge
from tabfit.plans import song
from tabfit.sources.landing import upload_date
from tabfit.sources.song import classify_song_lines

REG = 0.1


def grouped_summaries(points: DataFrame, width: int, key: str) -> tuple[dict[str, Gram], dict[str, np.ndarray]]:
    """For each value of ``key``: the Gram matrix, and the least and greatest value of each feature.

    Features and labels are taken relative to their overall means first, which keeps the matrices exact enough for
    deviations and changes no model but its intercept.
    """
    with persisted(points.select(key, "label", "features")) as cached:
        entries = cached.select(key, F.posexplode(F.concat("features", F.array("label"))).alias("at", "x"))
        ranges = entries.groupBy(key, "at").agg(F.min("x").alias("low"), F.max("x").alias("high"), F.sum("x").alias("sum"), F.count("x").alias("n"))
        sides: dict[str, np.ndarray] = {}
        total, n = np.zeros(width + 1), np.zeros(width + 1)
        for r in ranges.collect():
            sides.setdefault(r[key], np.zeros((2, width + 1)))[:, r["at"]] = r["low"], r["high"]
            total[r["at"]] += r["sum"]
            n[r["at"]] += r["n"]
        mean = total / np.maximum(n, 1)
        shift = F.array(*map(F.lit, mean[:width].tolist())) if width else F.array().cast("array<double>")
        moved = cached.select(
            key, (F.col("label") - float(mean[width])).alias("label"), F.zip_with("features", shift, lambda x, m: x - m).alias("features")
        )
        return grams(moved, width, key), {k: s[:, :width] for k, s in sides.items()}


def monthly_backtest(points: DataFrame, width: int = song.WIDTH, reg: float = REG) -> DataFrame:
    """Error of the model of all earlier months on each ``upload_month``, beside that of the mean label.

    A running sum over the months' summaries serves every refit, so each song is read once however many months there are.
    """
    by_month, sides = grouped_summaries(points.where("upload_month is not null"), width, "upload_month")
    months, rows = sorted(by_month), []
    for i, month in enumerate(months[1:], start=1):
        train = Gram(width, sum(by_month[m].matrix for m in months[:i]))
        low, high = (f([sides[m][side] for m in months[:i]], axis=0) for side, f in enumerate((np.min, np.max)))
        model = standardized_ridge(train, low == high, reg)
        baseline = LinearModel(np.zeros(width), train.matrix[width, width + 1] / train.n, 0)
        test = by_month[month]
        rows.append((month, int(train.n), int(test.n), gram_mse(test, model), gram_mse(test, baseline)))
    return points.sparkSession.createDataFrame(rows, "upload_month string, train_rows bigint, test_rows bigint, mse double, baseline_mse double")


def song_monthly_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """The year model of all earlier uploads, tested on each new upload month."""
    month = F.date_format(upload_date("file_name"), "yyyy-MM").alias("upload_month")
    judged = classify_song_lines(song.lines(spark, tables), song.WIDTH)
    return monthly_backtest(judged.where("reason is null").select(month, "label", "features"))


def feature_necessity(points: DataFrame, width: int = song.WIDTH, reg: float = REG) -> DataFrame:
    """Validation error of the model without each ``feature``, and with all of them (feature null)."""
    by_split, sides = grouped_summaries(points, width, "split")
    rows = []
    if "train" in by_split:
        validation = by_split.get("validation", Gram(width, np.zeros((width + 2, width + 2))))
        constant = sides["train"][0] == sides["train"][1]
        for left_out in (None, *range(width)):
            model = standardized_ridge(by_split["train"], constant | (np.arange(width) == left_out), reg)
            rows.append((left_out, gram_mse(validation, model)))
    return points.sparkSession.createDataFrame(rows, "feature int, mse double")


def song_feature_necessity(spark: SparkSession, tables: str) -> DataFrame:
    """Validation error of the year model refitted without each feature in turn."""
    return feature_necessity(song.split_points(spark, tables))


def minibatch_errors(
    points: DataFrame, width: int = song.WIDTH, fractions: Sequence[float] = (0.1, 0.5, 1.0), updates: int = 100, step: float = 0.5, reg: float = 1e-10
) -> DataFrame:
    """Rows used and validation error of the standardised linear model for each ``batch_fraction``."""
    with persisted(points) as cached:
        scaled = song.standardize_by_train(cached, width)
        whole = song.split_grams(scaled, width)
        parts = batch_grams(scaled.where("split = 'train'"), width, [f for f in fractions if f < 1], updates)
    rows = []
    for fraction in fractions:
        batches = [parts.get((fraction, t), whole["train"]) if fraction < 1 else whole["train"] for t in range(1, updates + 1)]
        used = int(sum(b.n for b in batches))
        rows.append((float(fraction), used, gram_mse(whole["validation"], descend_batches(batches, step, reg))))
    return points.sparkSession.createDataFrame(rows, "batch_fraction double, rows_used bigint, mse double")


def song_minibatch_job(spark: SparkSession, tables: str) -> DataFrame:
    """How much error smaller batches cost the year model."""
    return minibatch_errors(song.split_points(spark, tables))
