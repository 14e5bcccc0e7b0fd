"""Song-year regression: parse, profile, split, fit, tune, sweep and report.

Input is the ``song_lines`` landing table (``year,f1,...,f90`` CSV lines). Every function takes
``(spark, tables_dir)`` and returns a DataFrame; fits collect only model-sized state.
"""

from __future__ import annotations

import math

import numpy as np

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions.plan import persisted
from tabfit.operators import stats
from tabfit.operators.features import keyed_split, project_positions, random_split_column, scale_array
from tabfit.operators.linear import (
    Gram,
    LinearModel,
    fit_linear_from_gram,
    gram,
    gram_mse,
    grams,
    predict_linear,
    ridge_closed_form,
    squared_error,
)
from tabfit.operators.metrics import min_max_scaled
from tabfit.operators.tuning import Candidate, sweep_step_iterations, tune_regularization
from tabfit.sources import song as song_source
from tabfit.sources.landing import SONG_LINES, read_table, upload_date

WIDTH = song_source.DEFAULT_WIDTH
SPLITS = ("train", "validation", "test")
SPLIT_WEIGHTS = (0.8, 0.1, 0.1)
SPLIT_SEED = 42
CORRELATION_THRESHOLD = 0.15

# Linear-model settings of the year regression.
BASE_ITERATIONS = 5
BASE_STEP = 1.0
BASE_REG = 0.1
TUNING_REGS = (1e-10, 1e-5, 1.0)
SWEEP_STEPS = (1e-5, 10.0)
SWEEP_ITERATIONS = (5, 500)


def lines(spark: SparkSession, tables: str) -> DataFrame:
    """The song_lines landing table."""
    return read_table(spark, tables, SONG_LINES)


def song_points(spark: SparkSession, tables: str) -> DataFrame:
    """One row per valid line: ``line_id, label, features`` (90 features rounded to 4 decimals)."""
    return song_source.song_points(lines(spark, tables), WIDTH)


def song_line_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """One row per line that is not a valid point, with reason empty / bad_number / wrong_width."""
    return song_source.song_line_rejects(lines(spark, tables), WIDTH)


def song_width_profile(spark: SparkSession, tables: str) -> DataFrame:
    """All-numeric lines counted by how many features they carry."""
    return song_source.numeric_width_profile(lines(spark, tables))


def song_year_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Valid points per label value (the year histogram)."""
    return stats.value_counts(song_points(spark, tables), "label", "points")


def song_label_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Pearson r of the year with each feature position over all valid points."""
    return stats.label_correlations(song_points(spark, tables), WIDTH)


def song_selected_features(spark: SparkSession, tables: str) -> DataFrame:
    """Feature positions whose |r| with the year is strictly above 0.15."""
    return stats.select_correlated(song_label_correlations(spark, tables), CORRELATION_THRESHOLD)


def song_feature_moments(spark: SparkSession, tables: str) -> DataFrame:
    """Mean and sample standard deviation per feature position."""
    return stats.vector_moments(song_points(spark, tables), WIDTH)


def song_first_rows(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """The n points with the smallest line_id."""
    return stats.first_rows(song_points(spark, tables), n, "line_id")


def split_points(spark: SparkSession, tables: str) -> DataFrame:
    """Valid points with their keyed ``split`` (train / validation / test)."""
    return keyed_split(song_points(spark, tables), "line_id", SPLIT_WEIGHTS, SPLITS, SPLIT_SEED)


def song_split_assignment(spark: SparkSession, tables: str) -> DataFrame:
    """Each valid point's split (train / validation / test) by a keyed hash of its line_id."""
    return split_points(spark, tables).select("line_id", "split")


def song_split_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Points per split plus an "all" row, from one rollup."""
    return stats.counts_with_total(split_points(spark, tables), "split", "points")


def song_random_split_sizes(spark: SparkSession, tables: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Sizes of an unkeyed random 80/10/10 split (one uniform draw per row) plus the total."""
    drawn = random_split_column(song_points(spark, tables).select("line_id"), SPLIT_WEIGHTS, SPLITS, seed)
    return stats.counts_with_total(drawn, "split", "points")


def selected_positions(spark: SparkSession, tables: str) -> list[int]:
    """The year-correlated positions, ascending (a list of at most 90 ints)."""
    return sorted(int(r["feature"]) for r in song_selected_features(spark, tables).select("feature").collect())


def song_selected_projection(spark: SparkSession, tables: str) -> DataFrame:
    """Each point with only its year-correlated feature positions, in ascending order."""
    positions = selected_positions(spark, tables)
    return song_points(spark, tables).select(
        "line_id", "label", project_positions(F.col("features"), positions).alias("features")
    )


# ---------------------------------------------------------------------------------------------
# Linear model on unscaled features


def _split(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col("split") == name)


def split_grams(pts: DataFrame, width: int) -> dict[str, Gram]:
    """Gram summaries of train, validation and test from one pass (empty splits give zeros)."""
    got = grams(pts, width, key="split")
    empty = Gram(width, np.zeros((width + 2, width + 2)))
    return {s: got.get(s, empty) for s in SPLITS}


def coefficients_frame(spark: SparkSession, model: LinearModel) -> DataFrame:
    """``term, value, iterations_run, finite`` for a fitted model."""
    rows = [(t, v, int(model.iterations_run), bool(model.finite)) for t, v in model.terms()]
    schema = "term string, value double, iterations_run int, finite boolean"
    return spark.createDataFrame(rows, schema)


def fit_base_model(spark: SparkSession, tables: str, iterations: int = BASE_ITERATIONS) -> LinearModel:
    """The unscaled descent fit on the train split (step 1.0, L2 0.1)."""
    train = gram(_split(split_points(spark, tables), "train"), WIDTH)
    return fit_linear_from_gram(train, iterations, BASE_STEP, BASE_REG)


def song_linear_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Weights of the unscaled descent fit (5 iterations, step 1.0, L2 0.1, intercept)."""
    return coefficients_frame(spark, fit_base_model(spark, tables))


def scored(df: DataFrame, model: LinearModel) -> DataFrame:
    """``line_id, label, prediction, squared_error`` of a linear model (nulls where not finite)."""
    pred = predict_linear(model, F.col("features"))
    return df.select(
        "line_id", "label", pred.alias("prediction")
    ).withColumn("squared_error", squared_error(F.col("label"), F.col("prediction")))


def song_linear_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Validation points scored by the base model, with squared errors."""
    model = fit_base_model(spark, tables)
    return scored(_split(split_points(spark, tables), "validation"), model)


def _mse_frame(spark: SparkSession, rows: int, mse: float | None) -> DataFrame:
    rmse = math.sqrt(mse) if mse is not None else None
    return spark.createDataFrame([(rows, mse, rmse)], "rows bigint, mse double, rmse double")


def song_validation_mse(spark: SparkSession, tables: str) -> DataFrame:
    """``rows, mse, rmse`` of the base model on the validation split."""
    g = split_grams(split_points(spark, tables), WIDTH)
    model = fit_linear_from_gram(g["train"], BASE_ITERATIONS, BASE_STEP, BASE_REG)
    return _mse_frame(spark, int(g["validation"].n), gram_mse(g["validation"], model))


def song_mean_baseline_mse(spark: SparkSession, tables: str) -> DataFrame:
    """Validation MSE of predicting the mean training year."""
    pts = split_points(spark, tables)
    mean = pts.where(F.col("split") == "train").agg(F.avg("label")).first()[0]
    val = _split(pts, "validation")
    m = F.lit(mean).cast("double")
    return val.agg(
        m.alias("train_mean"),
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.pow(F.col("label") - m, 2)).alias("mse"),
    )


def tuning(spark: SparkSession, tables: str, iterations: int = BASE_ITERATIONS) -> tuple[dict[str, Gram], DataFrame, list[Candidate]]:
    """Split Gram summaries, the split points and the four tuning candidates (one marked chosen)."""
    pts = split_points(spark, tables)
    g = split_grams(pts, WIDTH)
    cands = tune_regularization(g["train"], g["validation"], iterations, BASE_REG, TUNING_REGS, BASE_STEP, BASE_ITERATIONS)
    return g, pts, cands


_TUNING_SCHEMA = "candidate int, reg double, iterations int, step double, iterations_run int, mse double, chosen boolean"


def song_reg_tuning(spark: SparkSession, tables: str) -> DataFrame:
    """Baseline and three penalties scored on validation; the best is ``chosen``."""
    _, _, cands = tuning(spark, tables)
    rows = [
        (c.number, c.model.reg, c.model.iterations, c.model.step, c.model.iterations_run, c.mse, c.chosen)
        for c in cands
    ]
    return spark.createDataFrame(rows, _TUNING_SCHEMA)


def chosen(cands: list[Candidate]) -> Candidate:
    """The candidate marked chosen."""
    return next(c for c in cands if c.chosen)


def song_step_iteration_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Validation MSE for each (step, iterations) pair at the chosen penalty."""
    g, _, cands = tuning(spark, tables)
    sweep = sweep_step_iterations(g["train"], g["validation"], chosen(cands).model.reg, SWEEP_STEPS, SWEEP_ITERATIONS)
    rows = [(c.model.step, c.model.iterations, c.model.iterations_run, c.mse) for c in sweep]
    return spark.createDataFrame(rows, "step double, iterations int, iterations_run int, mse double")


def residual_table(df: DataFrame, model: LinearModel) -> DataFrame:
    """Actual, predicted, squared and min-max scaled error per row under a model."""
    s = scored(df, model).select(
        "line_id",
        F.col("label").alias("actual"),
        F.col("prediction").alias("predicted"),
        "squared_error",
    )
    return min_max_scaled(s, "squared_error", "scaled_error")


def song_residual_table(spark: SparkSession, tables: str) -> DataFrame:
    """Validation residuals of the chosen model, scaled for plotting."""
    _, pts, cands = tuning(spark, tables)
    return residual_table(_split(pts, "validation"), chosen(cands).model)


def song_test_mse(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out test MSE of the chosen model."""
    g, _, cands = tuning(spark, tables)
    test = g["test"]
    return spark.createDataFrame([(int(test.n), gram_mse(test, chosen(cands).model))], "rows bigint, mse double")


# ---------------------------------------------------------------------------------------------
# Standardised features


def standardize_by_train(pts: DataFrame, width: int) -> DataFrame:
    """(x - mean) / std per position with train-split statistics; 0.0 where std is 0 or unknown."""
    moments = stats.vector_moments(_split(pts, "train"), width).collect()
    by_pos = {int(r["feature"]): r for r in moments}
    means = [by_pos[j]["mean"] for j in range(width)]
    stds = [by_pos[j]["std"] for j in range(width)]
    return pts.withColumn("features", scale_array(F.col("features"), stds, means))


def fit_standardized(pts: DataFrame, width: int) -> tuple[LinearModel, dict[str, Gram]]:
    """Standardise with train statistics, then fit and summarise every split from one pass."""
    g = split_grams(standardize_by_train(pts, width), width)
    return fit_linear_from_gram(g["train"], BASE_ITERATIONS, BASE_STEP, BASE_REG), g


def song_standardized_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Fit on train-standardised features; MSE per split."""
    with persisted(split_points(spark, tables)) as pts:
        model, g = fit_standardized(pts, WIDTH)
    rows = [(s, int(g[s].n), gram_mse(g[s], model)) for s in SPLITS]
    return spark.createDataFrame(rows, "split string, rows bigint, mse double")


def song_regression_on_selected(spark: SparkSession, tables: str) -> DataFrame:
    """Standardised fit on the year-correlated positions only; MSE per split."""
    with persisted(split_points(spark, tables)) as all_pts:
        corr = stats.select_correlated(stats.label_correlations(all_pts, WIDTH), CORRELATION_THRESHOLD)
        positions = sorted(int(r["feature"]) for r in corr.select("feature").collect())
        k = len(positions)
        pts = all_pts.withColumn("features", project_positions(F.col("features"), positions))
        model, g = fit_standardized(pts, k)
    rows = [(s, k, int(g[s].n), gram_mse(g[s], model)) for s in SPLITS]
    return spark.createDataFrame(rows, "split string, features int, rows bigint, mse double")


def song_ridge_closed_form(spark: SparkSession, tables: str) -> DataFrame:
    """The exact L2-penalised least-squares solution on train-standardised features."""
    with persisted(split_points(spark, tables)) as raw:
        pts = standardize_by_train(raw, WIDTH)
        model = ridge_closed_form(gram(_split(pts, "train"), WIDTH), BASE_REG)
    return spark.createDataFrame(model.terms(), "term string, value double")


# ---------------------------------------------------------------------------------------------
# Upload quality


def song_upload_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected lines per upload file and reason, with the file's line count and reject share.

    One aggregate per (file, reason) -- at most four rows per file -- then a per-file window over
    those few rows, so no file's lines are ever gathered in one task.
    """
    from pyspark.sql import Window

    c = song_source.classify_song_lines(lines(spark, tables), WIDTH)
    per = c.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("file_name"))
    return (
        per.withColumn("lines", total)
        .where(F.col("reason").isNotNull())
        .select("file_name", "reason", F.col("n").alias("rejects"), "lines", (F.col("n") / F.col("lines")).alias("share"))
    )


def song_feature_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Mean of each song feature per upload month, to see whether later uploads shift the model's inputs.

    The month comes from the date folder before the file's name; points without a real date form one group.
    """
    return (
        song_source.classify_song_lines(lines(spark, tables), WIDTH)
        .where("reason is null")
        .select(
            F.date_format(upload_date("file_name"), "yyyy-MM").alias("upload_month"),
            F.posexplode("features").alias("feature", "x"),
        )
        .groupBy("upload_month", "feature")
        .agg(F.avg("x").alias("mean"))
    )


def song_split_leakage(spark: SparkSession, tables: str) -> DataFrame:
    """Validation and test songs that also stand in the training split, which flatters the model's error.

    Songs are the same when label and all features are equal as numbers. Equal songs are counted per
    split before they meet, so a song repeated many times is one row in the comparison.
    """
    songs = split_points(spark, tables).groupBy("label", "features").agg(
        *[F.count_if(F.col("split") == name).alias(name) for name in SPLITS]
    )
    held_out = F.array(*[F.struct(F.lit(name).alias("split"), F.col(name).alias("n")) for name in SPLITS[1:]])
    found = songs.select("train", F.inline(held_out)).groupBy("split").agg(
        F.sum("n").alias("points"), F.sum(F.when(F.col("train") > 0, F.col("n")).otherwise(0)).alias("also_in_train")
    )
    both = spark.createDataFrame([(name,) for name in SPLITS[1:]], "split string").join(found, "split", "left").fillna(0)
    return both.withColumn("share", F.try_divide("also_in_train", "points"))
