"""Evaluation metrics as single aggregates over scored frames (``label``, ``prediction``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.functions.numbers import finite_or_null


def accuracy(scored: DataFrame) -> DataFrame:
    """``rows, correct, accuracy`` (accuracy null when there are no rows)."""
    hit = (F.col("label") == F.col("prediction")).cast("long")
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(hit), F.lit(0)).cast("long").alias("correct"),
    ).select("rows", "correct", F.try_divide(F.col("correct").cast("double"), F.col("rows")).alias("accuracy"))


def error_rate(scored: DataFrame, name: str = "test_error") -> DataFrame:
    """``rows, wrong, <name>`` (null when there are no rows)."""
    miss = (F.col("label") != F.col("prediction")).cast("long")
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(miss), F.lit(0)).cast("long").alias("wrong"),
    ).select("rows", "wrong", F.try_divide(F.col("wrong").cast("double"), F.col("rows")).alias(name))


def confusion_counts(scored: DataFrame) -> DataFrame:
    """Rows per (label, prediction) cell that occurs."""
    return scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("rows"))


def min_max_scaled(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out`` = (x - min) / (max - min) over the whole frame; 0.0 when max equals min.

    The two extremes come from one aggregate and are inlined as literals, so no single task has to
    see all rows.
    """
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None or hi is None:
        return df.withColumn(out, F.lit(None).cast("double"))
    if hi == lo:
        return df.withColumn(out, F.when(F.col(col).isNotNull(), F.lit(0.0)))
    return df.withColumn(out, finite_or_null((F.col(col) - F.lit(float(lo))) / F.lit(float(hi - lo))))
