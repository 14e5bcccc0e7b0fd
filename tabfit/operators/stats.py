"""Descriptive statistics over label/feature frames.

Per-position statistics explode the feature array into (position, value) pairs inside the scan
stage and aggregate by position: one pass, a partial aggregate of ``width`` entries per task, and
a tiny shuffle. This keeps the generated code small however wide the vectors are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _positions(df: DataFrame, width: int) -> DataFrame:
    return df.sparkSession.range(width).select(F.col("id").cast("int").alias("feature"))


def _per_position(df: DataFrame, width: int, col: str, keep: list[str], aggs: list[Column]) -> DataFrame:
    """Explode ``col`` into (feature, x) and aggregate per position.

    The explode happens inside the scan stage and the partial aggregate holds one entry per
    position, so each task ships at most ``width`` small rows to the final aggregate. Positions
    with no data still get a row (with null statistics) from a ``width``-row position list.
    """
    exploded = df.select(*keep, F.posexplode(col).alias("feature", "x"))
    per = exploded.groupBy("feature").agg(*aggs)
    return _positions(df, width).join(per, "feature", "left")


def vector_moments(df: DataFrame, width: int, col: str = "features") -> DataFrame:
    """``feature, mean, std`` per position: mean and sample standard deviation (n - 1).

    std is null with fewer than two rows; mean is null with none. A position with one value
    throughout has that value as its mean and a deviation of exactly 0, however it is summed.
    """
    same = F.min("x") == F.max("x")
    out = _per_position(
        df, width, col, [],
        [
            F.when(same, F.min("x")).otherwise(F.avg("x")).alias("mean"),
            F.when(same & (F.count("x") > 1), 0.0).otherwise(F.stddev_samp("x")).alias("std"),
        ],
    )
    return out.select("feature", "mean", "std")


def entry_moments(points: DataFrame, rows: int) -> DataFrame:
    """``feature, mean, std`` of the positions that sparse points (``indices``, ``values``) fill, absent entries being 0.

    Only stored entries are read. The zeros of each position follow from ``rows``, the number of points.
    """
    entries = points.select(F.explode(F.arrays_zip(F.col("indices").alias("j"), F.col("values").alias("x"))).alias("e"))
    per = entries.groupBy(F.col("e.j").alias("feature")).agg(
        F.count("e.x").alias("n"), F.avg("e.x").alias("m"), F.var_pop("e.x").alias("v"), F.min("e.x").alias("low"), F.max("e.x").alias("high")
    )
    n, m = F.col("n"), F.col("m")
    same = (F.col("low") == F.col("high")) & ((n == rows) | (F.col("low") == 0))
    spread = n * F.col("v") + m * m * n * (rows - n) / rows
    return per.select(
        "feature",
        F.when(same, F.col("low")).otherwise(m * n / rows).alias("mean"),
        F.when(same, 0.0).otherwise(F.sqrt(spread / max(rows - 1, 1))).alias("std"),
    )


def sparse_moments(points: DataFrame, rows: int, width: int) -> DataFrame:
    """``entry_moments`` with a row for every position up to ``width``."""
    found = entry_moments(points, rows)
    std = F.coalesce("std", F.lit(0.0)) if rows > 1 else F.lit(None).cast("double")
    return _positions(points, width).join(found, "feature", "left").select("feature", F.coalesce("mean", F.lit(0.0)).alias("mean"), std.alias("std"))


def label_correlations(df: DataFrame, width: int, label: str = "label", col: str = "features") -> DataFrame:
    """Pearson r between the label and each feature position: ``feature, r``.

    r = covar_samp / (stddev_samp(label) * stddev_samp(feature)); null when either deviation is 0
    (a constant feature) or with fewer than two rows. Clamped to [-1, 1] against rounding.
    """
    out = _per_position(
        df, width, col, [F.col(label).alias("_y")],
        [
            F.covar_samp("_y", "x").alias("c"),
            F.stddev_samp("_y").alias("sy"),
            F.stddev_samp("x").alias("sx"),
            ((F.min("x") < F.max("x")) & (F.min("_y") < F.max("_y"))).alias("varies"),
        ],
    )
    raw = F.try_divide(F.col("c"), F.col("sy") * F.col("sx"))
    valid = F.col("varies") & (F.col("sy") > 0) & (F.col("sx") > 0)
    r = F.when(valid, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))
    return out.select("feature", r.alias("r"))


def select_correlated(correlations: DataFrame, threshold: float = 0.15) -> DataFrame:
    """Positions whose |r| is strictly above ``threshold``; null r is never selected."""
    return correlations.where((F.col("r") > threshold) | (F.col("r") < -threshold))


def value_counts(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per distinct value of ``key``; a hot value collapses in the map-side partial aggregate."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def counts_with_total(df: DataFrame, key: str, name: str, total_label: str = "all") -> DataFrame:
    """Rows per value of ``key`` plus one total row, from a single rollup pass; the total may be 0."""
    rolled = df.rollup(key).agg(F.count(F.lit(1)).alias(name), F.grouping(key).alias("_g"))
    nothing = df.sparkSession.range(1).select(F.lit(None).cast(df.schema[key].dataType).alias(key), F.lit(0).alias(name), F.lit(1).alias("_g"))
    return (
        rolled.unionByName(nothing)
        .groupBy(key, "_g")
        .agg(F.sum(name).alias(name))
        .select(F.when(F.col("_g") == 1, F.lit(total_label)).otherwise(F.col(key)).alias(key), name)
    )


def first_rows(df: DataFrame, n: int = 5, order_by: str = "line_id") -> DataFrame:
    """The ``n`` rows with the smallest ``order_by`` (a per-task top-n, then one small merge)."""
    return df.orderBy(order_by).limit(n)
