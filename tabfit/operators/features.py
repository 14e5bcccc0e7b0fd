"""Feature preparation: projection, densifying, scaling and splitting.

Scaling statistics are model-sized (one mean and deviation per position); they are collected once
and inlined as literals, so applying them is a per-row expression with no join or broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.functions.hashing import bucket_by_weights, unit_hash


def project_positions(features: Column, positions: Sequence[int]) -> Column:
    """Keep the elements at ``positions`` (in the given order); an empty list gives an empty array."""
    if not positions:
        return F.array().cast("array<double>")
    return F.array(*[features.getItem(int(p)) for p in positions])


def densify(indices: Column, values: Column, width: int) -> Column:
    """Sparse entries (ascending 0-based ``indices``, ``values``) as an array of ``width``, 0.0 elsewhere.

    Runs of zeros are put between the entries, so the expression stays small at any width.
    """

    def zeros(n: Column) -> Column:
        return F.array_repeat(F.lit(0.0), n.cast("int"))

    filled = F.transform(
        indices,
        lambda at, i: F.concat(zeros(at - F.coalesce(F.get(indices, i - 1), F.lit(-1)) - 1), F.array(F.get(values, i))),
    )
    return F.concat(F.flatten(filled), zeros(width - 1 - F.coalesce(F.array_max(indices), F.lit(-1))))


def scale_array(features: Column, scale: Sequence[float | None], shift: Sequence[float | None] | None = None) -> Column:
    """Element j becomes (x_j - shift_j) / scale_j, or 0.0 when scale_j is 0 or unknown.

    With ``shift`` omitted nothing is subtracted, so zeros stay zeros (unit-variance scaling).
    """
    out = []
    for j, s in enumerate(scale):
        x = features.getItem(j)
        if s is None or s == 0.0 or s != s:
            out.append(F.lit(0.0))
            continue
        if shift is not None:
            m = shift[j]
            x = x - F.lit(float(m if m is not None else 0.0))
        out.append(x / F.lit(float(s)))
    if not out:
        return F.array().cast("array<double>")
    return F.array(*out)


def keyed_split(
    df: DataFrame,
    key: str = "line_id",
    weights: Sequence[float] = (0.8, 0.1, 0.1),
    names: Sequence[str] = ("train", "validation", "test"),
    seed: int = 42,
) -> DataFrame:
    """Add ``split`` by a hash of (seed, key): repeatable, partition-independent, no shuffle."""
    return df.withColumn("split", bucket_by_weights(unit_hash(F.col(key), seed), names, weights))


def random_split_column(
    df: DataFrame,
    weights: Sequence[float] = (0.8, 0.1, 0.1),
    names: Sequence[str] = ("train", "validation", "test"),
    seed: int = 42,
) -> DataFrame:
    """Add ``split`` drawn at random per row with probabilities ``weights`` (no key needed).

    One uniform draw per row decides the split, so the splits are disjoint and cover every row in
    a single pass; sizes are only approximately proportional to the weights.
    """
    return df.withColumn("split", bucket_by_weights(F.rand(seed), names, weights))
