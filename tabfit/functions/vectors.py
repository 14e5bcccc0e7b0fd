"""Array-of-double helpers: dot products with model weights, distances, smallest values.

Model weights are small (one value per feature) and are inlined as literals, so scoring needs no
join or broadcast and the plan does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(features: Column, weights: Sequence[float]) -> Column:
    """sum_j features[j] * weights[j], as a plain codegen-friendly arithmetic expression."""
    if len(weights) == 0:
        return F.lit(0.0)
    terms = [features.getItem(j) * F.lit(float(w)) for j, w in enumerate(weights)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def squared_distance(features: Column, centre: Sequence[float]) -> Column:
    """Squared Euclidean distance between an array column and a literal point."""
    if len(centre) == 0:
        return F.lit(0.0)
    terms = [F.pow(features.getItem(j) - F.lit(float(c)), 2) for j, c in enumerate(centre)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def argmin_index(values: Sequence[Column]) -> tuple[Column, Column]:
    """(index of the smallest value, that value); ties go to the smaller index."""
    held = F.array(*values)
    return F.array_position(held, F.array_min(held)).cast("int") - 1, F.array_min(held)
