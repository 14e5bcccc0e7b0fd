"""Repeatable keyed hashing for splits that do not depend on partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(key: Column, seed: int) -> Column:
    """u = first 8 hex digits of md5('<seed>:<key>') read as an unsigned int, divided by 2^32.

    The value depends only on the key and the seed, so a row keeps its split however the data is
    partitioned or re-read, and the same rule is easy to state in any SQL engine.
    """
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return h.cast("double") / F.lit(float(2**32))


def bucket_by_weights(u: Column, names: Sequence[str], weights: Sequence[float]) -> Column:
    """Map a uniform value in [0, 1) to a name by cumulative weights (the last name takes the rest)."""
    total = float(sum(weights))
    expr = None
    cum = 0.0
    for name, w in zip(names[:-1], weights[:-1]):
        cum += w / total
        expr = F.when(u < F.lit(cum), F.lit(name)) if expr is None else expr.when(u < F.lit(cum), F.lit(name))
    last = F.lit(names[-1])
    return last if expr is None else expr.otherwise(last)
