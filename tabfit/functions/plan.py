"""Plan-shaping helpers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, keep: Sequence[str], columns: dict[str, Column]) -> DataFrame:
    """Select ``keep`` plus ``columns``, evaluating each expression exactly once per row.

    A later filter on a derived column (for example ``reason IS NULL``) would otherwise be pushed
    below the projection with the expensive expression copied into it, so a parse would run
    twice. Producing the columns through a one-row ``inline`` generator keeps such filters above
    it; the generator itself is generated code.
    """
    fields = [expr.alias(name) for name, expr in columns.items()]
    return df.select(*keep, F.inline(F.array(F.struct(*fields))))


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Keep ``df`` cached (memory, spilling to disk) while a block makes several passes over it.

    Lost cached blocks are recomputed from lineage, so this only saves work; it is released when
    the block ends.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield cached
    finally:
        cached.unpersist()
