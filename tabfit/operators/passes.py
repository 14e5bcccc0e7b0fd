"""Sums of NumPy arrays over all rows of a table, for fits that pass over their data many times."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Rows that a task turns into one matrix.
ROWS = 2048


def as_array(column: pa.Array) -> np.ndarray:
    """Numbers as a vector, arrays of one length as the rows of a matrix."""
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // len(column))


def packed(df: DataFrame, parts: int) -> DataFrame:
    """The rows in blocks of up to ``ROWS``, dealt over ``parts`` partitions: each column's numbers as bytes.

    Arrays are turned round, so that the numbers of one position lie together. Over many passes this saves most of the
    time, as Spark hands a block to a task as a whole.
    """

    names = df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [as_array(c).astype(float) for c in batch.columns] if batch.num_rows else []
            for i in range(0, batch.num_rows, ROWS):
                yield pa.RecordBatch.from_arrays([pa.array([c[i : i + ROWS].T.tobytes()], pa.binary()) for c in columns], names)

    return df.mapInArrow(run, ", ".join(f"`{c}` binary" for c in names)).repartition(parts)


def parts_of(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    """The columns of at most ``ROWS`` rows at a time, or of one block, whose numbers form a vector."""
    if batch.num_rows and pa.types.is_binary(batch.schema.types[0]):
        for block in zip(*batch.columns):
            yield [np.frombuffer(c.as_buffer()) for c in block]
        return
    columns = [as_array(c) for c in batch.columns] if batch.num_rows else []
    for i in range(0, batch.num_rows, ROWS):
        yield [c[i : i + ROWS] for c in columns]


def summed(df: DataFrame, fold: Callable[..., np.ndarray], size: int, kind: type = float) -> np.ndarray:
    """The sum of what ``fold`` makes of the rows: ``size`` numbers, from one NumPy array for each column.

    The table may be ``packed``. Tasks add up their own rows, and Spark adds up the tasks. Sums of kind ``int`` are exact up to 2^63.
    """
    item, name = (pa.int64(), "long") if kind is int else (pa.float64(), "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, kind)
        for batch in batches:
            for columns in parts_of(batch):
                total += fold(*columns)
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(item))], ["part"])

    parts = df.mapInArrow(run, f"part array<{name}>").select(F.posexplode("part").alias("cell", "v"))
    cells = parts.groupBy("cell").agg(F.sum("v").alias("v")).toArrow()
    result = np.zeros(size, kind)
    result[cells["cell"].to_numpy()] = cells["v"].to_numpy()
    return result
