"""Row numbers for lines of text files, and pairing of two sets of files by them.

A file is read in blocks, whose lines keep their order in a task. It is enough to count the lines of each block: the sum
of the blocks before it is where a block's numbers begin. No line is sorted, and no task sees more than its blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def numbered_lines(spark: SparkSession, path: str, out: str) -> DataFrame:
    """``position`` (from 0) and ``line`` through all files of a path, in ascending order of file name.

    The lines are written to ``out`` once, so that a lost executor can't change their order.
    """
    block = ["_metadata.file_name", "_metadata.file_path", "_metadata.file_block_start"]
    lines = spark.read.text(path, lineSep="\n").select(*block, F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
    lines.write.parquet(out)
    lines, block = spark.read.parquet(out), ["file_name", "file_path", "file_block_start"]
    counted = lines.groupBy(*block).agg(F.min("id").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy(*block).rowsBetween(Window.unboundedPreceding, -1))  # one row for each block
    starts = counted.select(*block, (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"))
    return lines.join(starts, block).select((F.col("id") + F.col("shift")).alias("position"), "line")


def pair_by_position(left: DataFrame, right: DataFrame) -> DataFrame:
    """Joins two numbered tables on ``position``; raises ValueError when their lengths differ."""
    sizes = left.count(), right.count()
    if sizes[0] != sizes[1]:
        raise ValueError(f"{sizes[0]} lines can't be paired with {sizes[1]}")
    return left.join(right, "position")
