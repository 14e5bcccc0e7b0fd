"""Access to the landing tables and to plain text files.

A landing table holds one row per line of an uploaded file: ``line_id``, ``file_name``,
``line_no``, ``arrived_at``, ``line`` (and ``split`` for census uploads). Only the columns a job
uses are selected, so Parquet scans read nothing more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SONG_LINES = "song_lines"
CENSUS_LINES = "census_lines"
SPARSE_LINES = "sparse_lines"
VECTOR_LINES = "vector_lines"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(base, name))


def upload_date(file_name: str) -> Column:
    """Date of the folder right before a file's name; null where that is no real date like 2026-09-01."""
    return F.regexp_extract(file_name, r"(?:\A|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*\z", 1).try_cast("date")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as landing-style lines: ``line_id``, ``file_name``, ``line``.

    ``line_id`` is unique per run (partition-based) and ``line_no`` is not known for a distributed
    text read, so it is null. Use this to feed the parsers from raw files rather than a landing table.
    Only ``\\n`` ends a line; a ``\\r`` belongs to it.
    """
    return (
        spark.read.text(path, lineSep="\n")
        .select(
            F.monotonically_increasing_id().alias("line_id"),
            F.input_file_name().alias("file_name"),
            F.lit(None).cast("int").alias("line_no"),
            F.col("value").alias("line"),
        )
    )
