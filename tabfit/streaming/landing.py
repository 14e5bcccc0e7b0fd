"""Streaming reads of a landing folder and exactly-once micro-batch outputs.

Files are picked up oldest first. Each micro-batch writes below ``<output>/batch_id=<n>`` with
overwrite, so a batch replayed after a failure replaces its own earlier attempt; with the
query's checkpoint this gives every input row exactly one output row however often the query
is restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)
CENSUS_LINE_SCHEMA = T.StructType(
    LINE_SCHEMA.fields[:2] + [T.StructField("split", T.StringType())] + LINE_SCHEMA.fields[2:]
)


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType = LINE_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of a landing folder, oldest file first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def write_batch(df: DataFrame, output: str, batch_id: int) -> None:
    """Idempotent per-batch write: a replay of ``batch_id`` overwrites the same folder."""
    df.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")


def read_batches(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """All committed micro-batch outputs (empty when none was written yet)."""
    from tabfit.sources.tables import try_read

    df = try_read(spark, output)
    if df is None:
        return spark.createDataFrame([], schema)
    cols = [f.split()[0] for f in schema.split(",")]
    return df.select(*cols)
