"""Streaming validation and running year counts for song lines as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabfit.sources import song as song_source
from tabfit.streaming.landing import read_batches, write_batch

POINT_SCHEMA = "line_id bigint, label double, features array<double>"
REJECT_SCHEMA = "line_id bigint, file_name string, line_no int, reason string"
COUNT_SCHEMA = "label double, points bigint"


def start_song_validation(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    width: int = song_source.DEFAULT_WIDTH,
    available_now: bool = True,
) -> StreamingQuery:
    """Judge every arriving line; append points to ``<output>/points`` and rejects to ``<output>/rejects``.

    Each micro-batch is classified once (persisted for the two writes) and both outputs are
    keyed by batch id, so replays after a restart overwrite rather than duplicate.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = song_source.classify_song_lines(batch, width).persist()
        try:
            write_batch(
                classified.where(F.col("reason").isNull()).select("line_id", "label", "features"),
                f"{output}/points",
                batch_id,
            )
            write_batch(
                classified.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason"),
                f"{output}/rejects",
                batch_id,
            )
        finally:
            classified.unpersist()

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def song_points_output(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, f"{output}/points", POINT_SCHEMA)


def song_rejects_output(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, f"{output}/rejects", REJECT_SCHEMA)


def start_year_counts(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    width: int = song_source.DEFAULT_WIDTH,
    available_now: bool = True,
) -> StreamingQuery:
    """Running counts of valid points per year, kept in the query's state store.

    No watermark is set: a late file or a line without an arrival time is still counted. The
    state holds one row per distinct year. Every micro-batch rewrites the (small) complete table
    at ``output``.
    """
    points = song_source.song_points(lines, width)
    counts = points.groupBy("label").agg(F.count(F.lit(1)).alias("points"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def year_counts_output(spark: SparkSession, output: str) -> DataFrame:
    from tabfit.sources.tables import try_read

    df = try_read(spark, output)
    return spark.createDataFrame([], COUNT_SCHEMA) if df is None else df.select("label", "points")
