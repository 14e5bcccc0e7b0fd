"""Streaming naive Bayes scoring of census test lines as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabfit.operators.bayes import NaiveBayesModel, predict_naive_bayes
from tabfit.operators.encoding import encode_census
from tabfit.sources import census as census_source
from tabfit.streaming.landing import read_batches, write_batch

PREDICTION_SCHEMA = "line_id bigint, label double, prediction double"
QUARANTINE_SCHEMA = "line_id bigint, split string, file_name string, line_no int, reason string"


def start_census_scoring(
    lines: DataFrame,
    model: NaiveBayesModel,
    output: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Score arriving test lines with a model fitted beforehand.

    Every micro-batch parses its lines once; invalid lines go to ``<output>/quarantine`` and
    predictions for valid test records to ``<output>/predictions``, both keyed by batch id.
    Late files are scored like any other (no watermark). A line reloaded in a later file is scored
    again with the same result; readers keep one row per line_id.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = census_source.classify_census_lines(batch).persist()
        try:
            write_batch(
                classified.where(F.col("reason").isNotNull()).select("line_id", "split", "file_name", "line_no", "reason"),
                f"{output}/quarantine",
                batch_id,
            )
            records = classified.where(F.col("reason").isNull() & (F.col("split") == "test"))
            enc = encode_census(records.select(*census_source.RECORD_COLUMNS))
            write_batch(
                enc.select("line_id", "label", predict_naive_bayes(model, F.col("features")).alias("prediction")),
                f"{output}/predictions",
                batch_id,
            )
        finally:
            classified.unpersist()

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def scored_output(spark: SparkSession, output: str) -> DataFrame:
    """One row per line_id scored so far (reloaded lines carry identical rows)."""
    return read_batches(spark, f"{output}/predictions", PREDICTION_SCHEMA).dropDuplicates(["line_id"])


def quarantine_output(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, f"{output}/quarantine", QUARANTINE_SCHEMA).dropDuplicates(["line_id"])
