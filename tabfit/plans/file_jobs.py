"""Jobs on plain text files, which carry neither ids nor a split column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.operators.encoding import encode_census
from tabfit.operators.metrics import accuracy, error_rate
from tabfit.operators.positions import numbered_lines, pair_by_position
from tabfit.operators.tree import fit_tree, predict_tree
from tabfit.plans import census
from tabfit.session import fresh_path
from tabfit.sources.census import RECORD_COLUMNS, judge_census_lines
from tabfit.sources.landing import read_text_lines


def predict_income(encoded: DataFrame, model: str) -> DataFrame:
    """``line_id, label, prediction`` of the test records by the named model, fitted to the train records."""
    if model == "naive_bayes":
        return census.nb_predictions(encoded, census.fit_nb(encoded))
    if model == "logistic":
        return census.lr_predictions(encoded, census.fit_lr(encoded)).select("line_id", "label", "prediction")
    if model == "tree":
        fitted = fit_tree(encoded.where("split = 'train'"), "gini", census.TREE_DEPTH, census.TREE_BINS)
        return predict_tree(fitted, encoded.where("split = 'test'")).select("line_id", "label", "prediction")
    raise ValueError(f"unknown model {model!r}: naive_bayes, tree or logistic")


def classify_census_files(spark: SparkSession, train: str, test: str, model: str = "naive_bayes", out: str | None = None) -> DataFrame:
    """Fits an income classifier to the files of one path and scores it on those of another.

    Every line is a record of its own. ``out`` gets the rejected lines of both paths, the encoded records and the
    predictions. Returns the number of valid lines of each path and the accuracy, null without valid test lines.
    """
    out = out or fresh_path(spark, "census_files")
    lines = read_text_lines(spark, train).withColumn("split", F.lit("train")).unionByName(
        read_text_lines(spark, test).withColumn("split", F.lit("test"))
    )
    judge_census_lines(lines.select("line_id", "split", "file_name", "line_no", "line")).write.parquet(f"{out}/classified")
    judged = spark.read.parquet(f"{out}/classified")
    judged.where("reason is not null").select("line_id", "split", "file_name", "reason").write.parquet(f"{out}/rejects")
    encode_census(judged.where("reason is null").select(*RECORD_COLUMNS)).write.parquet(f"{out}/encoded")
    encoded = spark.read.parquet(f"{out}/encoded")
    sizes = {r["split"]: r["count"] for r in encoded.groupBy("split").count().collect()}
    found = None
    if sizes.get("train") and sizes.get("test"):
        predict_income(encoded, model).write.parquet(f"{out}/predictions")
        found = accuracy(spark.read.parquet(f"{out}/predictions")).first()["accuracy"]
    return spark.createDataFrame(
        [(sizes.get("train", 0), sizes.get("test", 0), found)], "train_rows bigint, test_rows bigint, accuracy double"
    )


def score_prediction_files(spark: SparkSession, labels: str, predictions: str, out: str | None = None) -> DataFrame:
    """Pairs the labels of one path with the predictions of another, line by line: ``position, label, prediction``.

    ``out`` gets the pairs and the share of wrong predictions. Paths of different lengths raise a ValueError.
    """
    out = out or fresh_path(spark, "prediction_scoring")
    numbers = [
        numbered_lines(spark, path, f"{out}/{name}").select("position", F.col("line").cast("double").alias(name))
        for path, name in ((labels, "label"), (predictions, "prediction"))
    ]
    pair_by_position(*numbers).write.parquet(f"{out}/pairs")
    pairs = spark.read.parquet(f"{out}/pairs")
    error_rate(pairs, "error").write.parquet(f"{out}/error")
    return pairs
