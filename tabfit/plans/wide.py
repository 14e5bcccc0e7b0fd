"""Jobs on LIBSVM lines with very many vector positions, of which each line fills only a few."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.operators.features import keyed_split
from tabfit.operators.metrics import accuracy
from tabfit.operators.sparse import fit_scaling, fit_sparse_bayes, fit_sparse_kmeans, nearest, predict_sparse_bayes, scaled_entries
from tabfit.plans.sparse import KMEANS_K, KMEANS_MAX_ITER, KMEANS_STARTS, SEED
from tabfit.session import fresh_path
from tabfit.sources.libsvm import classify_sparse_lines


def accepted_points(lines: DataFrame, num_features: int, out: str) -> DataFrame:
    """Valid points within ``num_features`` positions; ``out`` gets these and the rejected lines."""
    classify_sparse_lines(lines, num_features=num_features).write.parquet(f"{out}/classified")
    judged = lines.sparkSession.read.parquet(f"{out}/classified")
    judged.where("reason is not null").select("line_id", "reason").write.parquet(f"{out}/rejects")
    return judged.where("reason is null").select("line_id", "label", "indices", "values")


def cluster_wide_lines(lines: DataFrame, num_features: int, k: int = KMEANS_K, out: str | None = None) -> DataFrame:
    """Scales the points to unit variance and clusters them: each ``centre`` with its ``points`` and nonzero coordinates.

    ``out`` also gets the centre of each line and its distance to it.
    """
    spark = lines.sparkSession
    out = out or fresh_path(spark, "wide_clustering")
    points = accepted_points(lines, num_features, out)
    scaling = fit_scaling(points)
    scaled_entries(points, scaling).write.parquet(f"{out}/scaled")
    scaled = spark.read.parquet(f"{out}/scaled")
    centres = fit_sparse_kmeans(scaled, len(scaling.positions), k, KMEANS_STARTS, KMEANS_MAX_ITER, SEED)
    schema = "centre int, indices array<int>, values array<double>"
    if not len(centres):
        return spark.createDataFrame([], "centre int, points bigint, indices array<int>, values array<double>")
    scaled.select("line_id", nearest(centres).alias("n")).select("line_id", "n.*").write.parquet(f"{out}/assigned")
    sizes = spark.read.parquet(f"{out}/assigned").groupBy("centre").agg(F.count("*").alias("points"))
    rows = [(i, scaling.positions[c != 0].tolist(), c[c != 0].tolist()) for i, c in enumerate(centres)]
    return spark.createDataFrame(rows, schema).join(sizes, "centre", "left").select(
        "centre", F.coalesce("points", F.lit(0)).cast("long").alias("points"), "indices", "values"
    )


def classify_wide_lines(lines: DataFrame, num_features: int, smoothing: float = 1.0, out: str | None = None) -> DataFrame:
    """Learns the labels of the train lines by naive Bayes and predicts those of all others: ``line_id, label, prediction``.

    Lines are split by a hash of their id. ``out`` gets the predictions and their accuracy. No train lines, no rows.
    """
    spark = lines.sparkSession
    out = out or fresh_path(spark, "wide_bayes")
    points = keyed_split(accepted_points(lines, num_features, out))
    model = fit_sparse_bayes(points.where("split = 'train'"), num_features, smoothing)
    if not len(model.labels):
        return spark.createDataFrame([], "line_id bigint, label double, prediction double")
    held_out = points.where("split <> 'train'")
    held_out.select("line_id", "label", predict_sparse_bayes(model).alias("prediction")).write.parquet(f"{out}/predictions")
    predictions = spark.read.parquet(f"{out}/predictions")
    accuracy(predictions).write.parquet(f"{out}/accuracy")
    return predictions
