"""Unlabelled dense vectors: parse, quarantine and profile the ``vector_lines`` landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions.plan import persisted
from tabfit.operators import stats
from tabfit.operators.cluster import best_run, kmeans_restarts, nearest_centre
from tabfit.operators.features import scale_array
from tabfit.session import fresh_path
from tabfit.sources import vectors as vector_source
from tabfit.sources.landing import VECTOR_LINES, read_table

WIDTH = vector_source.DEFAULT_WIDTH


def lines(spark: SparkSession, tables: str) -> DataFrame:
    """The vector_lines landing table."""
    return read_table(spark, tables, VECTOR_LINES)


def dense_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Valid lines as ``line_id, features`` (8 doubles, unrounded)."""
    return vector_source.dense_vectors(lines(spark, tables), WIDTH)


def vector_line_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Invalid lines with reason empty / bad_number / wrong_width."""
    return vector_source.vector_line_rejects(lines(spark, tables), WIDTH)


def vector_feature_moments(spark: SparkSession, tables: str) -> DataFrame:
    """Mean and sample deviation per position of the valid vectors."""
    return stats.vector_moments(dense_vectors(spark, tables), WIDTH)


def cluster_vector_lines(vector_lines: DataFrame, k: int = 5, width: int = WIDTH, out: str | None = None) -> DataFrame:
    """Scales the valid vectors to unit variance, clusters them and tells each one's centre and distance to it.

    ``out`` gets the rejected lines and the centres with their number of vectors.
    """
    spark = vector_lines.sparkSession
    out = out or fresh_path(spark, "vector_clustering")
    vector_source.classify_vector_lines(vector_lines, width).write.parquet(f"{out}/classified")
    judged = spark.read.parquet(f"{out}/classified")
    judged.where("reason is not null").select("line_id", "reason").write.parquet(f"{out}/rejects")
    points = judged.where("reason is null").select("line_id", "features")
    with persisted(points) as cached:
        spread = [r["std"] for r in stats.vector_moments(cached, width).orderBy("feature").collect()]
        scaled = points.withColumn("features", scale_array(F.col("features"), spread))
        centres = best_run(kmeans_restarts(scaled, [k])).centres
    if not len(centres):
        return spark.createDataFrame([], "line_id bigint, features array<double>, centre array<double>, distance double")
    near = nearest_centre(scaled, range(len(centres)), centres, ["line_id", "features"])
    coordinates = F.array(*[F.lit(c) for c in centres.tolist()])
    near.select("line_id", "features", F.get(coordinates, F.col("nearest").cast("int")).alias("centre"), "distance").write.parquet(f"{out}/assigned")
    found = spark.read.parquet(f"{out}/assigned")
    found.groupBy("centre").agg(F.count("*").alias("vectors")).write.parquet(f"{out}/centres")
    return found


def vector_clustering_job(spark: SparkSession, tables: str) -> DataFrame:
    """Nearest of five k-means centres for every vector of the landing table."""
    return cluster_vector_lines(lines(spark, tables))
