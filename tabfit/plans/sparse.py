"""LIBSVM clustering: parse, profile, densify, scale, fit mixtures and k-means, score centres.

Input is the ``sparse_lines`` landing table. The vector width is data-dependent (the largest index
seen), so jobs first read it with one aggregate and then build fixed-width dense arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions.plan import persisted
from tabfit.operators import stats
from tabfit.operators.cluster import (
    Mixture,
    best_run,
    fit_gmm,
    gmm_components,
    gmm_probabilities,
    kmeans_restarts,
    label_centroids,
    most_probable,
    nearest_centre,
    ordered_centres,
)
from tabfit.operators.features import densify, scale_array
from tabfit.sources import libsvm
from tabfit.sources.landing import SPARSE_LINES, read_table, upload_date

GMM_K = 5
GMM_TOL = 1e-3
GMM_MAX_ITER = 1000
GMM_STARTS = 3
SEED = 42
KMEANS_K = 5
KMEANS_STARTS = 10
KMEANS_MAX_ITER = 10
ELBOW_KS = tuple(range(2, 21, 2))


def lines(spark: SparkSession, tables: str) -> DataFrame:
    """The sparse_lines landing table."""
    return read_table(spark, tables, SPARSE_LINES)


def sparse_points(spark: SparkSession, tables: str) -> DataFrame:
    """Valid lines as a label plus 0-based ``indices`` and ``values``."""
    return libsvm.sparse_points(lines(spark, tables))


def sparse_line_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Invalid lines with reason bad_label / bad_item / unordered (blank and # lines are skipped)."""
    return libsvm.sparse_line_rejects(lines(spark, tables))


def width_profile(points: DataFrame) -> DataFrame:
    """Points, vector width and stored entries per point, from one aggregate."""
    n = F.size("indices")
    return points.agg(
        F.count(F.lit(1)).alias("points"),
        F.coalesce(F.max(F.array_max("indices") + 1), F.lit(0)).cast("int").alias("width"),
        F.min(n).cast("int").alias("min_entries"),
        F.max(n).cast("int").alias("max_entries"),
        F.avg(n).alias("mean_entries"),
    )


def sparse_width_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Vector width and stored-entry counts over all valid points."""
    return width_profile(sparse_points(spark, tables))


def point_shape(points: DataFrame) -> tuple[int, int]:
    """Number of points and their common width (largest index + 1, 0 when no entries)."""
    found = width_profile(points).first()
    return found["points"], found["width"]


def densified(points: DataFrame, width: int) -> DataFrame:
    """``line_id, label`` and dense ``features`` of length ``width``."""
    return points.select("line_id", "label", densify(F.col("indices"), F.col("values"), width).alias("features"))


def sparse_densified(spark: SparkSession, tables: str) -> DataFrame:
    """Valid points as dense vectors of the common width."""
    pts = sparse_points(spark, tables)
    return densified(pts, point_shape(pts)[1])


def sparse_feature_moments(spark: SparkSession, tables: str) -> DataFrame:
    """Mean and sample deviation per position, absent entries counted as zero."""
    pts = sparse_points(spark, tables)
    return stats.sparse_moments(pts, *point_shape(pts))


def scaled(points: DataFrame, moments: DataFrame, width: int, centred: bool = False) -> DataFrame:
    """Dense vectors divided by each position's deviation, after its mean is taken off if ``centred``."""
    found = moments.orderBy("feature").collect()
    means = [r["mean"] for r in found] if centred else None
    return densified(points, width).withColumn("features", scale_array(F.col("features"), [r["std"] for r in found], means))


def _scaled_points(spark: SparkSession, tables: str, centred: bool) -> tuple[DataFrame, int]:
    pts = sparse_points(spark, tables)
    with persisted(pts) as cached:
        rows, width = point_shape(cached)
        return scaled(pts, stats.sparse_moments(cached, rows, width), width, centred), width


def unit_variance(spark: SparkSession, tables: str) -> tuple[DataFrame, int]:
    """Dense vectors divided by each position's sample deviation (no centring), and their width."""
    return _scaled_points(spark, tables, centred=False)


def sparse_unit_variance(spark: SparkSession, tables: str) -> DataFrame:
    """Dense vectors scaled to unit variance per position (no centring)."""
    return unit_variance(spark, tables)[0]


def sparse_standardized(spark: SparkSession, tables: str) -> DataFrame:
    """Dense vectors centred and scaled per position."""
    return _scaled_points(spark, tables, centred=True)[0]


def sparse_label_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Valid points per label."""
    return stats.value_counts(sparse_points(spark, tables), "label", "points")


# ---------------------------------------------------------------------------------------------
# Per-label centres


def sparse_nearest_label_centroid(spark: SparkSession, tables: str) -> DataFrame:
    """Nearest per-label mean of the unit-variance vectors, with the Euclidean distance."""
    uv, d = unit_variance(spark, tables)
    with persisted(uv) as cached:
        labels, centres = label_centroids(cached, d)
    if not labels:
        return spark.createDataFrame([], "line_id bigint, label double, nearest_label double, distance double")
    out = nearest_centre(uv, labels, centres, ["line_id", "label"])
    return out.select("line_id", "label", F.col("nearest").alias("nearest_label"), "distance")


def sparse_label_centroid_cost(spark: SparkSession, tables: str) -> DataFrame:
    """Points, summed distance, summed squared distance and label agreement of the per-label centres."""
    near = sparse_nearest_label_centroid(spark, tables)
    return near.agg(
        F.count(F.lit(1)).alias("points"),
        F.coalesce(F.sum("distance"), F.lit(0.0)).alias("sum_distance"),
        F.coalesce(F.sum(F.col("distance") * F.col("distance")), F.lit(0.0)).alias("sse"),
        F.try_divide(F.sum((F.col("nearest_label") == F.col("label")).cast("double")), F.count(F.lit(1))).alias("agreement"),
    )


# ---------------------------------------------------------------------------------------------
# Gaussian mixture


def fitted_mixture(spark: SparkSession, tables: str, k: int = GMM_K) -> tuple[Mixture, DataFrame]:
    """A mixture fitted to the unit-variance vectors, and those vectors."""
    points, _ = unit_variance(spark, tables)
    return fit_gmm(points, k, GMM_TOL, GMM_MAX_ITER, SEED, starts=GMM_STARTS), points


def sparse_gmm_components(spark: SparkSession, tables: str) -> DataFrame:
    """Weight, mean and covariance of each mixture component."""
    return gmm_components(spark, fitted_mixture(spark, tables)[0])


def sparse_gmm_soft_assignments(spark: SparkSession, tables: str) -> DataFrame:
    """Posterior component probabilities of every point."""
    return gmm_probabilities(*fitted_mixture(spark, tables))


def sparse_gmm_cluster_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Points per most probable component."""
    return stats.value_counts(most_probable(sparse_gmm_soft_assignments(spark, tables)), "component", "points")


# ---------------------------------------------------------------------------------------------
# k-means


def _restarts(spark: SparkSession, tables: str, ks):
    uv, _ = unit_variance(spark, tables)
    return kmeans_restarts(uv, ks, KMEANS_STARTS, KMEANS_MAX_ITER, SEED)


def sparse_kmeans_centres(spark: SparkSession, tables: str) -> DataFrame:
    """Centres of the best of ten random k-means starts (k = 5), in coordinate order."""
    best = best_run(_restarts(spark, tables, [KMEANS_K]))
    rows = [(i, c) for i, c in enumerate(ordered_centres(best.centres))]
    return spark.createDataFrame(rows, "centre int, coordinates array<double>")


def sparse_kmeans_restart_costs(spark: SparkSession, tables: str) -> DataFrame:
    """Final cost of each of the ten random starts."""
    runs = _restarts(spark, tables, [KMEANS_K])
    return spark.createDataFrame([(r.start, r.sse) for r in runs], "start int, cost double")


def sparse_cluster_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Points per k-means cluster and label, to see whether clusters found without labels match them."""
    points, _ = unit_variance(spark, tables)
    centres = ordered_centres(best_run(kmeans_restarts(points, [KMEANS_K], KMEANS_STARTS, KMEANS_MAX_ITER, SEED)).centres)
    if not centres:
        return spark.createDataFrame([], "centre int, label double, points bigint")
    near = nearest_centre(points, range(len(centres)), centres, ["label"])
    return near.groupBy(F.col("nearest").cast("int").alias("centre"), "label").agg(F.count(F.lit(1)).alias("points"))


def sparse_new_upload_clusters(
    spark: SparkSession, tables: str, cut: str = "2026-09-01", num_features: int = 40, k: int = KMEANS_K
) -> DataFrame:
    """Points uploaded from ``cut`` on, scaled and clustered by what earlier uploads taught.

    Points without an upload date or with an index above ``num_features`` are left out.
    """
    judged = libsvm.classify_sparse_lines(lines(spark, tables), num_features=num_features).where("reason is null")
    points = judged.withColumn("day", upload_date("file_name"))
    old, new = points.where(F.col("day") < F.lit(cut).cast("date")), points.where(F.col("day") >= F.lit(cut).cast("date"))
    with persisted(old) as known:
        moments = stats.sparse_moments(known, known.count(), num_features)
        centres = best_run(kmeans_restarts(scaled(known, moments, num_features), [k], KMEANS_STARTS, KMEANS_MAX_ITER, SEED)).centres
        found = scaled(new, moments, num_features)
    if not len(centres):
        return spark.createDataFrame([], "line_id bigint, features array<double>, centre array<double>, distance double")
    near = nearest_centre(found, range(len(centres)), centres, ["line_id", "features"])
    coordinates = F.array(*[F.lit(c) for c in centres.tolist()])
    return near.select("line_id", "features", F.get(coordinates, F.col("nearest").cast("int")).alias("centre"), "distance")


def kmeans_elbow_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Best-of-ten k-means costs for k = 2, 4, ..., 20."""
    runs = _restarts(spark, tables, ELBOW_KS)
    rows = []
    for k in ELBOW_KS:
        best = best_run([r for r in runs if r.k == k])
        rows.append((k, best.sum_distance, best.sse))
    return spark.createDataFrame(rows, "k int, sum_distance double, sse double")


def sparse_upload_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected and skipped LIBSVM lines per upload file and reason, with the file's line count and share.

    Skipped lines (null, blank, ``#`` comments) are reported with reason 'skipped'. One pass: the
    classifier labels every line, one aggregate per (file, reason) -- a handful of rows per file --
    then a per-file window over those rows.
    """
    from pyspark.sql import Window

    judged = libsvm.classify_sparse_lines(lines(spark, tables), keep_skipped=True)
    per = judged.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("file_name"))
    return (
        per.withColumn("lines", total)
        .where(F.col("reason").isNotNull())
        .select("file_name", "reason", F.col("n").alias("rejects"), "lines", (F.col("n") / F.col("lines")).alias("share"))
    )
