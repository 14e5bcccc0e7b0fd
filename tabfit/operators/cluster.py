"""Clustering: Gaussian mixtures and k-means, both from several starts, and distance-based scoring.

Around the fits sit exact costs of final centres, nearest-centre assignment and per-label
centroids. Centres are model-sized (k x d numbers) and are shipped to tasks as small NumPy arrays;
point data never leaves the executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions.plan import persisted
from tabfit.functions.vectors import argmin_index, squared_distance
from tabfit.operators.passes import ROWS, as_array, packed, summed

#: Points of a mixture fit in one partition, and those whose products a task holds at a time.
PART_POINTS, MIXTURE_ROWS = 50_000, 128
#: Least variance of a component, as a share of that of all points; variance below which a direction counts as constant.
LEAST_VARIANCE, STILL_VARIANCE = 1e-6, 1e-14
#: Random draws that run side by side.
PARALLEL_DRAWS = 4
#: k-means ends when no centre moves further.
STILL = 1e-4


# ---------------------------------------------------------------------------------------------
# Gaussian mixture


@dataclass
class Mixture:
    """A fitted mixture.

    ``axes`` turns a point, divided by ``unit`` and followed by a 1, into coordinates in which all data have mean 0 and
    unit covariance. ``terms`` has a row for each component, which turns their ``products`` into its log density.
    """

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    unit: float
    axes: np.ndarray
    terms: np.ndarray
    log_likelihood: float


def density_unit(df: DataFrame, col: str = "features") -> float:
    """The unit in which a Gaussian as wide as the data has a typical density of 1, whatever the number of features.

    That is sqrt(2 pi e) times the root of the features' mean variance; 1 if no feature varies.
    """
    variance = df.select(Summarizer.variance(array_to_vector(col))).first()[0].toArray()
    return float(np.sqrt(2 * np.pi * np.e * variance.mean())) if variance.any() else 1.0


def products(z: np.ndarray) -> np.ndarray:
    """Products of all pairs of rows, each pair once. Their sums over the columns hold the second moments."""
    return np.concatenate([z[i] * z[i:] for i in range(len(z))])


def symmetric(cells: np.ndarray, size: int) -> np.ndarray:
    """The symmetric matrices whose upper triangles are given as ``products`` orders them."""
    found = np.zeros((*cells.shape[:-1], size, size))
    rows, columns = np.triu_indices(size)
    found[..., rows, columns] = found[..., columns, rows] = cells
    return found


def main_axes(blocks: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``axes`` of packed points that end with a 1, and the matrix that leads back.

    Directions in which the points do not vary are left out.
    """
    sums = summed(blocks, lambda z: z.reshape(width + 1, -1).sum(axis=1), width + 1)
    centred = np.eye(width + 1)
    centred[:-1, -1] = -sums[:-1] / sums[-1]
    cells = (width + 1) * (width + 2) // 2
    moments = summed(blocks, lambda z: products(centred @ z.reshape(width + 1, -1)).sum(axis=1), cells)
    spread, directions = np.linalg.eigh(symmetric(moments, width + 1)[:-1, :-1] / sums[-1])
    used = spread > STILL_VARIANCE
    scale, directions = np.sqrt(spread[used]), directions[:, used]
    axes, back = np.zeros((len(scale) + 1, width + 1)), np.zeros((width + 1, len(scale) + 1))
    axes[:-1], back[:-1, :-1] = (directions / scale).T @ centred[:-1], directions * scale
    back[:-1, -1] = -centred[:-1, -1]
    axes[-1, -1] = back[-1, -1] = 1
    return axes, back


def likeliest_parts(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Gaussians whose points have these summed ``products``: weights, means, variances along their main axes, and those axes.

    No variance falls below ``LEAST_VARIANCE``, as a component on equal points would be infinitely likely.
    """
    held = np.maximum(sums[:, -1, -1], np.finfo(float).tiny)
    means = sums[:, :-1, -1] / held[:, None]
    spread, directions = np.linalg.eigh(sums[:, :-1, :-1] / held[:, None, None] - means[:, :, None] * means[:, None])
    return held / held.sum(), means, np.maximum(spread, LEAST_VARIANCE), directions


def density_terms(sums: np.ndarray) -> np.ndarray:
    """The ``terms`` of the likeliest parts: log of weight times density, as a weighted sum of a point's ``products``."""
    weights, means, spread, directions = likeliest_parts(sums)
    inverse = directions / spread[:, None] @ directions.transpose(0, 2, 1)
    pull = np.einsum("kij,kj->ki", inverse, means)
    found = np.zeros(sums.shape)
    found[:, :-1, :-1], found[:, :-1, -1] = -inverse / 2, pull / 2
    found[:, -1, -1] = np.log(weights) - (np.log(2 * np.pi * spread).sum(axis=1) + (pull * means).sum(axis=1)) / 2
    rows, columns = np.triu_indices(sums.shape[1])
    return found[:, rows, columns] * np.where(rows == columns, 1, 2)


def memberships(logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the components, on the last axis but one, in each point, and the log of their summed densities."""
    top = logs.max(axis=-2, keepdims=True)
    shares = np.exp(logs - top)
    total = shares.sum(axis=-2, keepdims=True)
    return shares / total, (top + np.log(total))[..., 0, :]


def mixture_sums(blocks: DataFrame, axes: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For several mixtures, in one pass: log likelihoods, and summed products of each component's share of the points."""
    fits, k, cells = terms.shape

    def fold(z: np.ndarray) -> np.ndarray:
        z, total = z.reshape(axes.shape[1], -1), np.zeros(fits * (1 + k * cells))
        for at in range(0, z.shape[1], MIXTURE_ROWS):
            found = products(axes @ z[:, at : at + MIXTURE_ROWS])
            shares, logs = memberships((terms.reshape(-1, cells) @ found).reshape(fits, k, -1))
            total[:fits] += logs.sum(axis=1)
            total[fits:] += (shares.reshape(fits * k, -1) @ found.T).ravel()
        return total

    sums = summed(blocks, fold, fits * (1 + k * cells))
    return sums[:fits], symmetric(sums[fits:].reshape(fits, k, cells), len(axes))


def first_sums(run: KMeansRun, unit: float, n: int, axes: np.ndarray, back: np.ndarray) -> np.ndarray:
    """Summed ``products`` of equally many points spread evenly about each centre of a k-means run; random ones where it has too few."""
    found, size = run.centres / unit, len(axes) - 1
    means = np.random.default_rng(run.seed).normal(size=(run.k, size))
    if len(found):
        means[: len(found)] = np.column_stack([found, np.ones(len(found))]) @ axes[:-1].T
    ended = np.column_stack([means, np.ones(run.k)])
    sums = ended[:, :, None] * ended[:, None]
    variance = run.sse / unit**2 / (n * max(len(back) - 1, 1)) / (back[:-1, :-1] ** 2).sum(axis=0)
    sums[:, range(size), range(size)] += np.maximum(variance, LEAST_VARIANCE)
    return sums * n / run.k


def fit_gmm(
    df: DataFrame, k: int = 5, tol: float = 1e-3, max_iter: int = 1000, seed: int = 42, col: str = "features",
    unit: float | None = None, starts: int = 3,
) -> Mixture:
    """The likeliest of several Gaussian mixtures with full covariances, which start from k-means with different seeds.

    Each is fitted by expectation maximisation until a step raises the log likelihood of all points by at most ``tol``.
    All fits share each pass over the points, in which tasks multiply NumPy matrices. Values are divided by ``unit`` first,
    by default ``density_unit``. Without points, the mixture has no components.
    """
    with persisted(df.select(F.col(col).alias("features"))) as data:
        n = data.count()
        if n == 0:
            return Mixture(np.zeros(0), np.zeros((0, 0)), np.zeros((0, 0, 0)), 1.0, np.eye(1), np.zeros((0, 1)), 0.0)
        width = len(data.first()[0])
        unit = (density_unit(data) if width else 1.0) if unit is None else unit
        ended = F.concat(F.transform("features", lambda x: x / unit), F.array(F.lit(1.0)))
        parts = min(df.sparkSession.sparkContext.defaultParallelism, 1 + n // ROWS) + n // PART_POINTS
        blocks = packed(data.select(ended.alias("z")), parts)
        runs = kmeans_restarts(data, [k], starts, seed=seed) if width else [KMeansRun(0, 0, k, np.zeros((0, 0)))]
        with persisted(blocks):
            axes, back = main_axes(blocks, width)
            fits = [(-np.inf, first_sums(run, unit, n, axes, back)) for run in runs]
            moving = list(range(len(fits)))
            for _ in range(max_iter):
                logs, sums = mixture_sums(blocks, axes, np.array([density_terms(fits[i][1]) for i in moving]))
                # A step never leads down, except by rounding.
                rising = [log - fits[i][0] > tol for i, log in zip(moving, logs.tolist())]
                for i, log, own, rises in zip(moving, logs.tolist(), sums, rising):
                    if rises:
                        fits[i] = log, own
                moving = [i for i, rises in zip(moving, rising) if rises]
                if not moving:
                    break
    log, best = max(fits, key=lambda fit: fit[0])
    weights, means, spread, directions = likeliest_parts(best)
    wide = back[:-1, :-1] @ directions * np.sqrt(spread)[:, None] * unit
    means = (means @ back[:-1, :-1].T + back[:-1, -1]) * unit
    return Mixture(weights, means, wide @ wide.transpose(0, 2, 1), unit, axes, density_terms(best), log)


def gmm_components(spark: SparkSession, mixture: Mixture) -> DataFrame:
    """``component, weight, mean, covariance`` (covariance as d rows of length d)."""
    parts = zip(mixture.weights.tolist(), mixture.means.tolist(), mixture.covariances.tolist())
    return spark.createDataFrame(
        [(i, *part) for i, part in enumerate(parts)], "component int, weight double, mean array<double>, covariance array<array<double>>"
    )


def gmm_probabilities(mixture: Mixture, df: DataFrame, col: str = "features", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Posterior membership probabilities per row: ``keep..., probabilities``."""
    unit, axes, terms = mixture.unit, mixture.axes, mixture.terms

    @F.arrow_udf("array<double>")
    def score(points: pa.Array) -> pa.Array:
        found = []
        for at in range(0, len(points), MIXTURE_ROWS):
            x = as_array(points[at : at + MIXTURE_ROWS]).T / unit
            found += memberships(terms @ products(axes @ np.vstack([x, np.ones(x.shape[1])])))[0].T.tolist()
        return pa.array(found, pa.list_(pa.float64()))

    return df.select(*keep, score(col).alias("probabilities"))


def most_probable(probabilities: DataFrame) -> DataFrame:
    """Add ``component``: the position of the largest probability (smaller index on ties)."""
    held = F.col("probabilities")
    return probabilities.withColumn("component", F.array_position(held, F.array_max(held)).cast("int") - 1)


# ---------------------------------------------------------------------------------------------
# k-means


@dataclass
class KMeansRun:
    start: int
    seed: int
    k: int
    centres: np.ndarray
    sse: float = 0.0
    sum_distance: float = 0.0


def nearest_rows(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Index of the centre closest to each row of ``x``."""
    return (x @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)


def cluster_costs(df: DataFrame, centre_sets: Sequence[np.ndarray], col: str = "features") -> list[tuple[float, float]]:
    """(sse, sum of distances) to the nearest centre, for every centre set, in one pass."""
    sets = [np.asarray(c, dtype=float) for c in centre_sets]

    def fold(x: np.ndarray) -> np.ndarray:
        squares = [((x - c[nearest_rows(x, c)]) ** 2).sum(axis=1) for c in sets]
        return np.array([(s.sum(), np.sqrt(s).sum()) for s in squares]).ravel()

    return [(float(sse), float(distance)) for sse, distance in summed(df.select(col), fold, 2 * len(sets)).reshape(-1, 2)]


def random_points(df: DataFrame, count: int, seeds: Sequence[int], col: str = "features") -> list[np.ndarray]:
    """For each seed, ``count`` rows drawn at random, or all if there are fewer."""

    def draw(seed: int) -> np.ndarray:
        return np.array([r[0] for r in df.select(col).orderBy(F.rand(seed)).limit(count).collect()])

    with ThreadPool(PARALLEL_DRAWS) as pool:
        return pool.map(draw, seeds, chunksize=1)


def moved_centres(df: DataFrame, centre_sets: Sequence[np.ndarray], col: str = "features") -> list[np.ndarray]:
    """Each centre moved to the mean of the points closest to it, for every centre set, in one pass.

    A centre without points stays.
    """
    width, ends = centre_sets[0].shape[1], np.cumsum([len(c) for c in centre_sets])

    def fold(x: np.ndarray) -> np.ndarray:
        x1 = np.column_stack([x, np.ones(len(x))])
        closest = [nearest_rows(x, c)[:, None] == np.arange(len(c)) for c in centre_sets]
        return np.concatenate([(own.T.astype(float) @ x1).ravel() for own in closest])

    sums = np.split(summed(df.select(col), fold, ends[-1] * (width + 1)).reshape(-1, width + 1), ends[:-1])
    return [np.where(s[:, -1:] > 0, s[:, :-1] / np.maximum(s[:, -1:], 1), c) for s, c in zip(sums, centre_sets)]


def kmeans_restarts(
    df: DataFrame, ks: Sequence[int], starts: int = 10, max_iter: int = 10, seed: int = 42, col: str = "features"
) -> list[KMeansRun]:
    """k-means for every k from ``starts`` random starts (seed, seed + 1, ...), with exact final costs.

    All runs share each pass over the points, so more starts or sizes take no more passes. A run ends when no centre
    moves by more than ``STILL``. Without points, every run has no centres and costs 0.
    """
    data = df.select(col).persist()
    runs = [KMeansRun(s + 1, seed + s, k, np.zeros((0, 0))) for k in ks for s in range(starts)]
    try:
        if data.count() == 0:
            return runs
        drawn = random_points(data, max(ks), range(seed, seed + starts), col)
        for run in runs:
            run.centres = np.unique(drawn[run.start - 1][: run.k], axis=0)
        moving = runs
        for _ in range(max_iter):
            before = [run.centres for run in moving]
            for run, centres in zip(moving, moved_centres(data, before, col)):
                run.centres = centres
            moving = [run for run, old in zip(moving, before) if np.linalg.norm(run.centres - old, axis=1).max() > STILL]
            if not moving:
                break
        for run, (sse, distance) in zip(runs, cluster_costs(data, [r.centres for r in runs], col)):
            run.sse, run.sum_distance = sse, distance
        return runs
    finally:
        data.unpersist()


def best_run(runs: Sequence[KMeansRun]) -> KMeansRun:
    """Lowest cost; the earlier start wins ties."""
    best = runs[0]
    for r in runs[1:]:
        if r.sse < best.sse:
            best = r
    return best


def ordered_centres(centres: np.ndarray) -> list[list[float]]:
    """Centres sorted lexicographically by coordinates."""
    return sorted([[float(v) for v in c] for c in centres])


# ---------------------------------------------------------------------------------------------
# Nearest centre


def label_centroids(df: DataFrame, width: int, label: str = "label", col: str = "features") -> tuple[list[float], np.ndarray]:
    """Per-label mean vectors (labels ascending)."""
    rows = (
        df.select(F.col(label).alias("_c"), F.posexplode(col).alias("j", "x"))
        .groupBy("_c", "j")
        .agg(F.avg("x").alias("m"))
        .collect()
    )
    labels = sorted({float(r["_c"]) for r in rows})
    pos = {lab: i for i, lab in enumerate(labels)}
    out = np.zeros((len(labels), width))
    for r in rows:
        out[pos[float(r["_c"])], int(r["j"])] = r["m"]
    return labels, out


def nearest_centre(df: DataFrame, names: Sequence[float], centres: np.ndarray, keep: Sequence[str], col: str = "features") -> DataFrame:
    """Add ``nearest`` (name of the closest centre, first on ties) and ``distance`` (Euclidean).

    Centres are inlined as literals and the distances are plain arithmetic, so scoring stays in
    generated JVM code; a point needs no join with the centres.
    """
    cs = np.asarray(centres, dtype=float)
    d2 = [squared_distance(F.col(col), list(c)) for c in cs]
    staged = df.select(*keep, F.array(*d2).alias("_d2"))
    idx, best = argmin_index([F.col("_d2").getItem(i) for i in range(len(cs))])
    name = F.element_at(F.array(*[F.lit(float(n)) for n in names]), idx + 1)
    return staged.select(*keep, name.alias("nearest"), F.sqrt(best).alias("distance"))
