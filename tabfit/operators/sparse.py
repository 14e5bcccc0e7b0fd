"""Scaling, clustering and naive Bayes on sparse vectors of any width.

Points have ``indices`` (ascending, from 0) and ``values``. Every step reads stored entries only, so a million
positions cost no more than the few that a point fills. Tasks get a model's numbers for the filled positions as
NumPy arrays, at most one for each position and class or centre.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.operators.bayes import class_sums
from tabfit.operators.stats import entry_moments

#: Fits from different starts that run side by side.
PARALLEL_FITS = 4


def _flat(lists: pd.Series, dtype) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype), *lists]).astype(dtype)


def entry_sums(indices: pd.Series, values: pd.Series, terms: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sums over the entries of each point: a row for each row that ``terms`` makes of all positions and values."""
    point = np.repeat(np.arange(len(indices)), [len(i) for i in indices])
    return np.array([np.bincount(point, t, len(indices)) for t in terms(_flat(indices, np.int64), _flat(values, float))])


@dataclass
class Scaling:
    """Positions whose values differ between points, with their mean and sample deviation."""

    positions: np.ndarray
    mean: np.ndarray
    std: np.ndarray

    @property
    def offset(self) -> np.ndarray:
        """What centring takes from the scaled value at each of the positions, absent entries included."""
        return self.mean / self.std


def fit_scaling(points: DataFrame) -> Scaling:
    found = entry_moments(points, points.count()).where("std > 0").orderBy("feature").toPandas()
    return Scaling(*(found[c].to_numpy() for c in ("feature", "mean", "std")))


def scaled_entries(points: DataFrame, scaling: Scaling) -> DataFrame:
    """Points with values of unit variance; entries at positions that don't vary are dropped, as they become 0.

    ``indices`` number the scaling's positions, so vectors are as wide as there are such positions.
    """

    @F.pandas_udf("indices array<int>, values array<double>")
    def scale(indices: pd.Series, values: pd.Series) -> pd.DataFrame:
        at, value = _flat(indices, np.int64), _flat(values, float)
        place = np.searchsorted(scaling.positions, at)
        kept = place < len(scaling.positions)
        kept[kept] = scaling.positions[place[kept]] == at[kept]
        ends = np.cumsum([len(i) for i in indices])
        ends = np.concatenate([[0], np.cumsum(kept)])[ends][:-1]
        place = place[kept]
        return pd.DataFrame({
            "indices": pd.Series(np.split(place.astype(np.int32), ends), dtype=object),
            "values": pd.Series(np.split(value[kept] / scaling.std[place], ends), dtype=object),
        })

    others = [c for c in points.columns if c not in ("indices", "values")]
    return points.select(*others, scale("indices", "values").alias("_s")).select(*others, "_s.indices", "_s.values")


def nearest(centres: np.ndarray) -> Column:
    """Number of the nearest centre and the distance to it, as |x - c|^2 = |c|^2 + the sum of (x - c)^2 - c^2 over entries."""
    lengths = (centres**2).sum(axis=1)

    @F.pandas_udf("centre int, distance double")
    def find(indices: pd.Series, values: pd.Series) -> pd.DataFrame:
        squares = lengths[:, None] + entry_sums(indices, values, lambda at, x: (x - centres[:, at]) ** 2 - centres[:, at] ** 2)
        best = squares.argmin(axis=0)
        return pd.DataFrame({"centre": best.astype(np.int32), "distance": np.sqrt(np.maximum(squares.min(axis=0), 0))})

    return find("indices", "values")


def fit_sparse_kmeans(points: DataFrame, width: int, k: int, starts: int = 10, max_iter: int = 10, seed: int = 42) -> np.ndarray:
    """Centres of the cheapest of several random k-means starts; none without points."""
    vector = F.udf(lambda at, x: Vectors.sparse(max(width, 1), at, x), VectorUDT())
    data = points.select("indices", "values", vector("indices", "values").alias("vector")).persist()

    def fit(start: int) -> tuple[float, int, np.ndarray]:
        model = KMeans(featuresCol="vector", k=k, initMode="random", maxIter=max_iter, seed=seed + start).fit(data)
        centres = np.array(model.clusterCenters())
        distance = data.select(nearest(centres).alias("n")).select("n.distance")
        return distance.agg(F.sum(F.col("distance") * F.col("distance"))).first()[0], start, centres

    try:
        if data.count() == 0:
            return np.zeros((0, width))
        with ThreadPool(PARALLEL_FITS) as pool:
            return min(pool.map(fit, range(starts), chunksize=1), key=lambda found: found[:2])[2]
    finally:
        data.unpersist()


@dataclass
class SparseBayes:
    """Log probabilities of the positions that training points fill, and of any other position, by class."""

    labels: np.ndarray
    log_prior: np.ndarray
    positions: np.ndarray
    log_prob: np.ndarray
    log_other: np.ndarray


def fit_sparse_bayes(points: DataFrame, width: int, smoothing: float = 1.0, label: str = "label") -> SparseBayes:
    """Multinomial naive Bayes over ``width`` positions; raises ValueError when a value is negative."""
    counts, sums = class_sums(points, label, F.col("indices"), F.col("values"))
    labels = sorted(counts)
    positions = np.array(sorted({j for held in sums.values() for j in held}), np.int64)
    totals = np.array([[sums.get(c, {}).get(j, 0.0) for j in positions.tolist()] for c in labels]).reshape(len(labels), len(positions))
    below = np.log(totals.sum(axis=1, keepdims=True) + width * smoothing)
    n = np.array([counts[c] for c in labels], float)
    return SparseBayes(
        np.array(labels), np.log((n + smoothing) / (n.sum() + len(n) * smoothing)), positions,
        np.log(totals + smoothing) - below, np.log(smoothing) - below[:, 0],
    )


def predict_sparse_bayes(model: SparseBayes) -> Column:
    """The likeliest label, the smallest on an exact tie."""
    known = np.column_stack([model.log_prob, model.log_other])

    @F.pandas_udf("double")
    def predict(indices: pd.Series, values: pd.Series) -> pd.Series:
        def terms(at: np.ndarray, x: np.ndarray) -> np.ndarray:
            place = np.searchsorted(model.positions, at)
            found = place < len(model.positions)
            found[found] = model.positions[place[found]] == at[found]
            return x * known[:, np.where(found, place, -1)]

        return pd.Series(model.labels[(model.log_prior[:, None] + entry_sums(indices, values, terms)).argmax(axis=0)])

    return predict("indices", "values")
