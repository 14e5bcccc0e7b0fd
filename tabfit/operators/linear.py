"""Linear and logistic models trained by full-batch gradient descent with an L2 penalty.

Update rule (both models), starting from zero weights (and an intercept weight of 1 when an
intercept is fitted, treated as a constant-1 feature and penalised like the others)::

    eta = step / sqrt(t)
    g   = mean((w.x - y) * x)            linear
    g   = mean((sigmoid(w.x) - y) * x)   logistic
    w'  = w * (1 - eta * reg) - eta * g
    stop when t > 1 and |w' - w| < 0.001 * max(|w'|, 1)

For the linear model the full-batch gradient depends on the data only through the Gram matrix of
``[x, 1, y]``, so one distributed pass (per-partition NumPy products, summed by a grouped
aggregate on the cluster) serves every iteration, step size and penalty; only that
(d+2) x (d+2) matrix reaches the Spark driver. The logistic gradient has no such summary and
takes one pass per iteration over a persisted frame, in which tasks add up NumPy arrays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.functions.numbers import finite_or_null
from tabfit.functions.plan import persisted
from tabfit.functions.vectors import dot
from tabfit.operators.passes import packed, summed

STOP_TOLERANCE = 1e-3
#: Parts of a gradient term that is summed exactly, and bits of each.
LIMBS, LIMB_BITS = 3, 25
#: Rows of an iterative fit in one partition.
PART_ROWS = 200_000


@dataclass
class Gram:
    """Sufficient statistics of a labelled frame: Z'Z for Z = [x_1..x_d, 1, y]."""

    width: int
    matrix: np.ndarray

    @property
    def n(self) -> float:
        return float(self.matrix[self.width, self.width])

    def design(self, intercept: bool) -> tuple[np.ndarray, np.ndarray]:
        """(X'X / n, X'y / n) for the design with or without the constant column."""
        k = self.width + (1 if intercept else 0)
        idx = list(range(self.width)) + ([self.width] if intercept else [])
        n = self.n
        a = self.matrix[np.ix_(idx, idx)] / n
        b = self.matrix[idx, self.width + 1] / n
        assert a.shape == (k, k)
        return a, b


def _partition_grams(width: int, label: str, col: str, key: str | None):
    size = width + 2

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict = {}
        for pdf in batches:
            if len(pdf) == 0:
                continue
            groups = [(None, pdf)] if key is None else list(pdf.groupby(key, dropna=False))
            for k, part in groups:
                z = np.empty((len(part), size))
                if width:
                    z[:, :width] = np.stack(part[col].to_numpy())
                z[:, width] = 1.0
                z[:, width + 1] = part[label].to_numpy(dtype=float)
                prod = z.T @ z
                acc[k] = acc[k] + prod if k in acc else prod
        if acc:
            yield pd.DataFrame({"key": list(acc), "part": [m.ravel().tolist() for m in acc.values()]})

    return run


def grams(df: DataFrame, width: int, key: str | None = None, label: str = "label", col: str = "features") -> dict:
    """Distributed Gram matrices of ``[features, 1, label]``, one per value of ``key``.

    Each task folds its rows into one (d+2)^2 partial per key with NumPy; the partials are summed
    by a grouped aggregate (partial aggregation per task, then a small shuffle keyed by matrix
    cell), so only the final matrices reach the Spark driver, however many partitions there are.
    """
    size = width + 2
    cols = [label, col] + ([key] if key else [])
    schema = f"key {'string' if key is None else dict(df.dtypes)[key]}, part array<double>"
    partials = df.select(*cols).mapInPandas(_partition_grams(width, label, col, key), schema)
    cells = (
        partials.select("key", F.posexplode("part").alias("cell", "v"))
        .groupBy("key", "cell")
        .agg(F.sum("v").alias("v"))
        .collect()
    )
    out: dict = {}
    for r in cells:
        m = out.setdefault(r["key"], np.zeros(size * size))
        m[r["cell"]] = r["v"]
    return {k: Gram(width, m.reshape(size, size)) for k, m in out.items()}


def gram(df: DataFrame, width: int, label: str = "label", col: str = "features") -> Gram:
    """Gram matrix of ``[features, 1, label]`` over the whole frame (zeros when it is empty)."""
    got = grams(df, width, None, label, col)
    return got.get(None, Gram(width, np.zeros((width + 2, width + 2))))


def gram_mse(g: Gram, model: "LinearModel") -> float | None:
    """Mean of (w.x + b - y)^2 over the rows summarised by ``g``; null when empty or not finite.

    With v = [w, b, -1] the mean is v' G v / n, so scoring any number of models costs no pass over
    the data.
    """
    if g.n == 0 or not model.finite:
        return None
    v = np.concatenate([np.asarray(model.weights, dtype=float), [model.intercept or 0.0, -1.0]])
    with np.errstate(all="ignore"):
        val = float(v @ g.matrix @ v) / g.n
    return val if math.isfinite(val) else None


@dataclass
class LinearModel:
    weights: np.ndarray
    intercept: float | None
    iterations_run: int
    step: float = 1.0
    reg: float = 0.0
    iterations: int = 0
    extra: dict = field(default_factory=dict)

    @property
    def finite(self) -> bool:
        vals = list(self.weights) + ([self.intercept] if self.intercept is not None else [])
        return bool(np.all(np.isfinite(np.asarray(vals, dtype=float)))) if vals else True

    def terms(self) -> list[tuple[str, float | None]]:
        out = [(f"f{j}", _clean(w)) for j, w in enumerate(self.weights)]
        if self.intercept is not None:
            out.append(("intercept", _clean(self.intercept)))
        return out


def _clean(v: float) -> float | None:
    v = float(v)
    return v if math.isfinite(v) else None


def descend(
    grad,
    start: np.ndarray,
    iterations: int,
    step: float,
    reg: float,
    path: list[np.ndarray] | None = None,
) -> tuple[np.ndarray, int]:
    """Run the shared update rule with gradient function ``grad``; returns (weights, updates made).

    The weights after each update are added to ``path`` if given.
    """
    w = start.astype(float).copy()
    ran = 0
    with np.errstate(all="ignore"):
        for t in range(1, iterations + 1):
            eta = step / math.sqrt(t)
            g = grad(w)
            w_new = w * (1.0 - eta * reg) - eta * g
            ran = t
            diff = float(np.linalg.norm(w_new - w))
            scale = max(float(np.linalg.norm(w_new)), 1.0)
            w = w_new
            if path is not None:
                path.append(w)
            if t > 1 and diff < STOP_TOLERANCE * scale:
                break
    return w, ran


def fit_linear_from_gram(
    g: Gram,
    iterations: int,
    step: float = 1.0,
    reg: float = 0.1,
    intercept: bool = True,
) -> LinearModel:
    """Full-batch descent on the normal-equation summary; exact for mean((w.x - y) x)."""
    a, b = g.design(intercept)
    start = np.zeros(a.shape[0])
    if intercept:
        start[-1] = 1.0
    if g.n == 0:
        bad = np.full(a.shape[0], np.nan)
        return LinearModel(bad[: g.width], float("nan") if intercept else None, 0, step, reg, iterations)
    w, ran = descend(lambda v: a @ v - b, start, iterations, step, reg)
    if intercept:
        return LinearModel(w[:-1], float(w[-1]), ran, step, reg, iterations)
    return LinearModel(w, None, ran, step, reg, iterations)


def fit_linear(
    df: DataFrame,
    width: int,
    iterations: int,
    step: float = 1.0,
    reg: float = 0.1,
    intercept: bool = True,
) -> LinearModel:
    """``LinearRegressionWithSGD``-style fit (full batch) from one distributed pass."""
    return fit_linear_from_gram(gram(df, width), iterations, step, reg, intercept)


def ridge_closed_form(g: Gram, reg: float) -> LinearModel:
    """Minimiser of (1/2n)|Xw + b - y|^2 + (reg/2)(|w|^2 + b^2): (X'X/n + reg I) w = X'y/n."""
    a, b = g.design(True)
    w = np.linalg.solve(a + reg * np.eye(a.shape[0]), b)
    return LinearModel(w[:-1], float(w[-1]), 0, 0.0, reg, 0)


def predict_linear(model: LinearModel, features: Column) -> Column:
    """w.x + b as a column; null when the model or the result is not finite."""
    if not model.finite:
        return F.lit(None).cast("double")
    pred = dot(features, list(model.weights))
    if model.intercept is not None:
        pred = pred + F.lit(float(model.intercept))
    return finite_or_null(pred)


def squared_error(label: Column, prediction: Column) -> Column:
    """(label - prediction)^2, null when not finite."""
    return finite_or_null(F.pow(label - prediction, 2))


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def fit_logistic(
    df: DataFrame,
    width: int,
    iterations: int = 100,
    step: float = 1.0,
    reg: float = 0.01,
    label: str = "label",
    col: str = "features",
) -> LinearModel:
    """Binary logistic regression without intercept by full-batch descent.

    Unscaled descent with a large step is chaotic: the rounding of a floating-point sum, which
    depends on how rows are partitioned, changes the final weights. Each gradient term is
    therefore cut into whole numbers (see ``limbs``), which are summed exactly. This makes every
    iteration -- and the fit -- independent of partitioning and row order.

    The training frame is persisted in blocks of rows for the iterations (recomputed from its source if an
    executor is lost) and released afterwards; each iteration is one pass over them.
    """
    context = df.sparkSession.sparkContext
    data = _iteration_frame(df.select(F.col(label).cast("double").alias("label"), F.col(col).alias("features")))
    try:
        tops = [F.max(F.abs(F.get("features", F.lit(j)))).alias(f"top{j}") for j in range(width)]
        sizes = data.agg(F.count(F.lit(1)).alias("n"), *tops).first()
        n = sizes["n"]
        # Powers of two above the largest value of each feature, so that terms lie between -1 and 1.
        scales = np.array([2.0 ** math.frexp(sizes[f"top{j}"] or 0.0)[1] for j in range(width)])

        scaled = F.transform("features", lambda x, j: x / F.get(F.lit(scales.tolist()), j))
        blocks = packed(data.select("label", scaled.alias("features")), context.defaultParallelism + n // PART_ROWS)

        def grad(w: np.ndarray) -> np.ndarray:
            if n == 0 or not np.all(np.isfinite(w)):
                return np.full(width, np.nan)

            def fold(labels: np.ndarray, x: np.ndarray) -> np.ndarray:
                x = x.reshape(width, len(labels))
                # Added up feature by feature, as a matrix product may round differently in blocks of other sizes.
                z = sum(x[j] * (w[j] * scales[j]) for j in range(width))
                with np.errstate(over="ignore"):
                    residuals = 1 / (1 + np.exp(-z)) - labels
                return limbs(residuals * x).sum(axis=2).ravel()

            sums = summed(blocks, fold, LIMBS * width, int).reshape(LIMBS, width)
            total = [sum(int(v) << LIMB_BITS * (LIMBS - 1 - i) for i, v in enumerate(part)) for part in sums.T]
            return np.array([t / (n << LIMB_BITS * LIMBS) for t in total]) * scales

        path: list[np.ndarray] = []
        with persisted(blocks):
            w, ran = descend(grad, np.zeros(width), iterations, step, reg, path)
    finally:
        data.unpersist()
    return LinearModel(w, None, ran, step, reg, iterations, {"path": path})


def limbs(terms: np.ndarray) -> np.ndarray:
    """Numbers between -1 and 1 as ``LIMBS`` whole numbers of ``LIMB_BITS`` bits, the highest first.

    Together they hold ``LIMB_BITS * LIMBS`` binary places, more than a double has. Sums of 2^38 such numbers are exact.
    """
    found = []
    for _ in range(LIMBS):
        terms = terms * 2.0**LIMB_BITS
        found.append(np.rint(terms))
        terms = terms - found[-1]
    return np.array(found).astype(np.int64)


def _iteration_frame(df: DataFrame) -> DataFrame:
    """The input of an iterative fit, with its lineage cut.

    Checkpointed to the shared checkpoint folder when one is configured (durable if executors are
    lost, and every iteration then plans against a plain scan); otherwise persisted.
    """
    from tabfit.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def predict_logistic_score(model: LinearModel, features: Column) -> Column:
    return sigmoid(dot(features, list(model.weights)))


def standardized_ridge(g: Gram, constant: np.ndarray, reg: float) -> LinearModel:
    """Minimiser of (1/2n)|Zw + b - y|^2 + (reg/2)|w|^2, where Z holds the standardised features; b has no penalty.

    Means and sample deviations follow from the same summary, so no pass over the data is needed. Positions
    where ``constant`` is true count as 0. The model takes features that are not standardised.
    """
    d, n = g.width, g.n
    mean = g.matrix[d] / n
    spread = g.matrix / n - np.outer(mean, mean)
    std = np.sqrt(np.maximum(np.diag(spread)[:d], 0) * n / max(n - 1, 1))
    used = np.flatnonzero(~constant & (std > 0))
    s, weights = std[used], np.zeros(d)
    weights[used] = np.linalg.solve(spread[np.ix_(used, used)] / np.outer(s, s) + reg * np.eye(len(used)), spread[used, d + 1] / s) / s
    return LinearModel(weights, float(mean[d + 1] - weights @ mean[:d]), 0, 0.0, reg, 0)


def fit_converged_logistic(df: DataFrame, reg: float = 0.01, label: str = "label", col: str = "features") -> LinearModel:
    """Minimiser of the mean logistic loss + (reg/2)|w|^2 with an intercept that has no penalty.

    Spark's own L-BFGS takes one aggregate for each step and stops when the loss stays the same. Raises ValueError
    when there are not both labels, as the loss then has no minimum.
    """
    data = df.select(F.col(label).alias("label"), array_to_vector(col).alias("vector"))
    if data.select("label").distinct().count() != 2:
        raise ValueError("a logistic fit needs rows of both labels")
    fit = LogisticRegression(featuresCol="vector", regParam=reg, standardization=False, tol=1e-14, maxIter=1000).fit(data)
    return LinearModel(fit.coefficients.toArray(), fit.intercept, fit.summary.totalIterations, 0.0, reg, 1000)


def logistic_loss(label: Column, z: Column) -> Column:
    """ln(1 + e^z) - label * z, finite for any finite z."""
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))) - label * z
