"""Linear fits whose every update sees only a random batch of the rows.

One pass over the data gives a Gram matrix for each update's batch, from which all updates follow. A row is in a batch
by a hash of update and key, so reruns and other partitionings draw the same batches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.functions.hashing import unit_hash
from tabfit.operators.linear import Gram, LinearModel


def batch_grams(df: DataFrame, width: int, fractions: Sequence[float], updates: int, key: str = "line_id", seed: int = 42) -> dict[tuple[float, int], Gram]:
    """Gram matrix of ``[features, 1, label]`` over each batch, by fraction and update (from 1).

    The batch of update t holds the rows whose hash of '<seed>:<t>:<key>' lies below the fraction.
    """
    size = width + 2
    drawn = F.transform(
        F.sequence(F.lit(1), F.lit(updates)), lambda t: unit_hash(F.concat(t.cast("string"), F.lit(":"), F.col(key).cast("string")), seed)
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(fractions), updates, size, size))
        for rows in batches:
            for at in range(0, len(rows), 1000):
                part = rows.iloc[at : at + 1000]
                z = np.column_stack([np.stack(part["features"]).reshape(len(part), width), np.ones(len(part)), part["label"]])
                u = np.stack(part["u"])
                for i, fraction in enumerate(fractions):
                    for t in range(updates):
                        batch = z[u[:, t] < fraction]
                        sums[i, t] += batch.T @ batch
        for place, matrix in enumerate(sums.reshape(-1, size * size)):
            yield pd.DataFrame({"batch": [place], "part": [matrix.tolist()]})

    parts = df.select("features", "label", drawn.alias("u")).mapInPandas(run, "batch int, part array<double>")
    summed = parts.groupBy("batch").agg(Summarizer.sum(array_to_vector("part")).alias("total"))
    found = {}
    for r in summed.select("batch", vector_to_array("total").alias("total")).toLocalIterator():
        i, t = divmod(r["batch"], updates)
        found[fractions[i], t + 1] = Gram(width, np.array(r["total"]).reshape(size, size))
    return found


def descend_batches(batches: Sequence[Gram], step: float, reg: float) -> LinearModel:
    """One update for each batch, with a penalised intercept that starts at 1; an empty batch changes nothing."""
    width = batches[0].width
    w = np.zeros(width + 1)
    w[-1] = 1.0
    for t, batch in enumerate(batches, start=1):
        if batch.n:
            a, b = batch.design(True)
            eta = step / math.sqrt(t)
            w = w * (1 - eta * reg) - eta * (a @ w - b)
    return LinearModel(w[:-1], float(w[-1]), len(batches), step, reg, len(batches))
