"""Multinomial naive Bayes with Laplace smoothing.

Fitting is a grouped aggregate keyed by class and position (partially aggregated in every task), so plans stay small
at any width and only classes x features numbers reach the Spark driver. Scoring dense vectors inlines the
log-probabilities as literals: a per-row expression with no join. Sparse vectors are scored by their stored entries.

    log_prior_c = ln((n_c + lambda) / (N + C * lambda))
    log_prob_cj = ln((S_cj + lambda) / (sum_j S_cj + d * lambda))
    prediction  = argmax_c (log_prior_c + x . log_prob_c), ties to the smaller label
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions.vectors import dot


@dataclass
class NaiveBayesModel:
    labels: list[float]
    log_prior: list[float]
    log_prob: list[list[float]]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (lab, j, self.log_prior[c], self.log_prob[c][j])
            for c, lab in enumerate(self.labels)
            for j in range(len(self.log_prob[c]))
        ]
        return spark.createDataFrame(rows, "label double, feature int, log_prior double, log_prob double")


#: Position whose class sums are the numbers of rows.
ROWS = -1


def class_sums(df: DataFrame, label: str, indices: Column, values: Column) -> tuple[dict[float, int], dict[float, dict[int, float]]]:
    """Rows of each class, and the sum of its values by position, from one pass.

    Raises ValueError when a value is negative.
    """
    entries = F.arrays_zip(
        F.concat(F.array(F.lit(ROWS)), indices).alias("at"), F.concat(F.array(F.lit(1.0)), values).alias("value")
    )
    found = df.select(F.col(label).alias("class"), F.explode(entries).alias("e")).groupBy("class", "e.at")
    counts, sums = {}, {}
    for r in found.agg(F.sum("e.value").alias("total"), F.min("e.value").alias("least")).collect():
        if r["least"] < 0:
            raise ValueError("naive Bayes needs non-negative feature values")
        if r["at"] == ROWS:
            counts[float(r["class"])] = int(r["total"])
        else:
            sums.setdefault(float(r["class"]), {})[r["at"]] = float(r["total"])
    return counts, sums


def fit_naive_bayes(df: DataFrame, width: int, smoothing: float = 1.0, label: str = "label", col: str = "features") -> NaiveBayesModel:
    """Fit from one aggregate pass; raises ValueError when a feature value is negative."""
    counts, sums = class_sums(df, label, F.slice(F.sequence(F.lit(0), F.size(col)), 1, F.size(col)), F.col(col))
    labels = sorted(counts)
    total = sum(counts.values())
    k = len(labels)
    s = {lab: [sums.get(lab, {}).get(j, 0.0) for j in range(width)] for lab in labels}
    log_prior = [math.log((counts[lab] + smoothing) / (total + k * smoothing)) for lab in labels]
    log_prob = []
    for lab in labels:
        denom = sum(s[lab]) + width * smoothing
        log_prob.append([math.log((v + smoothing) / denom) for v in s[lab]])
    return NaiveBayesModel(labels, log_prior, log_prob)


def predict_naive_bayes(model: NaiveBayesModel, features: Column) -> Column:
    """The label with the highest log posterior (first, i.e. smallest, label on exact ties)."""
    if not model.labels:
        return F.lit(None).cast("double")
    best_label = F.lit(model.labels[0])
    best = F.lit(model.log_prior[0]) + dot(features, model.log_prob[0])
    for c in range(1, len(model.labels)):
        score = F.lit(model.log_prior[c]) + dot(features, model.log_prob[c])
        better = score > best
        best_label = F.when(better, F.lit(model.labels[c])).otherwise(best_label)
        best = F.when(better, score).otherwise(best)
    return best_label.cast("double")
