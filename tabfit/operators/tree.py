"""Decision-tree classification through ``pyspark.ml`` and a readable rule table.

Spark's tree learner already distributes the split search (binned feature histograms aggregated
per node), so it is called as is; features stay ordered numbers (category codes included) because
no nominal metadata is attached.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def fit_tree(
    df: DataFrame,
    impurity: str = "gini",
    max_depth: int = 10,
    max_bins: int = 32,
    seed: int = 42,
    label: str = "label",
    col: str = "features",
) -> DecisionTreeClassificationModel:
    data = df.select(F.col(label).alias("label"), array_to_vector(F.col(col)).alias("_vec"))
    est = DecisionTreeClassifier(
        featuresCol="_vec",
        labelCol="label",
        impurity=impurity,
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
    )
    return est.fit(data)


def predict_tree(model: DecisionTreeClassificationModel, df: DataFrame, col: str = "features") -> DataFrame:
    """``df`` with a ``prediction`` column (0.0 / 1.0 for a binary tree)."""
    scored = model.setFeaturesCol("_vec").setPredictionCol("prediction").setRawPredictionCol("_raw").setProbabilityCol("_prob")
    out = scored.transform(df.withColumn("_vec", array_to_vector(F.col(col))))
    return out.drop("_vec", "_raw", "_prob")


_RULE = re.compile(r"^(\s*)(.*)$")


def tree_rules(spark: SparkSession, model: DecisionTreeClassificationModel) -> DataFrame:
    """The learned if/else rules, one line per node: ``line_no, depth, rule``."""
    lines = [t for t in model.toDebugString.splitlines()[1:] if t.strip()]
    indents = [len(_RULE.match(t).group(1)) for t in lines]
    base = min(indents) if indents else 0
    rows = []
    for i, text in enumerate(lines, start=1):
        indent, rule = _RULE.match(text).groups()
        rows.append((i, len(indent) - base, rule))
    return spark.createDataFrame(rows, "line_no int, depth int, rule string")
