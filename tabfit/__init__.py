"""tabfit: tabular feature preparation, model training, evaluation and tuning on Spark DataFrames.

Every operator takes and returns DataFrames. Parsing, encoding, statistics and scoring are plain
Spark SQL expressions; fitting brings only model-sized state (weights, sufficient statistics) to
the Spark driver; the estimators Spark already ships (decision tree, Gaussian mixture, k-means) are
called through ``pyspark.ml``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
