"""Census income classification: parse, encode, profile, fit, score and compare models.

Input is the ``census_lines`` landing table (train and test uploads, ``split`` from the folder).
Reloaded files repeat ``line_id`` with identical content, so every job works on one row per
``line_id``. Every function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.operators import stats
from tabfit.operators.bayes import NaiveBayesModel, fit_naive_bayes, predict_naive_bayes
from tabfit.operators.encoding import CENSUS_CODES, CENSUS_FEATURES, encode_census, fallback_flags
from tabfit.operators.linear import LinearModel, fit_logistic, predict_logistic_score
from tabfit.operators.metrics import accuracy, confusion_counts, error_rate, min_max_scaled
from tabfit.operators.tree import fit_tree, predict_tree, tree_rules
from tabfit.sources import census as census_source
from tabfit.sources.landing import CENSUS_LINES, read_table, upload_date

WIDTH = len(CENSUS_FEATURES)
NB_SMOOTHING = 1.0
LOGISTIC_ITERATIONS = 100
LOGISTIC_STEP = 1.0
LOGISTIC_REG = 0.01
TREE_DEPTH = 10
TREE_BINS = 32


def lines(spark: SparkSession, tables: str) -> DataFrame:
    """The census_lines landing table."""
    return read_table(spark, tables, CENSUS_LINES)


def census_records(spark: SparkSession, tables: str) -> DataFrame:
    """Valid, typed records, one per line_id; text fields kept exactly as written."""
    return census_source.census_records(lines(spark, tables))


def census_line_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected distinct lines with reason empty / wrong_field_count / bad_number."""
    return census_source.census_line_rejects(lines(spark, tables))


def census_encoded(spark: SparkSession, tables: str) -> DataFrame:
    """``line_id, split, label, features`` with exact, case-sensitive code lookups."""
    return encode_census(census_records(spark, tables), trim=False)


def census_encoded_trimmed(spark: SparkSession, tables: str) -> DataFrame:
    """Like :func:`census_encoded`, but coded text fields lose surrounding ASCII white space first."""
    return encode_census(census_records(spark, tables), trim=True)


def census_split_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Records per split plus an "all" row."""
    return stats.counts_with_total(census_records(spark, tables), "split", "records")


def census_label_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Encoded records per split and label."""
    return census_encoded(spark, tables).groupBy("split", "label").agg(F.count(F.lit(1)).alias("records"))


def census_fallback_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Share of records per split whose coded field fell back to the catch-all code."""
    flags = fallback_flags(census_records(spark, tables))
    fields = list(CENSUS_CODES)
    per_split = flags.groupBy("split").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.sum(F.col(f).cast("long")).alias(f) for f in fields],
    )
    long = per_split.select(
        "split",
        "records",
        F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("fallback")) for f in fields])),
    )
    return long.select(
        "field", "split", "records", "fallback",
        (F.col("fallback") / F.col("records")).alias("share"),
    )


def census_majority_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Error of predicting the most common training label (1.0 on a tie) on both splits."""
    enc = census_encoded(spark, tables)
    is_train = F.col("split") == "train"
    is_test = F.col("split") == "test"
    pos = F.col("label") == 1.0
    agg = enc.agg(
        F.count(F.when(is_train, 1)).alias("train_rows"),
        F.count(F.when(is_train & pos, 1)).alias("train_pos"),
        F.count(F.when(is_test, 1)).alias("test_rows"),
        F.count(F.when(is_test & pos, 1)).alias("test_pos"),
    )
    majority = F.when(F.col("train_pos") * 2 >= F.col("train_rows"), F.lit(1.0)).otherwise(F.lit(0.0))

    def err(rows: str, positives: str):
        wrong = F.when(majority == 1.0, F.col(rows) - F.col(positives)).otherwise(F.col(positives))
        return F.try_divide(wrong.cast("double"), F.col(rows))

    return agg.select(
        majority.alias("majority_label"),
        "train_rows",
        err("train_rows", "train_pos").alias("train_error"),
        "test_rows",
        err("test_rows", "test_pos").alias("test_error"),
    )


# ---------------------------------------------------------------------------------------------
# Naive Bayes


def _split(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col("split") == name)


def fit_nb(enc: DataFrame) -> NaiveBayesModel:
    """Naive Bayes (smoothing 1) on the encoded train records."""
    return fit_naive_bayes(_split(enc, "train"), WIDTH, NB_SMOOTHING)


def census_naive_bayes_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Log priors and log feature probabilities per class and feature position."""
    return fit_nb(census_encoded(spark, tables)).to_frame(spark)


def nb_predictions(enc: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Test records scored by a naive Bayes model."""
    return _split(enc, "test").select(
        "line_id", "label", predict_naive_bayes(model, F.col("features")).alias("prediction")
    )


def census_naive_bayes_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted income label of each test record (naive Bayes)."""
    enc = census_encoded(spark, tables)
    return nb_predictions(enc, fit_nb(enc))


def census_naive_bayes_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Share of test records naive Bayes predicts correctly."""
    return accuracy(census_naive_bayes_predictions(spark, tables))


def census_naive_bayes_confusion(spark: SparkSession, tables: str) -> DataFrame:
    """Naive Bayes test predictions per (label, prediction) cell."""
    return confusion_counts(census_naive_bayes_predictions(spark, tables))


def classification_residuals(pred: DataFrame) -> DataFrame:
    """Actual, predicted and integer squared error per row, with the error min-max scaled."""
    base = pred.select(
        "line_id",
        F.col("label").alias("actual"),
        F.col("prediction").alias("predicted"),
        F.pow(F.col("label") - F.col("prediction"), 2).cast("int").alias("squared_error"),
    )
    return min_max_scaled(base, "squared_error", "scaled_error")


def census_naive_bayes_residuals(spark: SparkSession, tables: str) -> DataFrame:
    """Per test record: actual, predicted, 0/1 squared error and its min-max scaling."""
    return classification_residuals(census_naive_bayes_predictions(spark, tables))


def census_misclassified(spark: SparkSession, tables: str) -> DataFrame:
    """Test records naive Bayes gets wrong."""
    return census_naive_bayes_predictions(spark, tables).where(F.col("label") != F.col("prediction"))


# ---------------------------------------------------------------------------------------------
# Logistic regression


def fit_lr(enc: DataFrame) -> LinearModel:
    """Logistic descent (100 iterations, step 1, L2 0.01, no intercept) on the encoded train records."""
    return fit_logistic(_split(enc, "train"), WIDTH, LOGISTIC_ITERATIONS, LOGISTIC_STEP, LOGISTIC_REG)


def census_logistic_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Logistic weights per feature position, the number of updates made and the weight after each."""
    model = fit_lr(census_encoded(spark, tables))
    path = np.array(model.extra["path"]).T.tolist()
    rows = [(j, float(w), int(model.iterations_run), path[j]) for j, w in enumerate(model.weights)]
    return spark.createDataFrame(rows, "feature int, weight double, iterations_run int, path array<double>")


def lr_predictions(enc: DataFrame, model: LinearModel) -> DataFrame:
    """Test records with the logistic score and a 0.5-threshold prediction."""
    score = predict_logistic_score(model, F.col("features"))
    return _split(enc, "test").select(
        "line_id",
        "label",
        score.alias("score"),
    ).withColumn("prediction", F.when(F.col("score") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)))


def census_logistic_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Logistic score and predicted label of each test record."""
    enc = census_encoded(spark, tables)
    return lr_predictions(enc, fit_lr(enc))


def census_logistic_test_error(spark: SparkSession, tables: str) -> DataFrame:
    """Share of test records the logistic model gets wrong."""
    return error_rate(census_logistic_predictions(spark, tables), "test_error")


def census_logistic_confusion(spark: SparkSession, tables: str) -> DataFrame:
    """Logistic test predictions per (label, prediction) cell."""
    return confusion_counts(census_logistic_predictions(spark, tables))


# ---------------------------------------------------------------------------------------------
# Decision tree


def tree_predictions(enc: DataFrame):
    """The fitted depth-10 gini tree and its predictions for every encoded record."""
    model = fit_tree(_split(enc, "train"), "gini", TREE_DEPTH, TREE_BINS)
    return model, predict_tree(model, enc).select("line_id", "split", "label", "prediction")


def census_tree_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Decision-tree prediction for every encoded record of both splits."""
    return tree_predictions(census_encoded(spark, tables))[1]


def split_errors(pred: DataFrame) -> DataFrame:
    """``train_rows, train_error, test_rows, test_error`` from one aggregate."""
    wrong = F.col("label") != F.col("prediction")
    agg = pred.agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
        F.count(F.when((F.col("split") == "train") & wrong, 1)).alias("train_wrong"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test_rows"),
        F.count(F.when((F.col("split") == "test") & wrong, 1)).alias("test_wrong"),
    )
    return agg.select(
        "train_rows",
        F.try_divide(F.col("train_wrong").cast("double"), F.col("train_rows")).alias("train_error"),
        "test_rows",
        F.try_divide(F.col("test_wrong").cast("double"), F.col("test_rows")).alias("test_error"),
    )


def census_tree_test_error(spark: SparkSession, tables: str) -> DataFrame:
    """Decision-tree error on the train and test splits."""
    return split_errors(census_tree_predictions(spark, tables))


def census_tree_rules(spark: SparkSession, tables: str) -> DataFrame:
    """The depth-10 gini tree's if/else rules, one line per node."""
    enc = census_encoded(spark, tables)
    model = fit_tree(_split(enc, "train"), "gini", TREE_DEPTH, TREE_BINS)
    return tree_rules(spark, model)


# ---------------------------------------------------------------------------------------------
# Comparison


def census_model_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Test error of naive Bayes, logistic regression, the tree and the majority guess."""
    enc = census_encoded(spark, tables).persist()
    try:
        nb = nb_predictions(enc, fit_nb(enc)).select("line_id", F.lit("naive_bayes").alias("model"), "label", "prediction")
        lr = lr_predictions(enc, fit_lr(enc)).select("line_id", F.lit("logistic").alias("model"), "label", "prediction")
        _, tp = tree_predictions(enc)
        tr = _split(tp, "test").select("line_id", F.lit("decision_tree").alias("model"), "label", "prediction")
        base = census_majority_baseline_from(enc).first()
        maj = _split(enc, "test").select(
            "line_id", F.lit("majority").alias("model"), "label", F.lit(base["majority_label"]).alias("prediction")
        )
        allp = nb.unionByName(lr).unionByName(tr).unionByName(maj)
        rows = (
            allp.groupBy("model")
            .agg(
                F.count(F.lit(1)).alias("test_rows"),
                F.count(F.when(F.col("label") != F.col("prediction"), 1)).alias("wrong"),
            )
            .collect()
        )
    finally:
        enc.unpersist()
    got = {r["model"]: r for r in rows}
    test_rows = int(base["test_rows"])
    out = []
    for m in ("naive_bayes", "logistic", "decision_tree", "majority"):
        r = got.get(m)
        wrong = int(r["wrong"]) if r else 0
        out.append((m, test_rows, wrong / test_rows if test_rows else None))
    return spark.createDataFrame(out, "model string, test_rows bigint, test_error double")


def census_majority_baseline_from(enc: DataFrame) -> DataFrame:
    """Majority train label and the test row count, from encoded records."""
    is_train = F.col("split") == "train"
    is_test = F.col("split") == "test"
    pos = F.col("label") == 1.0
    agg = enc.agg(
        F.count(F.when(is_train, 1)).alias("train_rows"),
        F.count(F.when(is_train & pos, 1)).alias("train_pos"),
        F.count(F.when(is_test, 1)).alias("test_rows"),
    )
    return agg.select(
        F.when(F.col("train_pos") * 2 >= F.col("train_rows"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("majority_label"),
        "test_rows",
    )


# ---------------------------------------------------------------------------------------------
# Profiles


def census_feature_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per split and numeric field: records, mean and sample deviation -- a quick drift check.

    The six numeric fields are unpivoted inside the scan stage and aggregated per (split, field),
    so one pass with a partial aggregate serves every field.
    """
    recs = census_records(spark, tables)
    fields = census_source.NUMERIC_FIELDS
    long = recs.select(
        "split",
        F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("x")) for f in fields])),
    )
    return long.groupBy("split", "field").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
    )


def census_upload_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected census lines per upload file and reason, with the file's distinct line count and share.

    Lines are counted once per line_id (reloaded copies collapse first). One aggregate per
    (file, reason), then a per-file window over those few rows.
    """
    from pyspark.sql import Window

    c = census_source.classify_census_lines(lines(spark, tables))
    per = c.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("file_name"))
    return (
        per.withColumn("lines", total)
        .where(F.col("reason").isNotNull())
        .select("file_name", "reason", F.col("n").alias("rejects"), "lines", (F.col("n") / F.col("lines")).alias("share"))
    )


def census_reload_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Lines that the loader delivered more than once, and their extra copies, per upload date.

    The date is the folder before the file's name; files without a real date form one group.
    """
    lines = read_table(spark, tables, CENSUS_LINES).select("line_id", upload_date("file_name").alias("upload_date"))
    return (
        lines.groupBy("upload_date", "line_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("upload_date")
        .agg(F.count_if(F.col("n") > 1).alias("reloaded_lines"), F.sum(F.col("n") - 1).alias("extra_copies"))
    )


def census_error_slices(spark: SparkSession, tables: str) -> DataFrame:
    """Naive Bayes test errors per coded field and group of people, to find groups that it serves badly.

    Groups ignore white space around a field; the model sees the fields as written.
    """
    records = census_records(spark, tables)
    plain, trimmed = encode_census(records), encode_census(records, trim=True)
    codes = F.array(*[
        F.struct(F.lit(name).alias("field"), F.get("features", F.lit(i)).cast("int").alias("code"))
        for i, name in enumerate(CENSUS_FEATURES) if name in CENSUS_CODES
    ])
    groups = _split(trimmed, "test").select("line_id", codes.alias("codes"))
    return (
        nb_predictions(plain, fit_nb(plain))
        .join(groups, "line_id")
        .select((F.col("label") != F.col("prediction")).alias("miss"), F.inline("codes"))
        .groupBy("field", "code")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("miss").alias("wrong"))
        .withColumn("error_rate", F.col("wrong") / F.col("rows"))
    )
