"""End-to-end jobs: read landing lines, quarantine, fit, score and write every report table.

Each job parses its landing table once, writes the quarantine and the parsed rows to the output
folder (a durable copy that also cuts the lineage for everything downstream) and derives all
reports from that copy. Output folders default to a fresh folder below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions.vectors import dot
from tabfit.operators import stats
from tabfit.operators.bayes import fit_naive_bayes, predict_naive_bayes
from tabfit.operators.cluster import fit_gmm, gmm_components, gmm_probabilities, most_probable
from tabfit.operators.encoding import encode_census
from tabfit.operators.features import keyed_split
from tabfit.operators.linear import Gram, LinearModel, fit_converged_logistic, fit_linear_from_gram, gram_mse, logistic_loss, sigmoid
from tabfit.operators.metrics import accuracy, confusion_counts
from tabfit.operators.tree import fit_tree, predict_tree, tree_rules
from tabfit.operators.tuning import Candidate, pick_best
from tabfit.plans import census as census_plan
from tabfit.plans import song as song_plan
from tabfit.plans import sparse as sparse_plan
from tabfit.session import checkpoint_root, fresh_path
from tabfit.sources import census as census_source
from tabfit.sources import libsvm
from tabfit.sources import song as song_source
from tabfit.sources.landing import CENSUS_LINES, SONG_LINES, SPARSE_LINES, read_table
from tabfit.sources.tables import merge_by_key, try_read


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------------------------------------
# Song-year regression


_JOB_SCHEMA = "stage string, reg double, step double, iterations int, iterations_run int, mse double, chosen boolean"


def _fit_record(c: Candidate, chosen: bool) -> dict:
    m = c.model
    return {
        "stage": c.stage,
        "number": c.number,
        "reg": m.reg,
        "step": m.step,
        "iterations": m.iterations,
        "iterations_run": m.iterations_run,
        "mse": c.mse,
        "weights": [None if not np.isfinite(v) else float(v) for v in m.weights],
        "intercept": m.intercept if m.intercept is not None and np.isfinite(m.intercept) else None,
        "finite": m.finite,
        "chosen": chosen,
    }


class FitLedger:
    """Durable record of finished fits: one small JSON table per fit below ``root``.

    A fit is written only after it is complete, and written under its own name, so a restarted
    run reads which fits exist and skips them; re-writing a fit replaces the same folder.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._done = self._load()

    def _load(self) -> dict:
        df = try_read(self.spark, f"{self.root}/*/", "text")
        if df is None:
            return {}
        out = {}
        for r in df.collect():
            rec = json.loads(r["value"])
            out[rec["name"]] = rec
        return out

    def get(self, name: str) -> dict | None:
        return self._done.get(name)

    def put(self, name: str, record: dict) -> None:
        rec = dict(record, name=name)
        self.spark.createDataFrame([(json.dumps(rec),)], "value string").coalesce(1).write.mode("overwrite").text(
            f"{self.root}/{name}"
        )
        self._done[name] = rec


class StopRequested(RuntimeError):
    """Raised by a run asked to stop after a number of newly finished fits (to exercise resume)."""


def _model_from(rec: dict) -> LinearModel:
    w = np.array([np.nan if v is None else v for v in rec["weights"]], dtype=float)
    b = rec["intercept"]
    m = LinearModel(w, float("nan") if b is None else float(b), int(rec["iterations_run"]), rec["step"], rec["reg"], int(rec["iterations"]))
    return m


def regression_fits(
    spark: SparkSession,
    g: dict[str, Gram],
    iterations: int = song_plan.BASE_ITERATIONS,
    ledger: FitLedger | None = None,
    stop_after: int | None = None,
) -> tuple[list[dict], LinearModel]:
    """The eight fits of the year regression (baseline, three penalties, four sweep points).

    With a ledger, finished fits are read back instead of recomputed and each new fit is recorded
    before the next starts. Returns the fit records and the chosen model.
    """
    new = 0

    def fit(name: str, stage: str, number: int, its: int, step: float, reg: float) -> dict:
        nonlocal new
        if ledger is not None and ledger.get(name) is not None:
            return ledger.get(name)
        m = fit_linear_from_gram(g["train"], its, step, reg)
        rec = _fit_record(Candidate(stage, number, m, gram_mse(g["validation"], m)), False)
        if ledger is not None:
            if stop_after is not None and new >= stop_after:
                raise StopRequested(f"stopped before fit {name}")
            ledger.put(name, rec)
            new += 1
        return rec

    tuning = [fit("baseline", "baseline", 1, iterations, song_plan.BASE_STEP, song_plan.BASE_REG)]
    for i, r in enumerate(song_plan.TUNING_REGS, start=2):
        tuning.append(fit(f"reg-{i}", "reg", i, song_plan.BASE_ITERATIONS, song_plan.BASE_STEP, r))
    cands = [Candidate(t["stage"], t["number"], None, t["mse"]) for t in tuning]
    best = pick_best(cands)
    chosen_rec = tuning[best]
    sweep = []
    n = 1
    for s in song_plan.SWEEP_STEPS:
        for it in song_plan.SWEEP_ITERATIONS:
            sweep.append(fit(f"sweep-{n}", "sweep", n, it, s, chosen_rec["reg"]))
            n += 1
    records = [dict(t, chosen=(i == best)) for i, t in enumerate(tuning)] + [dict(s, chosen=False) for s in sweep]
    return records, _model_from(chosen_rec)


def _fits_frame(spark: SparkSession, records: list[dict]) -> DataFrame:
    rows = [(r["stage"], r["reg"], r["step"], int(r["iterations"]), int(r["iterations_run"]), r["mse"], bool(r["chosen"])) for r in records]
    return spark.createDataFrame(rows, _JOB_SCHEMA)


def run_year_regression(
    spark: SparkSession,
    song_lines: DataFrame,
    out: str,
    iterations: int = song_plan.BASE_ITERATIONS,
    ledger: FitLedger | None = None,
    stop_after: int | None = None,
    width: int = song_plan.WIDTH,
) -> DataFrame:
    """Parse, quarantine, profile, split, fit, tune, sweep and write all report tables to ``out``.

    A line is valid when it has ``width`` features after the label.
    """
    classified = song_source.classify_song_lines(song_lines, width)
    classified = _write(classified, f"{out}/classified")
    _write(classified.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason"), f"{out}/song_line_rejects")
    points = classified.where(F.col("reason").isNull()).select("line_id", "label", "features")

    corr = _write(stats.label_correlations(points, width), f"{out}/song_label_correlations")
    _write(stats.select_correlated(corr, song_plan.CORRELATION_THRESHOLD), f"{out}/song_selected_features")
    _write(stats.value_counts(points, "label", "points"), f"{out}/song_year_counts")
    split = keyed_split(points, "line_id", song_plan.SPLIT_WEIGHTS, song_plan.SPLITS, song_plan.SPLIT_SEED)
    _write(stats.counts_with_total(split, "split", "points"), f"{out}/song_split_counts")

    g = song_plan.split_grams(split, width)
    records, model = regression_fits(spark, g, iterations, ledger, stop_after)
    song_plan.coefficients_frame(spark, model).write.mode("overwrite").parquet(f"{out}/chosen_coefficients")
    song_plan.residual_table(split.where(F.col("split") == "validation"), model).write.mode("overwrite").parquet(
        f"{out}/song_residual_table"
    )
    spark.createDataFrame([(int(g["test"].n), gram_mse(g["test"], model))], "rows bigint, mse double").write.mode(
        "overwrite"
    ).parquet(f"{out}/song_test_mse")
    fits = _fits_frame(spark, records)
    return _write(fits, f"{out}/fits")


def song_year_regression_job(spark: SparkSession, tables: str, iterations: int = song_plan.BASE_ITERATIONS, out: str | None = None) -> DataFrame:
    """End-to-end year regression; returns one row per fitted model (eight in all)."""
    out = out or fresh_path(spark, "song_year_regression")
    return run_year_regression(spark, read_table(spark, tables, SONG_LINES), out, iterations)


def regression_report(spark: SparkSession, song_lines: DataFrame, iterations: int = song_plan.BASE_ITERATIONS, out: str | None = None) -> DataFrame:
    """The year regression on lines of any width, which is found from the lines: the number of ``features``, then the fits.

    Without any numeric line there are no rows.
    """
    width = song_source.find_width(song_lines)
    if width is None:
        return spark.createDataFrame([], f"features int, {_JOB_SCHEMA}")
    fits = run_year_regression(spark, song_lines, out or fresh_path(spark, "regression"), iterations, width=width)
    return fits.select(F.lit(width).alias("features"), "*")


def input_fingerprint(df: DataFrame) -> str:
    """A content fingerprint of a landing table (row count and an order-free hash sum)."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("line_id", "line")).alias("h")).first()
    return f"{row['n']}-{row['h'] & 0xFFFFFFFFFFFF if row['h'] is not None else 0:x}"


def song_tuning_resume(
    spark: SparkSession,
    tables: str,
    iterations: int = song_plan.BASE_ITERATIONS,
    state: str | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """The year regression with every finished fit recorded durably; a rerun resumes.

    ``state`` defaults to a folder below ``spark.checkpoint.dir`` keyed by the input's content,
    so re-running over the same input picks up where a stopped run left off.
    """
    lines = read_table(spark, tables, SONG_LINES)
    state = state or f"{checkpoint_root(spark)}/song_tuning_resume/{input_fingerprint(lines)}-it{iterations}"
    ledger = FitLedger(spark, f"{state}/fits")
    return run_year_regression(spark, lines, f"{state}/reports", iterations, ledger, stop_after)


# ---------------------------------------------------------------------------------------------
# Census classification


def _census_encoded(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    classified = _write(census_source.classify_census_lines(lines), f"{out}/classified")
    _write(classified.where(F.col("reason").isNotNull()).select("line_id", "split", "file_name", "line_no", "reason"), f"{out}/census_line_rejects")
    records = classified.where(F.col("reason").isNull()).select(*census_source.RECORD_COLUMNS)
    return _write(encode_census(records), f"{out}/census_encoded")


def _split_counts(enc: DataFrame) -> tuple[int, int]:
    r = enc.agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("tr"),
        F.count(F.when(F.col("split") == "test", 1)).alias("te"),
    ).first()
    return int(r["tr"]), int(r["te"])


def census_naive_bayes_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Encode, fit naive Bayes, score the test split; writes rejects, predictions, confusion and residuals."""
    out = out or fresh_path(spark, "census_naive_bayes")
    enc = _census_encoded(spark, read_table(spark, tables, CENSUS_LINES), out)
    model = fit_naive_bayes(enc.where(F.col("split") == "train"), census_plan.WIDTH, census_plan.NB_SMOOTHING)
    pred = _write(census_plan.nb_predictions(enc, model), f"{out}/predictions")
    _write(confusion_counts(pred), f"{out}/confusion")
    _write(census_plan.classification_residuals(pred), f"{out}/residuals")
    tr, te = _split_counts(enc)
    acc = accuracy(pred).first()["accuracy"] if te else None
    return spark.createDataFrame([(tr, te, acc)], "train_rows bigint, test_rows bigint, accuracy double")


def census_tree_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Encode, fit the depth-10 gini tree, score both splits; writes rejects, test predictions and the rules."""
    out = out or fresh_path(spark, "census_tree")
    enc = _census_encoded(spark, read_table(spark, tables, CENSUS_LINES), out)
    model = fit_tree(enc.where(F.col("split") == "train"), "gini", census_plan.TREE_DEPTH, census_plan.TREE_BINS)
    pred = _write(predict_tree(model, enc).select("line_id", "split", "label", "prediction"), f"{out}/predictions_all")
    _write(pred.where(F.col("split") == "test"), f"{out}/predictions")
    _write(tree_rules(spark, model), f"{out}/rules")
    return census_plan.split_errors(pred).select("train_rows", "test_rows", "train_error", "test_error")


def census_logistic_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Encode, fit logistic descent, score the test split; writes rejects, weights and predictions."""
    out = out or fresh_path(spark, "census_logistic")
    enc = _census_encoded(spark, read_table(spark, tables, CENSUS_LINES), out)
    model = census_plan.fit_lr(enc)
    rows = [(j, float(w), int(model.iterations_run)) for j, w in enumerate(model.weights)]
    _write(spark.createDataFrame(rows, "feature int, weight double, iterations_run int"), f"{out}/weights")
    pred = _write(census_plan.lr_predictions(enc, model), f"{out}/predictions")
    tr, te = _split_counts(enc)
    err = pred.agg(F.avg((F.col("label") != F.col("prediction")).cast("double"))).first()[0] if te else None
    return spark.createDataFrame([(tr, te, err)], "train_rows bigint, test_rows bigint, test_error double")


def census_converged_logistic_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Logistic fit with an intercept until it has converged; writes rejects, coefficients and test predictions.

    Returns the rows and the mean loss of each split, and the share of wrong test predictions.
    """
    out = out or fresh_path(spark, "census_converged_logistic")
    enc = _census_encoded(spark, read_table(spark, tables, CENSUS_LINES), out)
    model = fit_converged_logistic(enc.where(F.col("split") == "train"), census_plan.LOGISTIC_REG)
    _write(spark.createDataFrame(model.terms(), "term string, value double"), f"{out}/coefficients")
    z = dot(F.col("features"), list(model.weights)) + model.intercept
    scored = enc.select("line_id", "split", "label", z.alias("z")).withColumn("prediction", F.when(F.col("z") > 0, 1.0).otherwise(0.0))
    _write(scored.where("split = 'test'").select("line_id", "label", sigmoid(F.col("z")).alias("probability"), "prediction"), f"{out}/predictions")
    train, test = F.col("split") == "train", F.col("split") == "test"
    loss, wrong = logistic_loss(F.col("label"), F.col("z")), (F.col("label") != F.col("prediction")).cast("double")
    return scored.agg(
        F.count_if(train).alias("train_rows"), F.count_if(test).alias("test_rows"),
        F.avg(F.when(train, loss)).alias("train_loss"), F.avg(F.when(test, loss)).alias("test_loss"), F.avg(F.when(test, wrong)).alias("test_error"),
    )


def census_score_upsert(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """Score the test lines present and merge the predictions into a table keyed by line_id.

    ``table`` defaults to a predictions table below ``spark.checkpoint.dir`` shared by runs over
    the same input folder, so repeated runs update it in place.
    """
    lines = read_table(spark, tables, CENSUS_LINES)
    digest = hashlib.sha1(tables.rstrip("/").encode()).hexdigest()[:16]
    table = table or f"{checkpoint_root(spark)}/census_predictions/{digest}"
    classified = census_source.classify_census_lines(lines)
    records = classified.where(F.col("reason").isNull())
    enc = encode_census(records, keep=("line_id", "split", "file_name"))
    model = fit_naive_bayes(enc.where(F.col("split") == "train"), census_plan.WIDTH, census_plan.NB_SMOOTHING)
    scored = enc.where(F.col("split") == "test").select(
        "line_id", "file_name", "label", predict_naive_bayes(model, F.col("features")).alias("prediction")
    )
    return merge_by_key(spark, table, scored, "line_id")


# ---------------------------------------------------------------------------------------------
# Sparse clustering


def sparse_clustering_job(spark: SparkSession, tables: str, k: int = sparse_plan.GMM_K, out: str | None = None) -> DataFrame:
    """Parse, scale to unit variance and fit the mixture; writes rejects, moments and cluster sizes."""
    out = out or fresh_path(spark, "sparse_clustering")
    lines = read_table(spark, tables, SPARSE_LINES)
    classified = _write(libsvm.classify_sparse_lines(lines), f"{out}/classified")
    _write(classified.where(F.col("reason").isNotNull()).select("line_id", "reason"), f"{out}/sparse_line_rejects")
    pts = classified.where(F.col("reason").isNull()).select("line_id", "label", "indices", "values")
    rows, width = sparse_plan.point_shape(pts)
    moments = _write(stats.sparse_moments(pts, rows, width), f"{out}/feature_moments")
    uv = _write(sparse_plan.scaled(pts, moments, width), f"{out}/unit_variance")
    model = fit_gmm(uv, k, sparse_plan.GMM_TOL, sparse_plan.GMM_MAX_ITER, sparse_plan.SEED, starts=sparse_plan.GMM_STARTS)
    _write(stats.value_counts(most_probable(gmm_probabilities(model, uv)), "component", "points"), f"{out}/cluster_sizes")
    return _write(gmm_components(spark, model), f"{out}/components")
