"""LIBSVM lines (``label index:value ...``, 1-based indices): validation, parsing and quarantine.

Blank lines and ``#`` comments are skipped (neither points nor rejects). Valid lines become a
label plus parallel ``indices`` (0-based) and ``values`` arrays, i.e. a sparse vector that stays
sparse until a job needs it dense. Validation is a few regular expressions per line and the
conversion is array casts, so no per-item lambda runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.functions.numbers import ASCII_SPACE, NUMBER, all_finite, is_number, strip_chars
from tabfit.functions.plan import evaluate_once

_GAP = r"[ \t\r]+"
_ITEM = r"[0-9]+:" + NUMBER


def classify_sparse_lines(lines: DataFrame, keep_skipped: bool = False, num_features: int | None = None) -> DataFrame:
    """One row per non-skipped line: ``line_id, file_name, line_no, reason, label, indices, values``.

    reason: 'bad_label' (first item not a finite decimal), 'bad_item' (an item is not ``i:v`` with
    an integer i >= 1 and a finite decimal v), 'unordered' (indices not strictly ascending),
    'beyond_width' (an index above ``num_features``, where that is given). With
    ``keep_skipped`` blank and comment lines stay too, with reason 'skipped'.
    """
    text = strip_chars(F.col("line"), ASCII_SPACE)
    staged = lines.select("line_id", "file_name", "line_no", "line", text.alias("_t"))
    skipped = F.col("line").isNull() | (F.col("_t") == "") | F.col("_t").startswith("#")
    staged = staged.withColumn("_skip", F.coalesce(skipped, F.lit(True)))
    if not keep_skipped:
        staged = staged.where(~F.col("_skip"))
    label_text = F.regexp_extract(F.col("_t"), r"\A([^ \t\r]+)", 1)
    shape_ok = F.col("_t").rlike(rf"\A[^ \t\r]+(?:{_GAP}{_ITEM})*+\z")
    idx = F.regexp_extract_all(F.col("_t"), F.lit(r"[ \t\r]([0-9]+):"), 1).try_cast("array<int>")
    vals = F.regexp_extract_all(F.col("_t"), F.lit(r":([^ \t\r]+)"), 1).try_cast("array<double>")
    staged = evaluate_once(
        staged, ["line_id", "file_name", "line_no", "_skip"],
        {
            "_label_ok": is_number(label_text),
            "_label": label_text.try_cast("double"),
            "_shape_ok": shape_ok,
            "_idx": idx,
            "_vals": vals,
        },
    )
    idx_c = F.col("_idx")
    items_ok = (
        F.col("_shape_ok")
        & (F.size(F.array_compact(idx_c)) == F.size(idx_c))
        & F.coalesce(F.array_min(idx_c) >= 1, F.lit(True))
        & all_finite(F.col("_vals"))
    )
    ascending = (idx_c == F.array_sort(idx_c)) & (F.size(F.array_distinct(idx_c)) == F.size(idx_c))
    reason = (
        F.when(F.col("_skip"), F.lit("skipped"))
        .when(~F.col("_label_ok"), F.lit("bad_label"))
        .when(~items_ok, F.lit("bad_item"))
        .when(~ascending, F.lit("unordered"))
    )
    if num_features is not None:
        reason = reason.when(F.array_max(idx_c) > num_features, F.lit("beyond_width"))
    staged = staged.select("*", reason.alias("reason"))
    valid = F.col("reason").isNull()
    return staged.select(
        "line_id",
        "file_name",
        "line_no",
        "reason",
        F.when(valid, F.col("_label")).alias("label"),
        F.when(valid, F.transform(idx_c, lambda i: i - 1)).alias("indices"),
        F.when(valid, F.col("_vals")).alias("values"),
    )


def sparse_points(lines: DataFrame, num_features: int | None = None) -> DataFrame:
    """Valid lines as ``line_id, label, indices, values``."""
    c = classify_sparse_lines(lines, num_features=num_features)
    return c.where(F.col("reason").isNull()).select("line_id", "label", "indices", "values")


def sparse_line_rejects(lines: DataFrame, num_features: int | None = None) -> DataFrame:
    """Invalid (not skipped) lines as ``line_id, reason``."""
    c = classify_sparse_lines(lines, num_features=num_features)
    return c.where(F.col("reason").isNotNull()).select("line_id", "reason")
