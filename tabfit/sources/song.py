"""Labelled numeric CSV (``label,f1,...,fN``): validation, parsing and quarantine.

Each line is judged once into a *classified* frame carrying either a reject ``reason`` or the
parsed ``label`` and rounded ``features``; points and rejects are two filters of that one plan, so
no line can be lost or counted twice. Everything is a per-row expression (no shuffle), validated
by one regular expression per line and converted by one array cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.functions.numbers import SPACE_TAB_CR, delimited_numbers, is_blank
from tabfit.functions.plan import evaluate_once

DEFAULT_WIDTH = 90
ROUND_DIGITS = 4


def classify_song_lines(lines: DataFrame, width: int = DEFAULT_WIDTH, digits: int = ROUND_DIGITS) -> DataFrame:
    """One row per input line: ids, ``reason`` (null when valid), ``label`` and ``features``.

    reason is 'empty' (null or white space), 'bad_number' (some comma-separated field is not a
    finite decimal once spaces, tabs and CRs around it are removed) or 'wrong_width' (all numbers,
    but not ``width`` + 1 of them). Features are rounded to ``digits`` decimals, halves away from
    zero; the label is kept as written.
    """
    numeric, values = delimited_numbers(F.col("line"), ",", SPACE_TAB_CR)
    staged = evaluate_once(
        lines, ["line_id", "file_name", "line_no"],
        {"_blank": is_blank(F.col("line")), "_num": numeric, "_v": values},
    )
    reason = (
        F.when(F.col("_blank"), F.lit("empty"))
        .when(~F.col("_num"), F.lit("bad_number"))
        .when(F.size("_v") != width + 1, F.lit("wrong_width"))
    )
    staged = staged.select("line_id", "file_name", "line_no", "_v", reason.alias("reason"))
    valid = F.col("reason").isNull()
    return staged.select(
        "line_id",
        "file_name",
        "line_no",
        "reason",
        F.when(valid, F.col("_v").getItem(0)).alias("label"),
        F.when(valid, F.transform(F.slice("_v", 2, width), lambda x: F.round(x, digits))).alias("features"),
    )


def song_points(lines: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Valid lines as ``line_id, label, features``."""
    c = classify_song_lines(lines, width)
    return c.where(F.col("reason").isNull()).select("line_id", "label", "features")


def song_line_rejects(lines: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Invalid lines as ``line_id, file_name, line_no, reason``."""
    c = classify_song_lines(lines, width)
    return c.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason")


def find_width(lines: DataFrame) -> int | None:
    """Number of features of most all-numeric lines (the larger on a tie); None without such lines."""
    found = numeric_width_profile(lines).orderBy(F.desc("lines"), F.desc("width")).first()
    return found and found["width"]


def numeric_width_profile(lines: DataFrame) -> DataFrame:
    """Count all-numeric lines by feature count (fields minus one), whatever that count is.

    Exposes ragged input before training: the row for the expected width equals the number of
    valid points. Partial aggregation keeps the shuffle to one row per width per task.
    """
    numeric, values = delimited_numbers(F.col("line"), ",", SPACE_TAB_CR)
    return (
        lines.select(is_blank(F.col("line")).alias("_blank"), numeric.alias("_num"), values.alias("_v"))
        .where(~F.col("_blank") & F.col("_num"))
        .groupBy((F.size("_v") - 1).cast("int").alias("width"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
