"""Unlabelled space-separated vectors: validation, parsing and quarantine.

Fields are separated by exactly one space; a doubled, leading or trailing space makes an empty
field, and a tab between numbers makes a non-number, so both lines are rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.functions.numbers import TAB_CR, delimited_numbers, is_blank
from tabfit.functions.plan import evaluate_once

DEFAULT_WIDTH = 8


def classify_vector_lines(lines: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """One row per line: ``line_id, file_name, line_no, reason, features``.

    reason: 'empty' (null or white space), 'bad_number' (an empty field or a non-number after
    stripping tabs and CRs), 'wrong_width' (all numbers but not ``width`` of them).
    """
    numeric, values = delimited_numbers(F.col("line"), " ", TAB_CR)
    staged = evaluate_once(
        lines, ["line_id", "file_name", "line_no"],
        {"_blank": is_blank(F.col("line")), "_num": numeric, "_v": values},
    )
    reason = (
        F.when(F.col("_blank"), F.lit("empty"))
        .when(~F.col("_num"), F.lit("bad_number"))
        .when(F.size("_v") != width, F.lit("wrong_width"))
    )
    return staged.select(
        "line_id", "file_name", "line_no", reason.alias("reason"),
        F.when(reason.isNull(), F.col("_v")).alias("features"),
    )


def dense_vectors(lines: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Valid lines as ``line_id, features``."""
    c = classify_vector_lines(lines, width)
    return c.where(F.col("reason").isNull()).select("line_id", "features")


def vector_line_rejects(lines: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Invalid lines as ``line_id, reason``."""
    c = classify_vector_lines(lines, width)
    return c.where(F.col("reason").isNotNull()).select("line_id", "reason")
