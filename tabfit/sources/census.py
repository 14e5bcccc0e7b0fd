"""Census records (15 comma-separated fields, no quoting): validation, typing and quarantine.

Loader retries can deliver the same ``line_id`` twice with identical content, so records are
de-duplicated on ``line_id`` first. ``dropDuplicates`` plans as a partial + final hash aggregate,
so even a heavily repeated key collapses map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.functions.numbers import ASCII_SPACE, is_blank, is_number, strip_chars
from tabfit.functions.plan import evaluate_once

# Field names of a census record, in file order.
CENSUS_FIELDS = [
    "age", "workclass", "fnlwgt", "education", "education_num", "marital_status", "occupation",
    "relationship", "race", "sex", "capital_gain", "capital_loss", "hours_per_week",
    "native_country", "income",
]
NUMERIC_FIELDS = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
TEXT_FIELDS = [f for f in CENSUS_FIELDS if f not in NUMERIC_FIELDS]

RECORD_COLUMNS = ["line_id", "split"] + CENSUS_FIELDS


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id`` (reloaded copies are identical, so any copy will do)."""
    return lines.dropDuplicates(["line_id"])


def classify_census_lines(lines: DataFrame) -> DataFrame:
    """``judge_census_lines`` for a landing table, in which a ``line_id`` may stand more than once."""
    return judge_census_lines(distinct_lines(lines.select("line_id", "split", "file_name", "line_no", "line")))


def judge_census_lines(base: DataFrame) -> DataFrame:
    """Each line with ``reason`` (null when valid) and the typed fields.

    reason: 'empty' (null or white space), 'wrong_field_count' (not exactly 15 comma-separated
    fields; comment lines land here), 'bad_number' (a numeric field is not a finite decimal once
    surrounding ASCII white space is removed). Text fields are kept exactly as written.
    """
    parts = F.split(F.col("line"), ",", -1)
    staged = base.select("line_id", "split", "file_name", "line_no", "line", parts.alias("_p"))
    # One projection extracts every field once (numeric ones stripped), so later expressions
    # only reference columns and nothing is re-evaluated per use.
    fields = []
    for i, name in enumerate(CENSUS_FIELDS):
        raw = F.try_element_at(F.col("_p"), F.lit(i + 1))
        fields.append(strip_chars(raw, ASCII_SPACE) if name in NUMERIC_FIELDS else raw)
    cols = {"_blank": is_blank(F.col("line")), "_n": F.size("_p")}
    cols.update({f"_{name}": f for name, f in zip(CENSUS_FIELDS, fields)})
    staged = evaluate_once(staged, ["line_id", "split", "file_name", "line_no"], cols)
    ok_numbers = None
    for name in NUMERIC_FIELDS:
        ok = is_number(F.col(f"_{name}"))
        ok_numbers = ok if ok_numbers is None else ok_numbers & ok
    reason = (
        F.when(F.col("_blank"), F.lit("empty"))
        .when(F.col("_n") != len(CENSUS_FIELDS), F.lit("wrong_field_count"))
        .when(~ok_numbers, F.lit("bad_number"))
    )
    staged = staged.select("*", reason.alias("reason"))
    valid = F.col("reason").isNull()
    cols = []
    for name in CENSUS_FIELDS:
        value = F.col(f"_{name}").try_cast("double") if name in NUMERIC_FIELDS else F.col(f"_{name}")
        cols.append(F.when(valid, value).alias(name))
    return staged.select("line_id", "split", "file_name", "line_no", "reason", *cols)


def census_records(lines: DataFrame) -> DataFrame:
    """Valid, typed records: ``line_id, split`` and the 15 fields (text as written)."""
    c = classify_census_lines(lines)
    return c.where(F.col("reason").isNull()).select(*RECORD_COLUMNS)


def census_line_rejects(lines: DataFrame) -> DataFrame:
    """Rejected distinct lines: ``line_id, split, file_name, line_no, reason``."""
    c = classify_census_lines(lines)
    return c.where(F.col("reason").isNotNull()).select("line_id", "split", "file_name", "line_no", "reason")
