"""Strict number recognition and conversion as Spark column expressions.

Landing files are dirty: headers, ``NA``, ``nan``, ``inf``, hex, Unicode minus signs, ``1.2.3``.
Spark's own cast is too lenient for validation (it accepts ``1.0d``, ``Infinity`` and pads), so a
field counts as a number only when it matches :data:`NUMBER` *and* converts to a finite double.

Whole lines are validated with one compiled regular expression (see :func:`delimited_numbers`)
and converted with a single array cast, so parsing runs inside generated code rather than through
per-field lambda functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal: optional sign, digits, optional point with fraction digits, optional exponent.
NUMBER = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
NUMBER_PATTERN = r"\A" + NUMBER + r"\z"

# Character sets used when stripping fields.
ASCII_SPACE = " \t\r\n\x0b\x0c"  # space, tab, CR, LF, vertical tab, form feed
SPACE_TAB_CR = " \t\r"
TAB_CR = "\t\r"

_INF = float("inf")
_ESCAPES = {" ": " ", "\t": "\\t", "\r": "\\r", "\n": "\\n", "\x0b": "\\x0B", "\x0c": "\\f"}


def char_class(chars: str) -> str:
    """A regex character class for a set of ASCII white-space characters."""
    return "[" + "".join(_ESCAPES[c] for c in chars) + "]"


def strip_chars(col: Column, chars: str = ASCII_SPACE) -> Column:
    """Remove leading and trailing characters of ``chars`` (ASCII only; a no-break space stays)."""
    cls = char_class(chars)
    return F.regexp_replace(col, rf"\A{cls}+|{cls}+\z", "")


def is_blank(col: Column) -> Column:
    """True for null or a value made only of white space."""
    return col.isNull() | col.rlike(r"\A\s*\z")


def is_number(text: Column) -> Column:
    """True when ``text`` (already stripped) is a finite decimal number."""
    return text.rlike(NUMBER_PATTERN) & (F.abs(text.try_cast("double")) < F.lit(_INF))


def delimited_numbers(line: Column, sep: str, pad: str) -> tuple[Column, Column]:
    """Validate and convert a line of ``sep``-separated numbers, each optionally padded by ``pad``.

    Returns (all_numbers, values): ``all_numbers`` is true when every field is a finite decimal
    (any field count); ``values`` is the array of doubles (meaningful only when all_numbers).
    Because padding may appear only around a field, removing every padding character before the
    split is the same as stripping each field.
    """
    pad_cls = char_class(pad)
    sep_re = re.escape(sep)
    field = f"{pad_cls}*{NUMBER}{pad_cls}*"
    # The possessive group never backtracks, so a line may have any number of fields.
    shape_ok = line.rlike(rf"\A{field}(?:{sep_re}{field})*+\z")
    values = F.split(F.regexp_replace(line, f"{pad_cls}+", ""), sep_re, -1).try_cast("array<double>")
    return shape_ok & all_finite(values), values


def finite_or_null(x: Column) -> Column:
    """Keep a double only when it is finite (not NaN, not infinite)."""
    return F.when(~F.isnan(x) & (F.abs(x) < F.lit(_INF)), x)


def all_finite(arr: Column) -> Column:
    """True when every element of an array of doubles is finite (an empty array counts as finite).

    Uses array_max / array_min (NaN sorts above +inf), so no lambda function is evaluated.
    """
    return F.coalesce(
        (F.array_max(arr) < F.lit(_INF)) & (F.array_min(arr) > F.lit(-_INF)), F.size(arr) == 0
    )
