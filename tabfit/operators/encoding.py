"""Fixed-dictionary category encoding and label binarisation for census records.

The code tables are fixed (not learned from the data, unlike ``StringIndexer``) so that a model
trained on one upload scores any other upload consistently. Lookups are literal maps, which
Catalyst folds into constants; no join is needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.functions.numbers import ASCII_SPACE, strip_chars

# Census category codes: field -> ({value: code}, fallback code for any other value).
CENSUS_CODES: dict[str, tuple[dict[str, int], int]] = {
    "workclass": ({"Private": 1, "Self-emp-not-inc": 2, "Local-gov": 3, "?": 4, "State-gov": 5, "Self-emp-inc": 6}, 7),
    "education": ({"HS-grad": 1, "Some-college": 2, "Bachelors": 3, "Masters": 4, "Assoc-voc": 5, "11th": 6}, 7),
    "marital_status": ({"Married-civ-spouse": 1, "Never-married": 2, "Divorced": 3, "Separated": 4, "Widowed": 5, "Married-spouse-absent": 6}, 7),
    "occupation": ({"Prof-specialty": 1, "Craft-repair": 2, "Exec-managerial": 3, "Adm-clerical": 4, "Sales": 5, "Other-service": 6}, 7),
    "relationship": ({"Husband": 1, "Not-in-family": 2, "Own-child": 3, "Unmarried": 4, "Wife": 5}, 6),
    "race": ({"White": 1, "Black": 2, "Asian-Pac-Islander": 3, "Amer-Indian-Eskimo": 4}, 5),
    "sex": ({"Male": 1}, 0),
    "native_country": ({"United-States": 1, "Mexico": 2, "?": 3, "Philippines": 4, "Germany": 5, "Canada": 6}, 7),
}

# Feature order of an encoded census record (11 features; fnlwgt and the capital fields are dropped).
CENSUS_FEATURES = [
    "age", "workclass", "education", "education_num", "marital_status", "occupation",
    "relationship", "race", "sex", "hours_per_week", "native_country",
]

# The income value that encodes as the positive class (1.0).
CENSUS_POSITIVE_INCOME = "<=50K"


def encode_category(col: Column, mapping: Mapping[str, int], fallback: int) -> Column:
    """Exact, case-sensitive lookup in a fixed dictionary; unknown or null values get ``fallback``."""
    pairs = []
    for key, code in mapping.items():
        pairs += [F.lit(key), F.lit(float(code))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col), F.lit(float(fallback)))


def binarize_label(col: Column, positive: str | Sequence[str]) -> Column:
    """1.0 when the value, stripped of ASCII white space, equals ``positive`` (or one of them), else 0.0."""
    values = [positive] if isinstance(positive, str) else list(positive)
    stripped = strip_chars(col, ASCII_SPACE)
    return F.when(stripped.isin(values), F.lit(1.0)).otherwise(F.lit(0.0))


def encode_census(records: DataFrame, trim: bool = False, keep: Sequence[str] = ("line_id", "split")) -> DataFrame:
    """Census records -> the columns ``keep``, ``label`` and ``features`` (11 doubles, fixed codes).

    With ``trim`` each coded text field loses surrounding ASCII white space before the lookup, so a
    line written with ', ' separators encodes like the same line written with ','. Matching stays
    case-sensitive either way.
    """
    feats = []
    for name in CENSUS_FEATURES:
        if name in CENSUS_CODES:
            mapping, fallback = CENSUS_CODES[name]
            value = strip_chars(F.col(name), ASCII_SPACE) if trim else F.col(name)
            feats.append(encode_category(value, mapping, fallback))
        else:
            feats.append(F.col(name).cast("double"))
    return records.select(
        *keep,
        binarize_label(F.col("income"), CENSUS_POSITIVE_INCOME).alias("label"),
        F.array(*feats).alias("features"),
    )


def fallback_flags(records: DataFrame) -> DataFrame:
    """Per record and coded field, whether the exact lookup fell back to the catch-all code."""
    cols = [
        (~F.coalesce(F.col(name).isin(list(mapping.keys())), F.lit(False))).alias(name)
        for name, (mapping, _) in CENSUS_CODES.items()
    ]
    return records.select("line_id", "split", *cols)
