"""Reference SQL (DuckDB dialect) for the census queries, over a view named ``census_lines``.

Each constant states independently what the matching query in ``census.py`` returns; the tests
run both and compare.
"""

from tabfit.operators.encoding import CENSUS_CODES, CENSUS_FEATURES

_NUM = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_NUMERIC = {"age": 1, "fnlwgt": 3, "education_num": 5, "capital_gain": 11, "capital_loss": 12, "hours_per_week": 13}
_TEXT = {"workclass": 2, "education": 4, "marital_status": 6, "occupation": 7, "relationship": 8, "race": 9,
         "sex": 10, "native_country": 14, "income": 15}


def _ok(name: str) -> str:
    return f"(regexp_full_match(t_{name}, '{_NUM}') AND coalesce(isfinite(TRY_CAST(t_{name} AS DOUBLE)), false))"


def _code(expr: str, name: str) -> str:
    mapping, fallback = CENSUS_CODES[name]
    whens = " ".join(f"WHEN {expr} = '{k}' THEN {v}" for k, v in mapping.items())
    return f"CAST(CASE {whens} ELSE {fallback} END AS DOUBLE)"


def _features(trim: bool) -> str:
    out = []
    for name in CENSUS_FEATURES:
        if name in CENSUS_CODES:
            expr = f"trim({name}, {_WS})" if trim else name
            out.append(_code(expr, name))
        else:
            out.append(name)
    return "[" + ", ".join(out) + "]"


_CLASSIFIED = f"""
WITH d AS (
  SELECT DISTINCT ON (line_id) line_id, split, file_name, line_no, line FROM census_lines ORDER BY line_id
), p AS (
  SELECT *, string_split(line, ',') AS f,
         line IS NULL OR regexp_full_match(line, '\\s*') AS blank FROM d
), s AS (
  SELECT *, {", ".join(f"trim(f[{i}], {_WS}) AS t_{n}" for n, i in _NUMERIC.items())} FROM p
), c AS (
  SELECT *, CASE WHEN blank THEN 'empty'
                 WHEN len(f) <> 15 THEN 'wrong_field_count'
                 WHEN NOT ({" AND ".join(_ok(n) for n in _NUMERIC)}) THEN 'bad_number' END AS reason
  FROM s
), records AS (
  SELECT line_id, split,
         {", ".join([f"CAST(t_{n} AS DOUBLE) AS {n}" for n in _NUMERIC] + [f"f[{i}] AS {n}" for n, i in _TEXT.items()])}
  FROM c WHERE reason IS NULL
), encoded AS (
  SELECT line_id, split,
         CASE WHEN trim(income, {_WS}) = '<=50K' THEN 1.0 ELSE 0.0 END AS label,
         {_features(False)} AS features
  FROM records
), train_cells AS (
  SELECT label, generate_subscripts(features, 1) - 1 AS feature, unnest(features) AS x FROM encoded WHERE split = 'train'
), nb AS (
  SELECT cl.label, s.feature,
         ln((cl.n + 1.0) / (tot.n + tot.k)) AS log_prior,
         ln((s.s + 1.0) / (sum(s.s) OVER (PARTITION BY cl.label) + 11)) AS log_prob
  FROM (SELECT label, count(*) AS n FROM encoded WHERE split = 'train' GROUP BY label) cl
  JOIN (SELECT label, feature, sum(x) AS s FROM train_cells GROUP BY label, feature) s ON s.label = cl.label
  CROSS JOIN (SELECT count(*) AS n, count(DISTINCT label) AS k FROM encoded WHERE split = 'train') tot
), scores AS (
  SELECT e.line_id, e.label AS actual, m.label AS cls,
         max(m.log_prior) + sum(m.log_prob * e.features[m.feature + 1]) AS score
  FROM (SELECT * FROM encoded WHERE split = 'test') e CROSS JOIN nb m
  GROUP BY e.line_id, e.label, m.label
), nb_pred AS (
  SELECT line_id, actual AS label, cls AS prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY score DESC, cls ASC) AS rk FROM scores) WHERE rk = 1
)
"""

CENSUS_RECORDS_SQL = _CLASSIFIED + "SELECT * FROM records"
CENSUS_LINE_REJECTS_SQL = _CLASSIFIED + "SELECT line_id, split, file_name, line_no, reason FROM c WHERE reason IS NOT NULL"
CENSUS_ENCODED_SQL = _CLASSIFIED + "SELECT * FROM encoded"
CENSUS_ENCODED_TRIMMED_SQL = _CLASSIFIED + f"""
SELECT line_id, split, CASE WHEN trim(income, {_WS}) = '<=50K' THEN 1.0 ELSE 0.0 END AS label, {_features(True)} AS features
FROM records
"""
CENSUS_SPLIT_COUNTS_SQL = _CLASSIFIED + """
SELECT split, count(*) AS records FROM records GROUP BY split UNION ALL SELECT 'all', count(*) FROM records
"""
CENSUS_LABEL_COUNTS_SQL = _CLASSIFIED + "SELECT split, label, count(*) AS records FROM encoded GROUP BY split, label"
CENSUS_FALLBACK_RATES_SQL = _CLASSIFIED + " UNION ALL ".join(
    f"""SELECT '{name}' AS field, split, count(*) AS records,
       count(*) FILTER (WHERE features[{CENSUS_FEATURES.index(name) + 1}] = {fallback}) AS fallback,
       count(*) FILTER (WHERE features[{CENSUS_FEATURES.index(name) + 1}] = {fallback}) / count(*) AS share
FROM encoded GROUP BY split"""
    for name, (_, fallback) in CENSUS_CODES.items()
)
CENSUS_MAJORITY_BASELINE_SQL = _CLASSIFIED + """
SELECT majority_label, train_rows,
       CASE WHEN train_rows > 0 THEN (CASE WHEN majority_label = 1 THEN train_rows - train_pos ELSE train_pos END) / train_rows END AS train_error,
       test_rows,
       CASE WHEN test_rows > 0 THEN (CASE WHEN majority_label = 1 THEN test_rows - test_pos ELSE test_pos END) / test_rows END AS test_error
FROM (
  SELECT count(*) FILTER (WHERE split = 'train') AS train_rows,
         count(*) FILTER (WHERE split = 'train' AND label = 1) AS train_pos,
         count(*) FILTER (WHERE split = 'test') AS test_rows,
         count(*) FILTER (WHERE split = 'test' AND label = 1) AS test_pos,
         CASE WHEN 2 * count(*) FILTER (WHERE split = 'train' AND label = 1) >= count(*) FILTER (WHERE split = 'train') THEN 1.0 ELSE 0.0 END AS majority_label
  FROM encoded)
"""
CENSUS_NAIVE_BAYES_FIT_SQL = _CLASSIFIED + "SELECT label, CAST(feature AS INTEGER) AS feature, log_prior, log_prob FROM nb"
CENSUS_NAIVE_BAYES_PREDICTIONS_SQL = _CLASSIFIED + "SELECT line_id, label, prediction FROM nb_pred"
CENSUS_NAIVE_BAYES_ACCURACY_SQL = _CLASSIFIED + """
SELECT count(*) AS rows, count(*) FILTER (WHERE label = prediction) AS correct,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE label = prediction) / count(*) END AS accuracy
FROM nb_pred
"""
CENSUS_NAIVE_BAYES_CONFUSION_SQL = _CLASSIFIED + "SELECT label, prediction, count(*) AS rows FROM nb_pred GROUP BY label, prediction"
CENSUS_MISCLASSIFIED_SQL = _CLASSIFIED + "SELECT line_id, label, prediction FROM nb_pred WHERE label <> prediction"

CENSUS_FEATURE_PROFILE_SQL = _CLASSIFIED + " UNION ALL ".join(
    f"SELECT split, '{n}' AS field, count(*) AS records, avg({n}) AS mean, stddev_samp({n}) AS std FROM records GROUP BY split"
    for n in _NUMERIC
)

CENSUS_UPLOAD_QUALITY_SQL = _CLASSIFIED + """
SELECT file_name, reason, rejects, lines, rejects / lines AS share FROM (
  SELECT file_name, reason, count(*) AS rejects, sum(count(*)) OVER (PARTITION BY file_name) AS lines
  FROM c GROUP BY file_name, reason)
WHERE reason IS NOT NULL
"""

ORACLE_SQL = {
    "census_upload_quality": CENSUS_UPLOAD_QUALITY_SQL,
    "census_feature_profile": CENSUS_FEATURE_PROFILE_SQL,
    "census_records": CENSUS_RECORDS_SQL,
    "census_line_rejects": CENSUS_LINE_REJECTS_SQL,
    "census_encoded": CENSUS_ENCODED_SQL,
    "census_encoded_trimmed": CENSUS_ENCODED_TRIMMED_SQL,
    "census_split_counts": CENSUS_SPLIT_COUNTS_SQL,
    "census_label_counts": CENSUS_LABEL_COUNTS_SQL,
    "census_fallback_rates": CENSUS_FALLBACK_RATES_SQL,
    "census_majority_baseline": CENSUS_MAJORITY_BASELINE_SQL,
    "census_naive_bayes_fit": CENSUS_NAIVE_BAYES_FIT_SQL,
    "census_naive_bayes_predictions": CENSUS_NAIVE_BAYES_PREDICTIONS_SQL,
    "census_naive_bayes_accuracy": CENSUS_NAIVE_BAYES_ACCURACY_SQL,
    "census_naive_bayes_confusion": CENSUS_NAIVE_BAYES_CONFUSION_SQL,
    "census_misclassified": CENSUS_MISCLASSIFIED_SQL,
}
