"""Reference SQL (DuckDB dialect) for LIBSVM and dense-vector queries, over views named
``sparse_lines`` and ``vector_lines``."""

_NUM = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

_SPARSE = rf"""
WITH t AS (
  SELECT line_id, file_name, line_no, trim(line, {_WS}) AS t FROM sparse_lines
  WHERE line IS NOT NULL AND trim(line, {_WS}) <> '' AND NOT starts_with(trim(line, {_WS}), '#')
), items AS (
  SELECT *, regexp_split_to_array(t, '[ \t\r]+') AS it FROM t
), c AS (
  SELECT *,
    list_transform(it[2:], lambda x: TRY_CAST(split_part(x, ':', 1) AS INTEGER)) AS idx,
    list_transform(it[2:], lambda x: TRY_CAST(split_part(x, ':', 2) AS DOUBLE)) AS vals,
    regexp_full_match(it[1], '{_NUM}') AND coalesce(isfinite(TRY_CAST(it[1] AS DOUBLE)), false) AS label_ok,
    coalesce(list_bool_and(list_transform(it[2:], lambda x:
        regexp_full_match(x, '[0-9]+:{_NUM}')
        AND coalesce(TRY_CAST(split_part(x, ':', 1) AS INTEGER) >= 1, false)
        AND coalesce(isfinite(TRY_CAST(split_part(x, ':', 2) AS DOUBLE)), false))), true) AS items_ok
  FROM items
), j AS (
  SELECT *, CASE WHEN NOT label_ok THEN 'bad_label'
                 WHEN NOT items_ok THEN 'bad_item'
                 WHEN idx <> list_sort(idx) OR len(list_distinct(idx)) <> len(idx) THEN 'unordered' END AS reason
  FROM c
), points AS (
  SELECT line_id, CAST(it[1] AS DOUBLE) AS label, list_transform(idx, lambda i: i - 1) AS indices, vals AS "values"
  FROM j WHERE reason IS NULL
)
"""

SPARSE_POINTS_SQL = _SPARSE + "SELECT * FROM points"
SPARSE_LINE_REJECTS_SQL = _SPARSE + "SELECT line_id, reason FROM j WHERE reason IS NOT NULL"
SPARSE_LABEL_COUNTS_SQL = _SPARSE + "SELECT label, count(*) AS points FROM points GROUP BY label"
SPARSE_WIDTH_PROFILE_SQL = _SPARSE + """
SELECT count(*) AS points, CAST(coalesce(max(list_max(indices)) + 1, 0) AS INTEGER) AS width,
       CAST(min(len(indices)) AS INTEGER) AS min_entries, CAST(max(len(indices)) AS INTEGER) AS max_entries,
       avg(len(indices)) AS mean_entries
FROM points
"""
SPARSE_FEATURE_MOMENTS_SQL = _SPARSE + """
, w AS (SELECT coalesce(max(list_max(indices)) + 1, 0) AS d FROM points)
, pos AS (SELECT unnest(range(0, (SELECT d FROM w))) AS feature)
, dense AS (
  SELECT p.line_id, pos.feature,
         coalesce(list_extract(p."values", list_position(p.indices, pos.feature)), 0.0) AS x
  FROM points p CROSS JOIN pos
)
SELECT CAST(feature AS INTEGER) AS feature, avg(x) AS mean, stddev_samp(x) AS std FROM dense GROUP BY feature
"""

SPARSE_UPLOAD_QUALITY_SQL = _SPARSE + """
, judged AS (
  SELECT l.file_name, CASE WHEN j.line_id IS NULL THEN 'skipped' ELSE j.reason END AS reason
  FROM sparse_lines l LEFT JOIN j ON l.line_id = j.line_id
)
SELECT file_name, reason, rejects, lines, rejects / lines AS share FROM (
  SELECT file_name, reason, count(*) AS rejects, sum(count(*)) OVER (PARTITION BY file_name) AS lines
  FROM judged GROUP BY file_name, reason)
WHERE reason IS NOT NULL
"""

_VECTORS = rf"""
WITH s AS (
  SELECT line_id, line IS NULL OR regexp_full_match(line, '\s*') AS blank,
         string_split(line, ' ') AS f FROM vector_lines
), c AS (
  SELECT *, list_transform(f, lambda x: trim(x, chr(9) || chr(13))) AS g FROM s
), j AS (
  SELECT *, CASE WHEN blank THEN 'empty'
                 WHEN NOT coalesce(list_bool_and(list_transform(g, lambda x:
                        regexp_full_match(x, '{_NUM}') AND coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false))), false)
                   THEN 'bad_number'
                 WHEN len(g) <> 8 THEN 'wrong_width' END AS reason
  FROM c
), vectors AS (
  SELECT line_id, list_transform(g, lambda x: CAST(x AS DOUBLE)) AS features FROM j WHERE reason IS NULL
)
"""

DENSE_VECTORS_SQL = _VECTORS + "SELECT * FROM vectors"
VECTOR_LINE_REJECTS_SQL = _VECTORS + "SELECT line_id, reason FROM j WHERE reason IS NOT NULL"
VECTOR_FEATURE_MOMENTS_SQL = _VECTORS + """
SELECT CAST(feature AS INTEGER) AS feature, avg(x) AS mean, stddev_samp(x) AS std
FROM (SELECT generate_subscripts(features, 1) - 1 AS feature, unnest(features) AS x FROM vectors)
GROUP BY feature
"""

ORACLE_SQL = {
    "sparse_upload_quality": SPARSE_UPLOAD_QUALITY_SQL,
    "sparse_points": SPARSE_POINTS_SQL,
    "sparse_line_rejects": SPARSE_LINE_REJECTS_SQL,
    "sparse_label_counts": SPARSE_LABEL_COUNTS_SQL,
    "sparse_width_profile": SPARSE_WIDTH_PROFILE_SQL,
    "sparse_feature_moments": SPARSE_FEATURE_MOMENTS_SQL,
    "dense_vectors": DENSE_VECTORS_SQL,
    "vector_line_rejects": VECTOR_LINE_REJECTS_SQL,
    "vector_feature_moments": VECTOR_FEATURE_MOMENTS_SQL,
}
