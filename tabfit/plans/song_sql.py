"""Reference SQL (DuckDB dialect) for the song queries, over a view named ``song_lines``.

Each constant states independently what the matching query in ``song.py`` returns; the tests run
both and compare.
"""

_NUM = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_FIELD = rf"[ \t\r]*{_NUM}[ \t\r]*"

# Every song line judged: reason null for a valid point. Features are rounded on their shortest
# decimal form, so a written half (-259.92695) rounds away from zero like the text says.
_CLASSIFIED = rf"""
WITH s AS (
  SELECT line_id, file_name, line_no,
         line IS NULL OR regexp_full_match(line, '\s*') AS blank,
         coalesce(regexp_full_match(line, '{_FIELD}(,{_FIELD})*'), false) AS shape,
         list_transform(string_split(regexp_replace(line, '[ \t\r]+', '', 'g'), ','),
                        lambda x: TRY_CAST(x AS DOUBLE)) AS v
  FROM song_lines
), c AS (
  SELECT *, CASE WHEN blank THEN 'empty'
                 WHEN NOT shape OR NOT coalesce(list_bool_and(list_transform(v, lambda x: coalesce(isfinite(x), false))), false)
                   THEN 'bad_number'
                 WHEN len(v) <> 91 THEN 'wrong_width' END AS reason
  FROM s
), points AS (
  SELECT line_id, v[1] AS label, list_transform(v[2:91], lambda x: CAST(round(CAST(CAST(x AS VARCHAR) AS DECIMAL(38,12)), 4) AS DOUBLE)) AS features
  FROM c WHERE reason IS NULL
), split_points AS (
  SELECT *, CASE WHEN u < 0.8 THEN 'train' WHEN u < 0.9 THEN 'validation' ELSE 'test' END AS split
  FROM (SELECT *, ('0x' || substr(md5('42:' || CAST(line_id AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0 AS u FROM points)
), cells AS (
  SELECT line_id, label, generate_subscripts(features, 1) - 1 AS feature, unnest(features) AS x FROM points
)
"""

SONG_POINTS_SQL = _CLASSIFIED + "SELECT line_id, label, features FROM points"

SONG_LINE_REJECTS_SQL = _CLASSIFIED + "SELECT line_id, file_name, line_no, reason FROM c WHERE reason IS NOT NULL"

SONG_WIDTH_PROFILE_SQL = _CLASSIFIED + """
SELECT CAST(len(v) - 1 AS INTEGER) AS width, count(*) AS lines
FROM c WHERE NOT blank AND shape AND coalesce(list_bool_and(list_transform(v, lambda x: coalesce(isfinite(x), false))), false)
GROUP BY 1
"""

SONG_YEAR_COUNTS_SQL = _CLASSIFIED + "SELECT label, count(*) AS points FROM points GROUP BY label"

SONG_FEATURE_MOMENTS_SQL = _CLASSIFIED + """
SELECT CAST(feature AS INTEGER) AS feature, avg(x) AS mean, stddev_samp(x) AS std FROM cells GROUP BY feature
"""

SONG_LABEL_CORRELATIONS_SQL = _CLASSIFIED + """
SELECT CAST(feature AS INTEGER) AS feature,
       CASE WHEN stddev_samp(label) > 0 AND stddev_samp(x) > 0
            THEN greatest(-1.0, least(1.0, covar_samp(label, x) / (stddev_samp(label) * stddev_samp(x)))) END AS r
FROM cells GROUP BY feature
"""

SONG_SELECTED_FEATURES_SQL = _CLASSIFIED + """
SELECT * FROM (
  SELECT CAST(feature AS INTEGER) AS feature,
         CASE WHEN stddev_samp(label) > 0 AND stddev_samp(x) > 0
              THEN greatest(-1.0, least(1.0, covar_samp(label, x) / (stddev_samp(label) * stddev_samp(x)))) END AS r
  FROM cells GROUP BY feature)
WHERE r > 0.15 OR r < -0.15
"""

SONG_FIRST_ROWS_SQL = _CLASSIFIED + "SELECT line_id, label, features FROM points ORDER BY line_id LIMIT 5"

SONG_SPLIT_ASSIGNMENT_SQL = _CLASSIFIED + "SELECT line_id, split FROM split_points"

SONG_SPLIT_COUNTS_SQL = _CLASSIFIED + """
SELECT split, count(*) AS points FROM split_points GROUP BY split
UNION ALL SELECT 'all', count(*) FROM split_points
"""

SONG_MEAN_BASELINE_MSE_SQL = _CLASSIFIED + """
SELECT m.train_mean, count(v.line_id) AS rows, avg((v.label - m.train_mean) * (v.label - m.train_mean)) AS mse
FROM (SELECT avg(label) AS train_mean FROM split_points WHERE split = 'train') m
LEFT JOIN (SELECT * FROM split_points WHERE split = 'validation') v ON true
GROUP BY m.train_mean
"""

SONG_UPLOAD_QUALITY_SQL = _CLASSIFIED + """
SELECT file_name, reason, rejects, lines, rejects / lines AS share FROM (
  SELECT file_name, reason, count(*) AS rejects, sum(count(*)) OVER (PARTITION BY file_name) AS lines
  FROM c GROUP BY file_name, reason)
WHERE reason IS NOT NULL
"""

ORACLE_SQL = {
    "song_upload_quality": SONG_UPLOAD_QUALITY_SQL,
    "song_points": SONG_POINTS_SQL,
    "song_line_rejects": SONG_LINE_REJECTS_SQL,
    "song_width_profile": SONG_WIDTH_PROFILE_SQL,
    "song_year_counts": SONG_YEAR_COUNTS_SQL,
    "song_feature_moments": SONG_FEATURE_MOMENTS_SQL,
    "song_label_correlations": SONG_LABEL_CORRELATIONS_SQL,
    "song_selected_features": SONG_SELECTED_FEATURES_SQL,
    "song_first_rows": SONG_FIRST_ROWS_SQL,
    "song_split_assignment": SONG_SPLIT_ASSIGNMENT_SQL,
    "song_split_counts": SONG_SPLIT_COUNTS_SQL,
    "song_mean_baseline_mse": SONG_MEAN_BASELINE_MSE_SQL,
}
