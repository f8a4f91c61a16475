"""Reference SQL of the ingest and validation jobs."""

from __future__ import annotations

_RATING_FIELDS = r"""rf AS (
  SELECT line_no, line, string_split(line, '::') AS p FROM rating_lines),
rt AS (
  SELECT line_no, line, len(p) AS k,
    regexp_replace(p[1], '^[ \t]+|[ \t]+$', '', 'g') AS f1, regexp_replace(p[2], '^[ \t]+|[ \t]+$', '', 'g') AS f2,
    regexp_replace(p[3], '^[ \t]+|[ \t]+$', '', 'g') AS f3, regexp_replace(p[4], '^[ \t]+|[ \t]+$', '', 'g') AS f4
  FROM rf),
rv AS (
  SELECT line_no, TRY_CAST(f1 AS BIGINT) AS user_id, TRY_CAST(f2 AS BIGINT) AS item_id,
    CAST(f3 AS DOUBLE) AS rating, TRY_CAST(f4 AS BIGINT) AS ts
  FROM rt
  WHERE trim(line) <> '' AND k = 4 AND regexp_full_match(f1, '[0-9]+') AND regexp_full_match(f2, '[0-9]+')
    AND regexp_full_match(f3, '[0-9]+(\.[0-9]+)?') AND regexp_full_match(f4, '[0-9]+')
    AND TRY_CAST(f1 AS BIGINT) IS NOT NULL AND TRY_CAST(f2 AS BIGINT) IS NOT NULL AND TRY_CAST(f4 AS BIGINT) IS NOT NULL)"""

_CATALOGUE_FIELDS = r"""cp AS (
  SELECT line_no, line, strpos(line, '::') AS a FROM catalogue_lines),
cq AS (
  SELECT line_no, line,
    CASE WHEN a = 0 THEN line ELSE substr(line, 1, a - 1) END AS f1,
    CASE WHEN a = 0 THEN NULL ELSE substr(line, a + 2) END AS rest FROM cp),
cr AS (
  SELECT line_no, line, f1, rest, CASE WHEN rest IS NULL THEN 0 ELSE strpos(rest, '::') END AS b FROM cq),
cv AS (
  SELECT line_no, TRY_CAST(regexp_replace(f1, '^[ \t]+|[ \t]+$', '', 'g') AS BIGINT) AS item_id,
    coalesce(CASE WHEN b = 0 THEN rest ELSE substr(rest, 1, b - 1) END, '') AS title,
    coalesce(CASE WHEN b = 0 THEN NULL ELSE substr(rest, b + 2) END, '') AS genres
  FROM cr
  WHERE trim(line) <> '' AND regexp_full_match(regexp_replace(f1, '^[ \t]+|[ \t]+$', '', 'g'), '[0-9]+')
    AND TRY_CAST(regexp_replace(f1, '^[ \t]+|[ \t]+$', '', 'g') AS BIGINT) IS NOT NULL)"""

PARSE_RATING_LINES = "WITH " + _RATING_FIELDS + "\nSELECT line_no, user_id, item_id, rating, ts FROM rv"

PARSE_CATALOGUE_LINES = "WITH " + _CATALOGUE_FIELDS + "\nSELECT line_no, item_id, title, genres FROM cv"

INGEST_RAW_DELIVERY = (
    "WITH " + _RATING_FIELDS + ",\n" + _CATALOGUE_FIELDS
    + """, cat AS (SELECT DISTINCT item_id, title, genres FROM cv)
SELECT rv.line_no, rv.user_id, rv.item_id, rv.rating, rv.ts, cat.title, cat.genres
FROM rv LEFT JOIN cat ON rv.item_id = cat.item_id"""
)

VALIDATE_CATALOGUE = """WITH p AS (
  SELECT item_id, 'no_release_year' AS problem, title FROM catalogue
  WHERE NOT (length(title) >= 5 AND regexp_full_match(substr(title, length(title) - 4, 4), '[0-9]{4}'))
  UNION ALL SELECT item_id, 'no_genres', title FROM catalogue WHERE genres IS NULL OR genres = ''
  UNION ALL SELECT item_id, 'duplicate_id', min(title) FROM catalogue GROUP BY item_id HAVING count(*) > 1)
SELECT item_id, problem, min(title) AS title FROM p GROUP BY item_id, problem"""

VALIDATE_RATINGS = """SELECT 'rows' AS "check", CAST(count(*) AS BIGINT) AS n FROM user_ratings
UNION ALL SELECT 'repeated_rows', CAST((SELECT count(*) FROM user_ratings)
  - (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id, rating, ts FROM user_ratings)) AS BIGINT)
UNION ALL SELECT 'repeated_user_item', CAST((SELECT count(*) FROM user_ratings)
  - (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id FROM user_ratings)) AS BIGINT)
UNION ALL SELECT 'unknown_item', CAST(count(*) AS BIGINT) FROM user_ratings
  WHERE item_id NOT IN (SELECT item_id FROM catalogue)
UNION ALL SELECT 'off_scale', CAST(count(*) AS BIGINT) FROM user_ratings
  WHERE rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)"""

RATING_LINE_COUNTS = (
    "WITH " + _RATING_FIELDS
    + """\nSELECT (SELECT CAST(count(*) AS BIGINT) FROM rv) AS valid,
  (SELECT CAST(count(*) AS BIGINT) FROM rating_lines) - (SELECT CAST(count(*) AS BIGINT) FROM rv) AS invalid"""
)
