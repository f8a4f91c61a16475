"""Reference SQL of the descriptive jobs, over ``user_ratings`` and ``catalogue`` views."""

from __future__ import annotations

_ENRICHED = """WITH enriched AS (
  SELECT r.user_id, r.item_id, r.rating, r.ts, c.title, c.genres,
    to_timestamp(r.ts) AS date_rating,
    CAST(year(to_timestamp(r.ts)) AS INT) AS year_rating,
    CASE WHEN length(c.title) >= 5 AND regexp_full_match(substr(c.title, length(c.title) - 4, 4), '[0-9]{4}')
         THEN CAST(substr(c.title, length(c.title) - 4, 4) AS INT) END AS year_release,
    CASE WHEN r.rating IN (1, 2, 3, 4, 5) THEN 'whole_rating' ELSE 'half_rating' END AS rating_type,
    to_timestamp(r.ts + 43200 - ((r.ts + 43200) % 604800 + 604800) % 604800 + 259200) AS week
  FROM user_ratings r LEFT JOIN catalogue c ON r.item_id = c.item_id)
"""

ENRICHED_RATINGS = _ENRICHED + "SELECT * FROM enriched"

GENRE_MATCH_COUNTS = (
    _ENRICHED
    + """SELECT p.pattern, CAST(count(e.genres) AS BIGINT) AS n
FROM (VALUES ('Drama'), ('Comedy'), ('Thriller'), ('Romance')) p(pattern)
LEFT JOIN enriched e ON regexp_matches(e.genres, p.pattern)
GROUP BY p.pattern"""
)

MOST_RATED_ITEMS = """SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, r.item_id) AS INT) AS position,
  r.item_id, any_value(c.title) AS title, CAST(count(*) AS BIGINT) AS n
FROM user_ratings r LEFT JOIN catalogue c ON r.item_id = c.item_id GROUP BY r.item_id"""

RATING_FREQUENCIES = """SELECT rating, CAST(count(*) AS BIGINT) AS n,
  CAST(row_number() OVER (ORDER BY count(*) DESC, rating) AS INT) AS position
FROM user_ratings GROUP BY rating"""

WHOLE_VS_HALF = """SELECT rating,
  CASE WHEN rating IN (1, 2, 3, 4, 5) THEN 'whole_rating' ELSE 'half_rating' END AS rating_type,
  CAST(count(*) AS BIGINT) AS n
FROM user_ratings GROUP BY rating"""

ITEMS_OF_YEAR_SAMPLE = (
    _ENRICHED
    + """, ranked AS (
  SELECT item_id, title, genres, rating,
    row_number() OVER (PARTITION BY item_id ORDER BY ts, user_id, rating) AS rn
  FROM enriched WHERE year_release = 1915)
SELECT item_id, title, genres, rating FROM ranked WHERE rn = 1"""
)

RATINGS_BY_RELEASE_YEAR = (
    _ENRICHED
    + """SELECT year_release, CAST(count(*) AS BIGINT) AS n,
  CAST(row_number() OVER (ORDER BY count(*) DESC, year_release ASC NULLS LAST) AS INT) AS position
FROM enriched GROUP BY year_release"""
)

RATINGS_BY_RATING_YEAR = """SELECT CAST(year(to_timestamp(ts)) AS INT) AS year_rating, CAST(count(*) AS BIGINT) AS n
FROM user_ratings GROUP BY 1"""

MOST_RATED_IN_YEAR = (
    _ENRICHED
    + """SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, item_id) AS INT) AS position,
  item_id, any_value(title) AS title, CAST(count(*) AS BIGINT) AS cnt
FROM enriched WHERE year_release = 1995 GROUP BY item_id"""
)

_TAGS = (
    _ENRICHED
    + """, tags AS (
  SELECT tag AS genre, CAST(count(*) AS BIGINT) AS n
  FROM (SELECT CASE WHEN genres IS NULL THEN [NULL] ELSE string_split(genres, '|') END AS tags FROM enriched),
       unnest(tags) t(tag)
  GROUP BY tag)
"""
)

GENRE_TAG_COUNTS = (
    _TAGS
    + """SELECT genre, n, CAST(rank() OVER (ORDER BY n DESC) AS INT) AS rank,
  rank() OVER (ORDER BY n DESC) <= 10 AS is_top FROM tags"""
)

GENRE_TAG_SHARE = (
    _TAGS
    + """, shares AS (SELECT genre, n, CAST(sum(n) OVER () AS BIGINT) AS total, n / sum(n) OVER () AS share FROM tags)
SELECT CAST(row_number() OVER (ORDER BY share, genre ASC NULLS FIRST) AS INT) AS position,
  genre, n, total, round(share, 6) AS share FROM shares"""
)

_VELOCITY = (
    _ENRICHED
    + """, v AS (
  SELECT item_id, any_value(title) AS title, CAST(count(*) AS BIGINT) AS cnt,
    CAST(2018 - any_value(year_release) AS INT) AS years, avg(rating) AS rating,
    CASE WHEN 2018 - any_value(year_release) <> 0 THEN count(*) / (2018 - any_value(year_release)) END AS rate
  FROM enriched WHERE year_release >= 1993 GROUP BY item_id)
"""
)

TOP_RATING_VELOCITY = (
    _VELOCITY
    + """SELECT * FROM (
  SELECT CAST(rank() OVER (ORDER BY rate DESC) AS INT) AS rank, item_id, title, cnt, years,
    round(rating, 6) AS rating, round(rate, 6) AS rate
  FROM v WHERE rate IS NOT NULL) WHERE rank <= 25"""
)

VELOCITY_VS_RATING = _VELOCITY + "SELECT item_id, round(rating, 6) AS rating, round(rate, 6) AS rate FROM v"

USER_MEAN_VS_GLOBAL = """SELECT user_id, round(avg(rating), 6) AS avg_rating,
  round((SELECT avg(rating) FROM user_ratings), 6) AS global_mean
FROM user_ratings GROUP BY user_id"""

WEEKLY_MEAN_RATING = """SELECT to_timestamp(ts + 43200 - ((ts + 43200) % 604800 + 604800) % 604800 + 259200) AS week,
  round(avg(rating), 6) AS rating, CAST(count(*) AS BIGINT) AS n
FROM user_ratings GROUP BY 1"""

GENRE_COMBO_INTERVALS = (
    _ENRICHED
    + """, g AS (
  SELECT genres, CAST(count(*) AS BIGINT) AS n, avg(rating) AS avg, stddev_samp(rating) / sqrt(count(*)) AS se
  FROM enriched GROUP BY genres HAVING count(*) >= 1000)
SELECT CAST(row_number() OVER (ORDER BY avg, genres ASC NULLS LAST) AS INT) AS position, genres, n,
  round(avg, 6) AS avg, round(se, 6) AS se, round(avg - 2 * se, 6) AS lo, round(avg + 2 * se, 6) AS hi
FROM g"""
)

TABLE_PROFILE = """SELECT 'user_ratings' AS "table", CAST(p AS INT) AS position, c AS "column", t AS type,
  (SELECT CAST(count(*) AS BIGINT) FROM user_ratings) AS n_rows, 4 AS n_columns
FROM (VALUES (1, 'user_id', 'bigint'), (2, 'item_id', 'bigint'), (3, 'rating', 'double'), (4, 'ts', 'bigint')) v(p, c, t)
UNION ALL
SELECT 'catalogue', CAST(p AS INT), c, t, (SELECT CAST(count(*) AS BIGINT) FROM catalogue), 3
FROM (VALUES (1, 'item_id', 'bigint'), (2, 'title', 'string'), (3, 'genres', 'string')) v(p, c, t)"""

COUNT_MATCHING_RATINGS = """SELECT v.value, CAST(count(r.rating) AS BIGINT) AS n
FROM (VALUES (0.0::DOUBLE), (3.0::DOUBLE)) v(value) LEFT JOIN user_ratings r ON r.rating = v.value
GROUP BY v.value"""

COUNT_DISTINCT_KEYS = """SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS n_users,
  CAST(count(DISTINCT item_id) AS BIGINT) AS n_items FROM user_ratings"""

EARLIEST_YEARS = (
    _ENRICHED
    + """SELECT 'year_rating' AS name, CAST(min(year_rating) AS INT) AS year FROM enriched
UNION ALL SELECT 'year_release', CAST(min(year_release) AS INT) FROM enriched"""
)

DISTINCT_TITLES = """SELECT DISTINCT r.item_id, c.title
FROM user_ratings r LEFT JOIN catalogue c ON r.item_id = c.item_id"""

GENRE_STRING_COUNTS = (
    _ENRICHED
    + """SELECT genres, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT item_id) AS BIGINT) AS n_items
FROM enriched GROUP BY genres"""
)

ITEM_RATING_SUMMARY = (
    _ENRICHED
    + """SELECT item_id, any_value(title) AS title, any_value(year_release) AS year_release,
  CAST(count(*) AS BIGINT) AS n, round(avg(rating), 6) AS avg_rating, round(stddev_samp(rating), 6) AS sd,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM enriched GROUP BY item_id"""
)

USER_ACTIVITY_SUMMARY = """SELECT user_id, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT item_id) AS BIGINT) AS n_items,
  round(avg(rating), 6) AS avg_rating, min(ts) AS first_ts, max(ts) AS last_ts
FROM user_ratings GROUP BY user_id"""

ORPHAN_ITEM_RATINGS = """SELECT item_id, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT user_id) AS BIGINT) AS n_users,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM user_ratings WHERE item_id NOT IN (SELECT item_id FROM catalogue) GROUP BY item_id"""

UNRATED_ITEMS = """SELECT item_id, title, genres FROM catalogue
WHERE item_id NOT IN (SELECT item_id FROM user_ratings)"""

ITEM_RUNNING_COUNTS = """SELECT item_id, CAST(count(*) AS BIGINT) AS n, round(avg(rating), 6) AS avg_rating
FROM user_ratings GROUP BY item_id"""

USER_RUNNING_ACTIVITY = """SELECT user_id, CAST(count(*) AS BIGINT) AS n, round(avg(rating), 6) AS avg_rating,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM user_ratings GROUP BY user_id"""
