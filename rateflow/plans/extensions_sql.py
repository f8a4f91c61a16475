"""Reference SQL of the model extensions."""

from __future__ import annotations

from rateflow.plans.modelling_sql import SPLITS


def _residuals(source: str) -> str:
    return f"""{source}_r AS (
  SELECT t.genres, g.b_g, t.rating - mu - i.b_i - u.b_u - w.b_t AS r,
    year(to_timestamp(t.ts)) - CASE WHEN regexp_full_match(substr(t.title, length(t.title) - 4, 4), '[0-9]{{4}}')
      AND length(t.title) >= 5 THEN CAST(substr(t.title, length(t.title) - 4, 4) AS INT) END AS age
  FROM {source} t CROSS JOIN mu
  LEFT JOIN bi i ON t.item_id = i.item_id LEFT JOIN bu u ON t.user_id = u.user_id
  LEFT JOIN bt w ON t.week = w.week LEFT JOIN bg g ON t.genres IS NOT DISTINCT FROM g.genres)"""


_TERMS = (
    SPLITS + ", " + _residuals("train")
    + """, tag AS (
  SELECT genre, avg(r) AS b_tag, CAST(count(*) AS BIGINT) AS n_tag
  FROM (SELECT r, unnest(CASE WHEN genres IS NULL THEN [NULL] ELSE string_split(genres, '|') END) AS genre FROM train_r)
  GROUP BY genre),
age AS (SELECT CAST(age AS INT) AS age, avg(r - b_g) AS b_a, CAST(count(*) AS BIGINT) AS n_a FROM train_r GROUP BY age)
"""
)

GENRE_TAG_EFFECT = _TERMS + "SELECT genre, round(b_tag, 6) AS b_tag, n_tag FROM tag"

ITEM_AGE_EFFECT = _TERMS + "SELECT age, round(b_a, 6) AS b_a, n_a FROM age"

PROPOSED_TERMS_TEST_RMSE = (
    _TERMS + ", " + _residuals("test")
    + """, strings AS (
  SELECT genres, unnest(CASE WHEN genres IS NULL THEN [NULL] ELSE string_split(genres, '|') END) AS genre
  FROM (SELECT DISTINCT genres FROM test_r)),
means AS (
  SELECT s.genres, CASE WHEN count(b_tag) = count(*) THEN avg(b_tag) END AS tags
  FROM strings s LEFT JOIN tag ON s.genre IS NOT DISTINCT FROM tag.genre GROUP BY s.genres),
scored AS (
  SELECT t.r, t.b_g, m.tags, a.b_a, t.r + t.b_g + m.tags + a.b_a IS NOT NULL AS ok
  FROM test_r t LEFT JOIN means m ON t.genres IS NOT DISTINCT FROM m.genres
  LEFT JOIN age a ON t.age IS NOT DISTINCT FROM a.age),
errors AS (
  SELECT 1 AS position, 'genre_string' AS method, ok, r - b_g AS e FROM scored
  UNION ALL SELECT 2, 'genre_tags', ok, r - tags FROM scored
  UNION ALL SELECT 3, 'genre_string_age', ok, r - b_g - b_a FROM scored)
SELECT position, method, count(*) FILTER (WHERE ok) AS n, count(*) FILTER (WHERE NOT ok) AS n_unscored,
  round(sqrt(avg(e ^ 2) FILTER (WHERE ok)), 6) AS rmse
FROM errors GROUP BY position, method"""
)

SWEEP_PENALTY_PAIRS = (
    SPLITS
    + """, grid AS (SELECT i * 0.25::DOUBLE AS lam FROM range(0, 41) t(i)),
gi AS (SELECT lam, item_id, s / (n + lam) AS b_i FROM bi, grid),
gu AS (SELECT lam, t.user_id, sum(t.rating - mu - gi.b_i) AS s, count(*) AS n
       FROM train t JOIN gi USING (item_id), mu GROUP BY lam, t.user_id),
rest AS (SELECT gi.lam, t.user_id, t.rating - mu - gi.b_i AS r FROM test t JOIN gi USING (item_id), mu),
curve AS (
  SELECT r.lam AS lam_i, grid.lam AS lam_u, sqrt(avg((r.r - gu.s / (gu.n + grid.lam)) ^ 2)) AS rmse
  FROM rest r JOIN gu ON r.lam = gu.lam AND r.user_id = gu.user_id, grid GROUP BY r.lam, grid.lam)
SELECT lam_i, lam_u, round(rmse, 6) AS rmse, row_number() OVER (ORDER BY round(rmse, 6), lam_i, lam_u) = 1 AS is_best
FROM curve"""
)

YEARLY_BACKTEST = """WITH r AS (SELECT user_id, item_id, rating, CAST(year(to_timestamp(ts)) AS INT) AS year FROM user_ratings),
y AS (SELECT DISTINCT year FROM r),
m AS (SELECT y.year, count(*) AS n_past, avg(rating) AS mu FROM y JOIN r ON r.year < y.year GROUP BY y.year),
i AS (SELECT m.year, item_id, sum(rating - mu) / (count(*) + 2.5) AS b_i FROM m JOIN r ON r.year < m.year
      GROUP BY m.year, item_id),
u AS (SELECT m.year, r.user_id, sum(rating - mu - b_i) / (count(*) + 5) AS b_u
      FROM m JOIN r ON r.year < m.year JOIN i ON i.year = m.year AND i.item_id = r.item_id GROUP BY m.year, r.user_id)
SELECT r.year, any_value(n_past) AS n_past, count(*) AS n, count(*) FILTER (WHERE b_i IS NULL OR b_u IS NULL) AS n_cold,
  round(sqrt(avg((rating - mu) ^ 2)), 6) AS rmse_mean,
  round(sqrt(avg((rating - mu - coalesce(b_i, 0) - coalesce(b_u, 0)) ^ 2)), 6) AS rmse
FROM r JOIN m ON r.year = m.year LEFT JOIN i ON i.year = r.year AND i.item_id = r.item_id
LEFT JOIN u ON u.year = r.year AND u.user_id = r.user_id GROUP BY r.year"""
