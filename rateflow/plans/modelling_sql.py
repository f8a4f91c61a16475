"""Reference SQL of the modelling jobs, for checking them on another engine.

Each constant is one query over the tables ``user_ratings`` and ``catalogue``
registered as views.  The SQL ranks whole strata in one window and re-joins
every term per row: plain to read, slow at scale, and written independently
of the Spark jobs so the two can be compared.
"""

from __future__ import annotations


def _split_ctes(source: str, salt: str, d: int, prefix: str) -> str:
    return f"""
{prefix}_q AS (
  SELECT quantile_cont(rating, 0) AS q0, quantile_cont(rating, 0.25) AS q1,
         quantile_cont(rating, 0.5) AS q2, quantile_cont(rating, 0.75) AS q3
  FROM {source}),
{prefix}_h AS (
  SELECT s.*,
    CAST(CAST(rating > q1 AND q1 > q0 AS INT) + CAST(rating > q2 AND q2 > q0 AS INT)
       + CAST(rating > q3 AND q3 > q0 AS INT) AS INT) AS stratum,
    md5(concat_ws('|', '{salt}', CAST(user_id AS VARCHAR), CAST(item_id AS VARCHAR), CAST(ts AS VARCHAR),
                  CAST(CAST(trunc(rating * 2) AS BIGINT) AS VARCHAR))) AS h
  FROM {source} s, {prefix}_q),
{prefix}_r AS (
  SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY h) AS rn,
            count(*) OVER (PARTITION BY stratum) AS sn
  FROM {prefix}_h),
{prefix}_l AS (SELECT *, rn <= (sn + {d - 1}) // {d} AS sampled FROM {prefix}_r),
{prefix}_ku AS (SELECT DISTINCT user_id FROM {prefix}_l WHERE NOT sampled),
{prefix}_ki AS (SELECT DISTINCT item_id FROM {prefix}_l WHERE NOT sampled)"""


SPLITS = (
    """WITH enriched AS (
  SELECT r.user_id, r.item_id, r.rating, r.ts, c.title, c.genres
  FROM user_ratings r LEFT JOIN catalogue c ON r.item_id = c.item_id),"""
    + _split_ctes("enriched", "1:holdout", 10, "hold")
    + """,
holdout AS (
  SELECT user_id, item_id, rating, ts, title, genres, sampled,
    CASE WHEN sampled AND user_id IN (SELECT user_id FROM hold_ku) AND item_id IN (SELECT item_id FROM hold_ki)
         THEN 'validation' ELSE 'dev' END AS split,
    CASE WHEN NOT sampled THEN NULL
         WHEN user_id NOT IN (SELECT user_id FROM hold_ku) AND item_id NOT IN (SELECT item_id FROM hold_ki) THEN 'both'
         WHEN user_id NOT IN (SELECT user_id FROM hold_ku) THEN 'user'
         WHEN item_id NOT IN (SELECT item_id FROM hold_ki) THEN 'item' END AS reason
  FROM hold_l),
dev AS (SELECT user_id, item_id, rating, ts, title, genres FROM holdout WHERE split = 'dev'),
validation AS (SELECT user_id, item_id, rating, ts, title, genres FROM holdout WHERE split = 'validation'),"""
    + _split_ctes("dev", "1:tune", 5, "tune")
    + """,
tuning AS (
  SELECT user_id, item_id, rating, ts, title, genres,
    CASE WHEN NOT sampled THEN 'train'
         WHEN user_id IN (SELECT user_id FROM tune_ku) AND item_id IN (SELECT item_id FROM tune_ki) THEN 'test'
         ELSE 'dropped' END AS split
  FROM tune_l),
train AS (SELECT *, to_timestamp(ts + 43200 - ((ts + 43200) % 604800 + 604800) % 604800 + 259200) AS week
          FROM tuning WHERE split = 'train'),
test AS (SELECT *, to_timestamp(ts + 43200 - ((ts + 43200) % 604800 + 604800) % 604800 + 259200) AS week
         FROM tuning WHERE split = 'test'),
mu AS (SELECT avg(rating) AS mu FROM train),
bi AS (SELECT item_id, sum(rating - mu) AS s, count(*) AS n, avg(rating - mu) AS b_i,
              sum(rating - mu) / (count(*) + 2.5) AS b_i25, sum(rating - mu) / (count(*) + 5) AS b_i5
       FROM train, mu GROUP BY item_id),
bu AS (SELECT t.user_id, count(*) AS n, avg(rating - mu - b_i) AS b_u,
              sum(rating - mu - b_i25) / (count(*) + 5) AS b_u5
       FROM train t JOIN bi USING (item_id), mu GROUP BY t.user_id),
bt AS (SELECT week, count(*) AS n, avg(rating - mu - b_i - b_u) AS b_t
       FROM train t JOIN bi USING (item_id) JOIN bu USING (user_id), mu GROUP BY week),
bg AS (SELECT genres, count(*) AS n, avg(rating - mu - b_i - b_u - b_t) AS b_g
       FROM train t JOIN bi USING (item_id) JOIN bu USING (user_id) JOIN bt USING (week), mu GROUP BY genres)
"""
)

STRATIFIED_SPLIT = (
    "WITH"
    + _split_ctes("user_ratings", "1:holdout", 10, "s")
    + "\nSELECT user_id, item_id, rating, ts, stratum, sampled FROM s_l"
)

HOLDOUT_WITH_REPAIR = SPLITS + "SELECT user_id, item_id, rating, ts, title, genres, split FROM holdout"

HOLDOUT_REPAIR_REPORT = SPLITS + "SELECT user_id, item_id, rating, ts, reason FROM holdout WHERE reason IS NOT NULL"

TUNING_SPLIT = SPLITS + "SELECT user_id, item_id, rating, ts, title, genres, split FROM tuning WHERE split <> 'dropped'"

SPLIT_AUDIT = (
    SPLITS
    + """SELECT 'all' AS split, CAST(count(*) AS BIGINT) AS n FROM user_ratings
UNION ALL SELECT 'dev', CAST(count(*) AS BIGINT) FROM dev
UNION ALL SELECT 'validation', CAST(count(*) AS BIGINT) FROM validation
UNION ALL SELECT 'train', CAST(count(*) FILTER (WHERE split = 'train') AS BIGINT) FROM tuning
UNION ALL SELECT 'test', CAST(count(*) FILTER (WHERE split = 'test') AS BIGINT) FROM tuning
UNION ALL SELECT 'dropped', CAST(count(*) FILTER (WHERE split = 'dropped') AS BIGINT) FROM tuning"""
)

GLOBAL_MEAN_MODEL = (
    SPLITS
    + """SELECT round(mu, 6) AS mu, CAST(count(*) AS BIGINT) AS n, round(sqrt(avg((rating - mu) ^ 2)), 6) AS rmse
FROM test, mu GROUP BY mu"""
)

ITEM_USER_TEST_RMSE = (
    SPLITS
    + """SELECT CAST(count(*) AS BIGINT) AS n, round(sqrt(avg((rating - mu - b_i - b_u) ^ 2)), 6) AS rmse
FROM test t JOIN bi USING (item_id) JOIN bu USING (user_id), mu"""
)

ITEM_EFFECT = SPLITS + "SELECT item_id, round(b_i, 6) AS b_i, CAST(n AS BIGINT) AS n_i FROM bi"

USER_EFFECT = SPLITS + "SELECT user_id, round(b_u, 6) AS b_u, CAST(n AS BIGINT) AS n_u FROM bu"

WEEK_EFFECT = SPLITS + "SELECT week, round(b_t, 6) AS b_t, CAST(n AS BIGINT) AS n_t FROM bt"

GENRE_EFFECT = SPLITS + "SELECT genres, round(b_g, 6) AS b_g, CAST(n AS BIGINT) AS n_g FROM bg"

ITEM_EFFECT_REGULARIZED = (
    SPLITS
    + """SELECT item_id, 2.5 AS lam, round(b_i25, 6) AS b_i, CAST(n AS BIGINT) AS n_i FROM bi
UNION ALL SELECT item_id, 5.0, round(b_i5, 6), CAST(n AS BIGINT) FROM bi"""
)

USER_EFFECT_REGULARIZED = SPLITS + "SELECT user_id, round(b_u5, 6) AS b_u, CAST(n AS BIGINT) AS n_u FROM bu"

MODEL_LEADERBOARD = (
    SPLITS
    + """, scored AS (
  SELECT t.rating, mu, b.b_i, b.b_i5, b.b_i25, u.b_u, u.b_u5, w.b_t, g.b_g
  FROM test t, mu
  LEFT JOIN bi b ON t.item_id = b.item_id
  LEFT JOIN bu u ON t.user_id = u.user_id
  LEFT JOIN bt w ON t.week = w.week
  LEFT JOIN bg g ON t.genres IS NOT DISTINCT FROM g.genres),
preds AS (
  SELECT 1 AS position, 'mean' AS method, rating, mu AS p FROM scored
  UNION ALL SELECT 2, 'item', rating, mu + b_i FROM scored
  UNION ALL SELECT 3, 'item_user', rating, mu + b_i + b_u FROM scored
  UNION ALL SELECT 4, 'item_user_week', rating, mu + b_i + b_u + b_t FROM scored
  UNION ALL SELECT 5, 'item_user_week_genre', rating, mu + b_i + b_u + b_t + b_g FROM scored
  UNION ALL SELECT 6, 'item_reg5', rating, mu + b_i5 FROM scored
  UNION ALL SELECT 7, 'item_reg2.5', rating, mu + b_i25 FROM scored
  UNION ALL SELECT 8, 'item_reg2.5_user_reg5', rating, mu + b_i25 + b_u5 FROM scored
  UNION ALL SELECT 9, 'item_reg2.5_user_reg5_week', rating, mu + b_i25 + b_u5 + b_t FROM scored
  UNION ALL SELECT 10, 'item_reg2.5_user_reg5_week_genre', rating, mu + b_i25 + b_u5 + b_t + b_g FROM scored),
board AS (
  SELECT CAST(position AS INT) AS position, method,
    CASE WHEN count(*) FILTER (WHERE p IS NULL) = 0 THEN sqrt(avg((rating - p) ^ 2)) END AS rmse
  FROM preds GROUP BY position, method)
SELECT position, method, round(rmse, 6) AS rmse,
  row_number() OVER (ORDER BY round(rmse, 6) ASC NULLS LAST, position) = 1 AS is_best
FROM board"""
)

SWEEP_ITEM_LAMBDA = (
    SPLITS
    + """, grid AS (SELECT CAST(i AS DOUBLE) * 0.25 AS lam FROM range(0, 41) t(i)),
curve AS (
  SELECT lam, sqrt(avg((t.rating - mu - b.s / (b.n + lam)) ^ 2)) AS rmse
  FROM test t JOIN bi b USING (item_id), mu, grid GROUP BY lam)
SELECT lam, round(rmse, 6) AS rmse, row_number() OVER (ORDER BY round(rmse, 6), lam) = 1 AS is_best FROM curve"""
)

SWEEP_JOINT_LAMBDA = (
    SPLITS
    + """, grid AS (SELECT CAST(i AS DOUBLE) AS lam FROM range(0, 11) t(i)),
gi AS (SELECT lam, item_id, s / (n + lam) AS b_i FROM bi, grid),
gu AS (SELECT lam, t.user_id, sum(t.rating - mu - gi.b_i) / (count(*) + lam) AS b_u
       FROM train t JOIN gi USING (item_id), mu GROUP BY lam, t.user_id),
curve AS (
  SELECT gi.lam, sqrt(avg((t.rating - mu - gi.b_i - gu.b_u) ^ 2)) AS rmse
  FROM test t JOIN gi ON t.item_id = gi.item_id JOIN gu ON gu.lam = gi.lam AND t.user_id = gu.user_id, mu
  GROUP BY gi.lam)
SELECT lam, round(rmse, 6) AS rmse, row_number() OVER (ORDER BY round(rmse, 6), lam) = 1 AS is_best FROM curve"""
)

FINAL_MODEL = (
    SPLITS
    + """, fi AS (SELECT item_id, sum(rating - mu) / (count(*) + 2.5) AS b_i FROM dev, mu GROUP BY item_id),
fu AS (SELECT d.user_id, sum(rating - mu - b_i) / (count(*) + 5) AS b_u FROM dev d JOIN fi USING (item_id), mu
       GROUP BY d.user_id),
fp AS (
  SELECT v.user_id, v.item_id, v.rating, v.ts, mu + fi.b_i + fu.b_u + bt.b_t + bg.b_g AS pred
  FROM validation v, mu
  LEFT JOIN fi ON v.item_id = fi.item_id
  LEFT JOIN fu ON v.user_id = fu.user_id
  LEFT JOIN bt ON to_timestamp(v.ts + 43200 - ((v.ts + 43200) % 604800 + 604800) % 604800 + 259200) = bt.week
  LEFT JOIN bg ON v.genres IS NOT DISTINCT FROM bg.genres)
"""
)

FINAL_HOLDOUT_RMSE = (
    FINAL_MODEL
    + """SELECT CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE pred IS NULL) AS BIGINT) AS n_unscored,
  CASE WHEN count(*) FILTER (WHERE pred IS NULL) = 0 THEN round(sqrt(avg((rating - pred) ^ 2)), 6) END AS rmse
FROM fp"""
)

FINAL_MODEL_PREDICTIONS = FINAL_MODEL + "SELECT user_id, item_id, rating, ts, round(pred, 6) AS pred FROM fp"

PREDICT_RATINGS = (
    SPLITS
    + """SELECT t.user_id, t.item_id, t.rating, t.ts, round(mu + b.b_i25 + u.b_u5 + w.b_t + g.b_g, 6) AS pred
FROM test t, mu
LEFT JOIN bi b ON t.item_id = b.item_id
LEFT JOIN bu u ON t.user_id = u.user_id
LEFT JOIN bt w ON t.week = w.week
LEFT JOIN bg g ON t.genres IS NOT DISTINCT FROM g.genres"""
)

UNSCORED_TEST_ROWS = (
    SPLITS
    + """, flagged AS (
  SELECT t.user_id, t.item_id, t.rating, t.ts, t.week, t.genres,
    t.week NOT IN (SELECT week FROM bt) AS no_week,
    NOT EXISTS (SELECT 1 FROM bg WHERE bg.genres IS NOT DISTINCT FROM t.genres) AS no_genre
  FROM test t)
SELECT user_id, item_id, rating, ts, week, genres,
  CASE WHEN no_week AND no_genre THEN 'both' WHEN no_week THEN 'week' ELSE 'genre' END AS missing
FROM flagged WHERE no_week OR no_genre"""
)

ACTIVE_USER_MEANS = (
    SPLITS
    + """SELECT user_id, CAST(count(*) AS BIGINT) AS n, round(avg(rating), 6) AS avg_rating
FROM train GROUP BY user_id HAVING count(*) >= 100"""
)

SHRINKAGE_COMPARISON = (
    SPLITS
    + """SELECT item_id, round(b_i, 6) AS original, round(b_i5, 6) AS regularized, CAST(n AS BIGINT) AS n,
  round(sqrt(n), 6) AS size FROM bi"""
)

LARGEST_RESIDUALS = (
    SPLITS
    + """, res AS (SELECT t.user_id, t.item_id, t.ts, t.title, t.rating, t.rating - (mu + b.b_i) AS residual
  FROM test t JOIN bi b USING (item_id), mu)
SELECT CAST(row_number() OVER (ORDER BY abs(residual) DESC, user_id, item_id, ts, rating) AS INT) AS position,
  user_id, item_id, ts, title, rating, round(residual, 6) AS residual
FROM res ORDER BY abs(residual) DESC, user_id, item_id, ts, rating LIMIT 40"""
)


def _extremes_sql(effect: str) -> str:
    return (
        SPLITS
        + f""", ranked AS (
  SELECT 'best' AS side, CAST(row_number() OVER (ORDER BY {effect} DESC, item_id) AS INT) AS position,
         item_id, {effect} AS b_i, n FROM bi
  UNION ALL
  SELECT 'worst', CAST(row_number() OVER (ORDER BY {effect} ASC, item_id) AS INT), item_id, {effect}, n FROM bi)
SELECT side, position, r.item_id, c.title, round(b_i, 6) AS b_i, CAST(n AS BIGINT) AS n
FROM ranked r LEFT JOIN catalogue c ON r.item_id = c.item_id WHERE position <= 10"""
    )


EXTREME_ITEMS_RAW = _extremes_sql("b_i")
EXTREME_ITEMS_REGULARIZED = _extremes_sql("b_i5")

FIT_EFFECT_MODEL = (
    SPLITS
    + """SELECT 'mu' AS term, CAST(NULL AS BIGINT) AS item_id, CAST(NULL AS BIGINT) AS user_id,
  CAST(NULL AS TIMESTAMPTZ) AS week, CAST(NULL AS VARCHAR) AS genres, round(mu, 6) AS effect,
  (SELECT CAST(count(*) AS BIGINT) FROM train) AS n FROM mu
UNION ALL SELECT 'item', item_id, NULL, NULL, NULL, round(b_i, 6), n FROM bi
UNION ALL SELECT 'user', NULL, user_id, NULL, NULL, round(b_u, 6), n FROM bu
UNION ALL SELECT 'week', NULL, NULL, week, NULL, round(b_t, 6), n FROM bt
UNION ALL SELECT 'genre', NULL, NULL, NULL, genres, round(b_g, 6), n FROM bg
UNION ALL SELECT 'item_reg', item_id, NULL, NULL, NULL, round(b_i25, 6), n FROM bi
UNION ALL SELECT 'user_reg', NULL, user_id, NULL, NULL, round(b_u5, 6), n FROM bu"""
)
