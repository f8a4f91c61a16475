"""Reference SQL of the jobs on user behaviour."""

from __future__ import annotations

SIMILAR_ITEMS = """WITH rated AS (SELECT DISTINCT item_id, user_id FROM user_ratings),
sizes AS (SELECT item_id, count(*) AS size FROM rated GROUP BY item_id),
shared AS (
  SELECT a.item_id, b.item_id AS similar_id, count(*) AS n_shared
  FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL),
scored AS (
  SELECT s.*, n_shared / (x.size + y.size - n_shared) AS similarity
  FROM shared s JOIN sizes x ON x.item_id = s.item_id JOIN sizes y ON y.item_id = s.similar_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, similar_id) AS rank FROM scored)
SELECT r.item_id, CAST(r.rank AS INT) AS rank, r.similar_id, c.title, r.n_shared, round(r.similarity, 6) AS similarity
FROM ranked r LEFT JOIN catalogue c ON c.item_id = r.similar_id WHERE r.rank <= 10"""

RATING_TIME_FEATURES = """SELECT user_id, item_id, rating, ts,
  count(*) OVER item AS item_n, round(avg(rating) OVER item, 6) AS item_avg,
  count(*) OVER usr AS user_n, round(avg(rating) OVER usr, 6) AS user_avg
FROM user_ratings
WINDOW item AS (PARTITION BY item_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
  usr AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

RATING_SESSIONS = """WITH marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w < 86400 THEN 0 ELSE 1 END AS begins
  FROM user_ratings WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY ts) AS k FROM marked)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n, round(avg(rating), 6) AS avg_rating
FROM numbered GROUP BY user_id, k"""
