"""Reference SQL of the rating history."""

RATING_HISTORY_COMPACTION = """SELECT user_id, item_id, rating, ts, entry_no, delivery_no, n_entries FROM (
  SELECT *, count(*) OVER (PARTITION BY user_id, item_id) AS n_entries,
    row_number() OVER (PARTITION BY user_id, item_id
      ORDER BY ts DESC NULLS LAST, entry_no DESC NULLS LAST, delivery_no DESC NULLS LAST, rating DESC NULLS LAST) AS k
  FROM rating_deliveries) WHERE k = 1"""

RATING_CORRECTIONS = """SELECT entry_no, delivery_no, user_id, item_id, ts, old_rating, new_rating FROM (
  SELECT entry_no, delivery_no, user_id, item_id, ts, rating AS new_rating,
    lag(rating) OVER (PARTITION BY user_id, item_id, ts ORDER BY entry_no) AS old_rating
  FROM (SELECT user_id, item_id, ts, rating, min(entry_no) AS entry_no, arg_min(delivery_no, entry_no) AS delivery_no
    FROM rating_deliveries GROUP BY ALL)) WHERE old_rating IS NOT NULL"""
