"""Reference SQL of the recommendations: every user against every item."""

from rateflow.plans.modelling_sql import FINAL_MODEL

RECOMMEND_UNSEEN_ITEMS = (
    FINAL_MODEL
    + """, items AS (
  SELECT c.item_id, c.title, fi.b_i + bg.b_g AS worth
  FROM catalogue c JOIN fi ON c.item_id = fi.item_id JOIN bg ON c.genres IS NOT DISTINCT FROM bg.genres),
open AS (
  SELECT fu.user_id, i.item_id, i.title, mu + worth + fu.b_u AS pred,
    row_number() OVER (PARTITION BY fu.user_id ORDER BY round(worth, 6) DESC, i.item_id) AS rank
  FROM fu CROSS JOIN items i CROSS JOIN mu
  WHERE fu.user_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM user_ratings r WHERE r.user_id = fu.user_id AND r.item_id = i.item_id))
SELECT user_id, CAST(rank AS INT) AS rank, item_id, title, round(pred, 6) AS pred FROM open WHERE rank <= 10"""
)
