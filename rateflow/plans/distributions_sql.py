"""Reference SQL of the distribution jobs, over ``user_ratings`` and ``catalogue`` views."""

from __future__ import annotations

from rateflow.plans.modelling_sql import SPLITS


def _histogram(values: str, series: str | None, group: str | None, width_sql: str) -> str:
    """CTEs and final SELECT binning ``x`` of the relation ``values``.

    ``values`` yields x and, as used, s (series), g (group) and wt (weight).
    ``width_sql`` is the bin width per series, over the series' x values.
    """
    s_sel = "s" if series else "'all' AS s"
    g_sel = "g" if group else "'all' AS g"
    out_cols = (["s AS " + series] if series else []) + (["g AS " + group] if group else [])
    out_prefix = ", ".join(out_cols) + (", " if out_cols else "")
    centre = "CASE WHEN w > 0 THEN k * w ELSE mn END"
    return f"""v AS (SELECT {s_sel}, {g_sel}, CAST(x AS DOUBLE) AS x, CAST(wt AS BIGINT) AS wt
       FROM ({values}) WHERE x IS NOT NULL),
rng AS (SELECT s, min(x) AS mn, {width_sql} AS w FROM v GROUP BY s),
par AS (SELECT s, mn, w, CASE WHEN w > 0 THEN floor(mn / w + 0.5) ELSE 0 END AS kmin FROM rng),
kk AS (SELECT v.s, v.g, v.wt,
         CASE WHEN w > 0 THEN greatest(ceil(x / w - 0.5 - 1e-8), kmin) ELSE kmin END AS k FROM v JOIN par USING (s)),
cnt AS (SELECT s, g, k, sum(wt) AS n FROM kk GROUP BY s, g, k),
top AS (SELECT s, max(k) AS kmax FROM kk GROUP BY s),
grid AS (SELECT par.s, gs.g, par.w, par.mn, k.k
         FROM par JOIN top USING (s) JOIN (SELECT DISTINCT s, g FROM v) gs ON gs.s = par.s,
              generate_series(CAST(par.kmin AS BIGINT), CAST(top.kmax AS BIGINT)) AS k(k))
SELECT {out_prefix}round({centre}, 6) AS centre, round({centre} - w / 2, 6) AS lo,
  round({centre} + w / 2, 6) AS hi, CAST(coalesce(cnt.n, 0) AS BIGINT) AS n
FROM grid LEFT JOIN cnt USING (s, g, k)"""


_RELEASE = """CASE WHEN length(c.title) >= 5 AND regexp_full_match(substr(c.title, length(c.title) - 4, 4), '[0-9]{4}')
  THEN CAST(substr(c.title, length(c.title) - 4, 4) AS INT) END"""

HISTOGRAM_BY_WIDTH = "WITH " + _histogram(
    "SELECT rating AS x, 1 AS wt, CASE WHEN rating IN (1, 2, 3, 4, 5) THEN 'whole_rating' ELSE 'half_rating' END AS g "
    "FROM user_ratings", None, "rating_type", "0.2"
)

HISTOGRAM_BY_BINS = "WITH " + _histogram(
    f"SELECT {_RELEASE} AS x, 1 AS wt FROM user_ratings r LEFT JOIN catalogue c ON r.item_id = c.item_id "
    f"WHERE {_RELEASE} > 1970", None, None, "(max(x) - min(x)) / 29"
)

HISTOGRAM_LOG_ACTIVITY = "WITH " + _histogram(
    "SELECT 'item' AS s, log10(count(*)) AS x, 1 AS wt FROM user_ratings GROUP BY item_id "
    "UNION ALL SELECT 'user', log10(count(*)), 1 FROM user_ratings GROUP BY user_id",
    "entity", None, "(max(x) - min(x)) / 9",
)

EFFECT_HISTOGRAMS = (
    SPLITS
    + ", "
    + _histogram(
        "SELECT 'b_i' AS s, b_i AS x, 1 AS wt FROM bi UNION ALL "
        "SELECT 'active_user_mean', avg(rating), 1 FROM train GROUP BY user_id HAVING count(*) >= 100",
        "measure", None, "(max(x) - min(x)) / CASE WHEN s = 'b_i' THEN 9 ELSE 29 END",
    )
)

BOXPLOT_STATS = f"""WITH c AS (
  SELECT r.item_id, any_value({_RELEASE}) AS year_release, count(*) AS c
  FROM user_ratings r LEFT JOIN catalogue c ON r.item_id = c.item_id GROUP BY r.item_id),
q AS (SELECT year_release, count(*) AS n_items, quantile_cont(c, 0.25) AS q1, quantile_cont(c, 0.5) AS median,
        quantile_cont(c, 0.75) AS q3 FROM c GROUP BY year_release)
SELECT q.year_release, CAST(n_items AS BIGINT) AS n_items, round(q1, 6) AS q1, round(median, 6) AS median,
  round(q3, 6) AS q3,
  CAST(min(c) FILTER (WHERE c >= q1 - 1.5 * (q3 - q1) AND c <= q3 + 1.5 * (q3 - q1)) AS BIGINT) AS whisker_lo,
  CAST(max(c) FILTER (WHERE c >= q1 - 1.5 * (q3 - q1) AND c <= q3 + 1.5 * (q3 - q1)) AS BIGINT) AS whisker_hi,
  CAST(count(*) FILTER (WHERE c < q1 - 1.5 * (q3 - q1) OR c > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS n_outliers
FROM q JOIN c ON q.year_release IS NOT DISTINCT FROM c.year_release
GROUP BY q.year_release, n_items, q1, median, q3"""
