"""Approximate jobs stay within their stated error of the exact answers."""

import bisect

import numpy as np
import pytest
from pyspark.sql import functions as F

from rateflow.plans import approximate, distributions, exploration
from rateflow.sources.tables import read_user_ratings


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_keys_within_two_percent(spark, base):
    est = approximate.approx_distinct_keys(spark, base).first()
    exact = exploration.count_distinct_keys(spark, base).first()
    assert abs(est.n_users - exact.n_users) <= 0.02 * exact.n_users
    assert abs(est.n_items - exact.n_items) <= 0.02 * exact.n_items


def _rank_ok(sorted_vals, q, p):
    n = len(sorted_vals)
    lo = bisect.bisect_left(sorted_vals, q) + 1
    hi = bisect.bisect_right(sorted_vals, q)
    target = p * n
    # Some 1-based position r holding q must satisfy |r - p*N| <= 0.01*N + 1.
    return hi >= lo and not (hi < target - 0.01 * n - 1 or lo > target + 0.01 * n + 1)


def test_rating_quantiles_rank_error(spark, base):
    vals = sorted(r.rating for r in read_user_ratings(spark, base).select("rating").collect())
    rows = {r.p: r.q for r in approximate.approx_rating_quantiles(spark, base).collect()}
    assert rows[0.0] == vals[0] and rows[1.0] == vals[-1]
    for p in (0.25, 0.5, 0.75):
        assert _rank_ok(vals, rows[p], p)


def test_boxplot_quartiles_rank_error(spark, base):
    per_item = distributions.per_item_release_years(spark, base).collect()
    groups = {}
    for r in per_item:
        groups.setdefault(r.year_release, []).append(r.c)
    for r in approximate.approx_boxplot_stats(spark, base).collect():
        counts = sorted(groups[r.year_release])
        assert r.n_items == len(counts)
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert _rank_ok(counts, q, p)
        iqr = r.q3 - r.q1
        inside = [c for c in counts if r.q1 - 1.5 * iqr <= c <= r.q3 + 1.5 * iqr]
        assert (r.whisker_lo, r.whisker_hi, r.n_outliers) == (min(inside), max(inside), len(counts) - len(inside))


def test_most_rated_items_bounds(spark, base):
    ratings = read_user_ratings(spark, base)
    n_total = ratings.count()
    exact = {r.item_id: r["count"] for r in ratings.groupBy("item_id").count().collect()}
    est = {r.item_id: r.n_est for r in approximate.approx_most_rated_items(spark, base).collect()}
    assert len(est) <= 100
    for item, n in est.items():
        assert abs(n - exact[item]) <= 0.001 * n_total
    kth = sorted(exact.values(), reverse=True)[min(99, len(exact) - 1)]
    assert all(i in est for i, n in exact.items() if n > kth + 0.002 * n_total)


def test_weekly_trend_job_matches_numpy(spark, base):
    rows = distributions.weekly_trend_smooth(spark, base).select(
        F.unix_seconds("week").alias("x"), "rating", "fit", "lo", "hi").orderBy("x").collect()
    x = np.array([r.x for r in rows], float)
    y = np.array([r.rating for r in rows])
    n, q = len(x), int(np.floor(0.75 * len(x)))
    for i in range(0, n, max(1, n // 25)):
        d = np.abs(x - x[i])
        h = np.sort(d)[q - 1]
        w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0.0)
        u = (x - x[i]) / h
        a = np.vstack([np.ones(n), u, u * u]).T
        beta = np.linalg.solve(a.T @ (w[:, None] * a), a.T @ (w * y))
        assert rows[i].fit == pytest.approx(beta[0], abs=2e-6)
        assert rows[i].lo <= rows[i].fit <= rows[i].hi
