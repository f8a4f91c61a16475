"""Histogram edges, box-plot statistics and the local quadratic trend."""

import numpy as np
import pytest

from rateflow.operators.boxplot import boxplot_stats
from rateflow.operators.histograms import histogram
from rateflow.operators.smoothing import loess


def test_width_bins_are_right_closed_and_include_the_minimum(spark):
    df = spark.createDataFrame([(0.5,), (1.0,), (1.5,)], "x double")
    rows = histogram(df, "x", width=0.2).orderBy("centre").collect()
    occupied = [round(r.centre, 6) for r in rows if r.n]
    assert occupied == [0.6, 1.0, 1.4]
    assert sum(r.n for r in rows) == 3
    assert len(rows) == 5  # empty bins between them are kept


def test_groups_share_bins_and_get_empty_ones(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "g string, x double")
    rows = histogram(df, "x", groups=["g"], width=0.5).collect()
    per = {}
    for r in rows:
        per.setdefault(r.g, []).append(r.centre)
    assert sorted(per["a"]) == sorted(per["b"])
    assert sum(r.n for r in rows) == 2


def test_bins_from_count_and_constant_input(spark):
    df = spark.createDataFrame([(float(x),) for x in range(1, 11)], "x double")
    rows = histogram(df, "x", bins=4).collect()
    assert sum(r.n for r in rows) == 10
    const = spark.createDataFrame([(2.5,)] * 4, "x double")
    rows = histogram(const, "x", bins=30).collect()
    assert [(r.centre, r.n) for r in rows] == [(2.5, 4)]


def test_weighted_counts(spark):
    df = spark.createDataFrame([(1.0, 3), (2.0, 5)], "x double, w long")
    assert sum(r.n for r in histogram(df, "x", width=1.0, weight="w").collect()) == 8


def test_boxplot_example(spark):
    df = spark.createDataFrame([("g", float(c)) for c in (1, 2, 4, 10)] + [(None, 7.0)], "k string, c double")
    rows = {r.k: r for r in boxplot_stats(df, "c", ["k"]).collect()}
    g = rows["g"]
    assert (g.q1, g.median, g.q3) == (1.75, 3.0, 5.5)
    assert (g.whisker_lo, g.whisker_hi, g.n_outliers, g.n_items) == (1, 10, 0, 4)
    assert rows[None].n_items == 1


def test_loess_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = np.sort(rng.choice(np.arange(0, 400), 60, replace=False)).astype(float) * 604800
    y = 3.5 + 0.3 * np.sin(x / x.max() * 6) + rng.normal(0, 0.05, len(x))
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    got = {r.x: r for r in loess(df, "x", "y").collect()}
    n, q = len(x), int(np.floor(0.75 * len(x)))
    for x0 in x:
        d = np.abs(x - x0)
        h = np.sort(d)[q - 1]
        w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0.0)
        u = (x - x0) / h
        a = np.vstack([np.ones(n), u, u * u]).T
        beta = np.linalg.solve(a.T @ (w[:, None] * a), a.T @ (w * y))
        r = got[x0]
        assert r.fit == pytest.approx(beta[0], abs=1e-9)
        assert r.lo <= r.fit <= r.hi


def test_trend_of_one_or_two_points_is_the_points(spark):
    for points in ([(1.0, 3.0)], [(1.0, 3.0), (2.0, 4.0)]):
        rows = loess(spark.createDataFrame(points, "x double, y double"), "x", "y").collect()
        assert sorted((r.x, r.fit, r.lo, r.hi) for r in rows) == [(x, y, y, y) for x, y in points]
