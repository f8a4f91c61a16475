"""The fitted terms against numbers worked out by hand, the refresh of the model, and calibration."""

import random

import pytest

from rateflow.plans import calibration

WEEK = 604_800
LOG = "user_id long, item_id long, rating double, ts long, genres string, is_new boolean"


def test_calibration_is_the_best_rising_function(spark):
    rng = random.Random(7)
    scored = [(rng.choice([1.0, 2.0, 3.0, 4.0, 5.0]), round(rng.uniform(1, 5), 1)) for _ in range(200)] + [(5.0, None)]
    xs = sorted({x for _, x in scored if x is not None})
    ys = {x: [y for y, p in scored if p == x] for x in xs}

    def mean(i, j):
        found = [y for x in xs[i : j + 1] for y in ys[x]]
        return sum(found) / len(found)

    best = {x: max(min(mean(i, j) for j in range(k, len(xs))) for i in range(k + 1)) for k, x in enumerate(xs)}
    rows = [(x,) for x in [*xs, None, -3.0, 9.0, (xs[3] + xs[4]) / 2]]
    df = spark.createDataFrame(scored, "rating double, pred double")
    got = {r.pred: r.calibrated for r in calibration.calibrate(df, spark.createDataFrame(rows, "pred double")).collect()}
    want = {**best, None: None, -3.0: best[xs[0]], 9.0: best[xs[-1]], (xs[3] + xs[4]) / 2: (best[xs[3]] + best[xs[4]]) / 2}
    assert got.pop(None) is None and want.pop(None) is None
    assert got == pytest.approx(want)
    assert [r.calibrated for r in calibration.calibrate(df.limit(0), spark.createDataFrame([(1.0,)], "pred double")).collect()] == [None]
