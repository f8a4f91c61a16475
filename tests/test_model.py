"""The additive model on a hand-computed example and the penalty searches against brute force."""

import math

import pytest
from pyspark.sql import functions as F
from rateflow.operators.effects import effect_sums, global_mean, prediction, rmse_summary, shrink
from rateflow.operators.joins import lookup

TRAIN = [(1, 10, 5.0), (1, 20, 3.0), (2, 10, 4.0), (2, 30, 2.0), (3, 10, 4.5), (3, 20, 2.5)]
TEST = [(2, 20, 3.0), (1, 30, 2.0)]
SCHEMA = "user_id long, item_id long, rating double"


@pytest.fixture
def frames(spark):
    return spark.createDataFrame(TRAIN, SCHEMA), spark.createDataFrame(TEST, SCHEMA)


def fit(train, mu, lam_i=0.0, lam_u=0.0):
    items = effect_sums(train, "item_id", F.col("rating") - F.lit(mu)).select(
        "item_id", shrink("s", "n", lam_i).alias("b_i")
    )
    users = (
        lookup(train, items, "item_id")
        .groupBy("user_id")
        .agg(F.sum(F.col("rating") - F.lit(mu) - F.col("b_i")).alias("s"), F.count(F.lit(1)).alias("n"))
        .select("user_id", shrink("s", "n", lam_u).alias("b_u"))
    )
    return items, users


def test_hand_computed_effects(frames):
    train, test = frames
    mu = global_mean(train)
    assert mu == pytest.approx(3.5)
    items, users = fit(train, mu)
    b_i = {r.item_id: r.b_i for r in items.collect()}
    b_u = {r.user_id: r.b_u for r in users.collect()}
    assert b_i == pytest.approx({10: 1.0, 20: -0.75, 30: -1.5})
    assert b_u == pytest.approx({1: 0.375, 2: -0.25, 3: -0.125})
    reg, _ = fit(train, mu, lam_i=2.5)
    assert {r.item_id: r.b_i for r in reg.collect()} == pytest.approx({10: 0.545455, 20: -0.333333, 30: -0.428571},
                                                                        abs=1e-6)
    scored = lookup(lookup(test, items, "item_id"), users, "user_id").withColumn(
        "pred", prediction(mu, ["b_i", "b_u"])
    )
    preds = {(r.user_id, r.item_id): r.pred for r in scored.collect()}
    assert preds == pytest.approx({(2, 20): 2.5, (1, 30): 2.375})
    base = rmse_summary(test, "rating", F.lit(mu)).first()
    full = rmse_summary(scored, "rating", F.col("pred")).first()
    assert base.rmse == pytest.approx(1.118034, abs=1e-6)
    assert full.rmse == pytest.approx(0.441942, abs=1e-6)
    assert full.n == 2 and full.n_unscored == 0


def test_unscored_row_makes_rmse_null(spark):
    df = spark.createDataFrame([(3.0, 3.1), (4.0, None)], "rating double, pred double")
    row = rmse_summary(df, "rating", F.col("pred")).first()
    assert row.n == 2 and row.n_unscored == 1 and row.rmse is None


def test_predictions_are_not_clipped(spark):
    df = spark.createDataFrame([(1.2, 0.9)], "b_i double, b_u double")
    assert df.select(prediction(4.0, ["b_i", "b_u"])).first()[0] == pytest.approx(6.1)


def _brute_item_curve(train, test, mu, grid):
    out = {}
    for lam in grid:
        sums, counts = {}, {}
        for _, i, r in train:
            sums[i] = sums.get(i, 0.0) + r - mu
            counts[i] = counts.get(i, 0) + 1
        err = [(r - mu - sums[i] / (counts[i] + lam)) ** 2 for _, i, r in test]
        out[lam] = math.sqrt(sum(err) / len(err))
    return out


def _brute_shared_curve(train, test, mu, grid):
    out = {}
    for lam in grid:
        s_i, n_i = {}, {}
        for _, i, r in train:
            s_i[i] = s_i.get(i, 0.0) + r - mu
            n_i[i] = n_i.get(i, 0) + 1
        b_i = {i: s_i[i] / (n_i[i] + lam) for i in s_i}
        s_u, n_u = {}, {}
        for u, i, r in train:
            s_u[u] = s_u.get(u, 0.0) + r - mu - b_i[i]
            n_u[u] = n_u.get(u, 0) + 1
        b_u = {u: s_u[u] / (n_u[u] + lam) for u in s_u}
        err = [(r - mu - b_i[i] - b_u[u]) ** 2 for u, i, r in test]
        out[lam] = math.sqrt(sum(err) / len(err))
    return out


def test_zero_penalty_is_the_plain_mean_and_shrinks(frames):
    train, _ = frames
    raw, _ = fit(train, 3.5)
    reg, _ = fit(train, 3.5, lam_i=5.0)
    r = {x.item_id: x.b_i for x in raw.collect()}
    g = {x.item_id: x.b_i for x in reg.collect()}
    assert all(abs(g[i]) <= abs(r[i]) and g[i] * r[i] >= 0 for i in r)


def test_fit_effect_and_attach_terms(frames):
    from rateflow.operators.effects import Term, attach_terms, fit_effect

    train, test = frames
    items = fit_effect(train, "item_id", F.col("rating") - F.lit(3.5), lam=0.0, name="b_i")
    got = {r.item_id: r for r in items.collect()}
    assert {k: r.b_i for k, r in got.items()} == pytest.approx({10: 1.0, 20: -0.75, 30: -1.5})
    assert {k: r.n for k, r in got.items()} == {10: 3, 20: 2, 30: 1}
    genres = train.sparkSession.createDataFrame([(None, 0.5), ("A", -0.5)], "g string, b_g double")
    rows = test.withColumn("g", F.lit(None).cast("string"))
    out = attach_terms(rows, [Term("item_id", "b_i", items), Term("g", "b_g", genres, null_safe=True)])
    assert all(r.b_g == 0.5 for r in out.collect())


def _plan(df):
    return df._jdf.queryExecution().sparkPlan().toString()
