"""Stratified splits: exact sizes, content-only labels, repair laws, brute-force agreement."""

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from rateflow.operators import splits
from rateflow.operators.splits import exact_quantiles, holdout_with_repair, stratified_split, tuning_split


def _rows(n=3000, seed=7):
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(n):
        rows.append((int(rng.integers(1, 60)), int(rng.integers(1, 80)), float(rng.integers(1, 11)) / 2,
                     int(rng.integers(8e8, 1.2e9))))
    rows += rows[:40]  # exact repeats
    rows.append((999, 999, 0.0, 1_000_000_000))  # off-scale rating, unseen user and item
    return rows


SCHEMA = "user_id long, item_id long, rating double, ts long"


def _brute(rows, salt, d):
    vals = sorted(r[2] for r in rows)

    def q(p):
        h = (len(vals) - 1) * p
        lo = int(math.floor(h))
        hi = min(lo + 1, len(vals) - 1)
        return vals[lo] + (h - lo) * (vals[hi] - vals[lo])

    qs = [q(p) for p in (0, 0.25, 0.5, 0.75)]
    strata = {}
    for r in rows:
        s = sum(1 for x in qs[1:] if r[2] > x and x > qs[0])
        key = hashlib.md5(f"{salt}|{r[0]}|{r[1]}|{r[3]}|{int(r[2] * 2)}".encode()).hexdigest()
        strata.setdefault(s, []).append((key, r))
    sampled = []
    for s, items in strata.items():
        items.sort(key=lambda x: x[0])
        k = (len(items) + d - 1) // d
        sampled += [(r, s) for _, r in items[:k]]
    return sorted(sampled)


def test_split_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = stratified_split(df, "1:holdout", 10).where("sampled").collect()
    got = sorted(((r.user_id, r.item_id, r.rating, r.ts), r.stratum) for r in got)
    assert got == _brute(rows, "1:holdout", 10)


def test_split_ignores_partitioning(spark):
    rows = _rows()
    a = stratified_split(spark.createDataFrame(rows, SCHEMA).repartition(1), "s", 7)
    b = stratified_split(spark.createDataFrame(rows[::-1], SCHEMA).repartition(13), "s", 7)
    key = ["user_id", "item_id", "rating", "ts", "stratum", "sampled"]
    assert sorted(a.select(key).collect()) == sorted(b.select(key).collect())


def test_identical_rows_at_the_cut(spark):
    # One row repeated many times dominates its stratum, so the cut falls
    # inside a group of equal hashes.
    rows = [(1, 1, 4.0, 100)] * 500 + [(u, 2, 1.0, u) for u in range(300)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    out = stratified_split(df, "x", 3)
    per = {(r.stratum, r.sampled): r["count"] for r in out.groupBy("stratum", "sampled").count().collect()}
    totals = {}
    for (s, _), c in per.items():
        totals[s] = totals.get(s, 0) + c
    for s, n in totals.items():
        assert per.get((s, True), 0) == (n + 2) // 3


def test_identical_rows_in_several_strata(spark):
    rows = [(s, s, float(s), 7) for s in (1, 2, 3, 4) for _ in range(400)]
    out = stratified_split(spark.createDataFrame(rows, SCHEMA).repartition(6), "x", 3)
    sampled = out.where("sampled").groupBy("rating").count().collect()
    strata = {r.rating: r.stratum for r in out.select("rating", "stratum").distinct().collect()}
    assert sum(r["count"] for r in sampled) == sum(-(-400 * list(strata.values()).count(s) // 3) for s in set(strata.values()))
    mixed = rows + [(u, 9, float(u % 4 + 1), u) for u in range(900)]
    got = stratified_split(spark.createDataFrame(mixed, SCHEMA).repartition(6), "x", 3).where("sampled").collect()
    assert sorted(((r.user_id, r.item_id, r.rating, r.ts), r.stratum) for r in got) == _brute(mixed, "x", 3)


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 4, 10)], "rating double")
    assert exact_quantiles(df, "rating", [0.25, 0.5, 0.75]) == [1.75, 3.0, 5.5]
    many = df.sparkSession.range(0, 2001).selectExpr("cast(id as double) as rating").repartition(6)
    assert exact_quantiles(many, "rating", [0.0, 0.3, 1.0]) == [0.0, 600.0, 2000.0]


def test_holdout_and_tuning_laws(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    hold = holdout_with_repair(df).cache()
    assert hold.count() == len(rows)
    dev = hold.where("split = 'dev'")
    val = hold.where("split = 'validation'")
    assert val.join(dev, "user_id", "left_anti").count() == 0
    assert val.join(dev, "item_id", "left_anti").count() == 0
    # The unseen row is sampled or not, but never validation.
    assert val.where("user_id = 999").count() == 0
    tune = tuning_split(dev.drop("split", "reason")).cache()
    assert tune.count() == dev.count()
    train = tune.where("split = 'train'")
    test = tune.where("split = 'test'")
    assert test.join(train, "user_id", "left_anti").count() == 0
    assert test.join(train, "item_id", "left_anti").count() == 0
    again = holdout_with_repair(spark.createDataFrame(rows[::-1], SCHEMA).repartition(3))
    cols = ["user_id", "item_id", "rating", "ts", "split"]
    assert sorted(hold.select(cols).collect()) == sorted(again.select(cols).collect())


def test_only_rating_sampled_returns_to_dev(spark):
    rows = [(1, 1, 4.0, 10), (1, 2, 4.0, 11), (2, 1, 4.0, 12), (2, 2, 3.0, 13), (3, 3, 5.0, 14)]
    df = spark.createDataFrame(rows, SCHEMA)
    hold = holdout_with_repair(df, "t", 1)
    # With d = 1 every row is sampled, so none has a seen user or item.
    assert hold.where(F.col("split") == "validation").count() == 0
    assert hold.where(F.col("reason") == "both").count() == len(rows)


def test_low_hashes_hold_the_cuts_of_large_strata(spark, monkeypatch):
    rows = _rows(20_000)
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    written = []
    keep = splits.write_table
    monkeypatch.setattr(splits, "write_table", lambda part, session, name: written.append((name, keep(part, session, name))) or written[-1][1])
    got = stratified_split(df, "1:holdout", 10).where("sampled").collect()
    assert sorted(((r.user_id, r.item_id, r.rating, r.ts), r.stratum) for r in got) == _brute(rows, "1:holdout", 10)
    assert dict(written)["split_near"].count() < len(rows) / 8


def test_parts_of_a_split_are_read_without_hashing_again(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    for part in (stratified_split(df), holdout_with_repair(df), tuning_split(df)):
        assert "md5" not in part._jdf.queryExecution().optimizedPlan().toString()
        assert part.count() == len(_rows())


def test_null_and_unseen_keys_are_told(spark):
    rows = [(1, 1), (1, 1), (2, 1), (None, 1), (1, None), (None, None)]
    every = spark.createDataFrame(rows, "user_id long, item_id long")
    found = splits.membership_flags(spark.createDataFrame(rows[1:], every.schema), every).collect()
    assert sorted((r.user_id or 0, r.item_id or 0, r.user_seen, r.item_seen) for r in found) == [
        (0, 0, False, False), (0, 1, False, True), (1, 0, True, False), (1, 1, True, True), (2, 1, False, True),
    ]
