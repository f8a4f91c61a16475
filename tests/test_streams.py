"""Streams survive stops and restarts: rows neither lost nor doubled.  Lines are made up for the test."""

import os

import pyarrow.parquet as pq

from pyspark.sql import functions as F
from rateflow.streaming.rating_streams import (
    latest_per_key,
    running_aggregate,
    watermarked_weekly_mean,
)


def _write(spark, rows, schema, folder, name):
    """Drop one new parquet file into the watched folder, as a delivery would."""
    os.makedirs(folder, exist_ok=True)
    table = spark.createDataFrame(rows, schema).toArrow()
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def test_running_counts_with_late_rows_and_restart(spark, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "agg")
    schema = "user_id long, item_id long, rating double, ts long"
    _write(spark, [(1, 10, 4.0, 1000), (2, 10, 2.0, 2000)], schema, src, "a")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")]
    running_aggregate(spark, src, out, ["item_id"], aggs)
    # A late row (old ts) and a repeat arrive after the restart.
    _write(spark, [(3, 10, 5.0, 10), (1, 10, 4.0, 1000), (4, 11, 1.0, 5)], schema, src, "b")
    running_aggregate(spark, src, out, ["item_id"], aggs)
    running_aggregate(spark, src, out, ["item_id"], aggs)
    cur = {r.item_id: (r.n, r.s) for r in latest_per_key(spark, f"{out}/sink", ["item_id"], ["n", "s"]).collect()}
    assert cur == {10: (4, 15.0), 11: (1, 1.0)}


def test_watermark_closes_weeks_and_drops_late_rows(spark, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "wm")
    schema = "user_id long, item_id long, rating double, ts long"
    week = 604800
    _write(spark, [(1, 1, 4.0, 10 * week), (1, 1, 2.0, 10 * week + 100)], schema, src, "a")
    watermarked_weekly_mean(spark, src, out, delay="1 day")
    _write(spark, [(1, 1, 3.0, 20 * week)], schema, src, "b")
    watermarked_weekly_mean(spark, src, out, delay="1 day")
    # Far behind the watermark now: must be dropped, never counted.
    _write(spark, [(1, 1, 5.0, 10 * week + 200)], schema, src, "c")
    watermarked_weekly_mean(spark, src, out, delay="1 day")
    _write(spark, [(1, 1, 3.0, 30 * week)], schema, src, "d")
    watermarked_weekly_mean(spark, src, out, delay="1 day")
    rows = spark.read.parquet(f"{out}/sink").collect()
    closed = {r.week.timestamp() if hasattr(r.week, "timestamp") else r.week: (r.rating, r.n) for r in rows}
    assert (3.0, 2) in closed.values()
    assert all(n <= 2 for _, n in closed.values())


def test_compacted_sink_reads_the_same(spark, scratch):
    from rateflow.streaming.rating_streams import compact_sink

    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "agg")
    schema = "user_id long, item_id long, rating double, ts long"
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")]
    _write(spark, [(1, 10, 4.0, 1000), (2, 11, 2.0, 2000)], schema, src, "a")
    running_aggregate(spark, src, out, ["item_id"], aggs)
    _write(spark, [(3, 10, 5.0, 3000)], schema, src, "b")
    running_aggregate(spark, src, out, ["item_id"], aggs)
    compact_sink(spark, f"{out}/sink", ["item_id"], ["n", "s"])
    compact_sink(spark, f"{out}/sink", ["item_id"], ["n", "s"])  # nothing new: a no-op
    _write(spark, [(4, 11, 1.0, 4000), (5, 12, 3.0, 5000)], schema, src, "c")
    running_aggregate(spark, src, out, ["item_id"], aggs)
    cur = {r.item_id: (r.n, r.s) for r in latest_per_key(spark, f"{out}/sink", ["item_id"], ["n", "s"]).collect()}
    assert cur == {10: (2, 9.0), 11: (2, 3.0), 12: (1, 3.0)}
