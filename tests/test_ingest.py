"""Delivery ingest: rerunning a delivery neither loses nor doubles history rows."""

import os

from rateflow.plans.ingest import ingest_raw_delivery, rating_line_counts


def test_rerun_replaces_the_delivery(spark, sf0001, scratch):
    history = os.path.join(scratch, "history")
    first = ingest_raw_delivery(spark, sf0001, history=history, delivery="d1").count()
    ingest_raw_delivery(spark, sf0001, history=history, delivery="d1")
    ingest_raw_delivery(spark, sf0001, history=history, delivery="d2")
    rows = spark.read.parquet(history)
    per = {r.delivery: r["count"] for r in rows.groupBy("delivery").count().collect()}
    assert per == {"d1": first, "d2": first}
    counts = rating_line_counts(spark, sf0001).first()
    assert counts.valid == first


def test_conflicting_catalogue_lines_stop_the_delivery(spark, scratch):
    import pytest

    # Made-up delivery: item 7 appears twice word for word (fine) and item 8 with two titles (an error).
    base = os.path.join(scratch, "delivery")
    spark.createDataFrame([(1, "1::7::4::100"), (2, "2::8::3::200")], "line_no long, line string") \
        .write.parquet(os.path.join(base, "rating_lines.parquet"))
    good = [(1, "7::A (1999)::Drama"), (2, "7::A (1999)::Drama")]
    spark.createDataFrame(good, "line_no long, line string").write.parquet(os.path.join(base, "catalogue_lines.parquet"))
    rows = ingest_raw_delivery(spark, base, history=os.path.join(scratch, "h1"), delivery="x").collect()
    assert sorted((r.item_id, r.title) for r in rows) == [(7, "A (1999)"), (8, None)]

    bad_base = os.path.join(scratch, "delivery_bad")
    spark.createDataFrame([(1, "1::8::4::100")], "line_no long, line string") \
        .write.parquet(os.path.join(bad_base, "rating_lines.parquet"))
    bad = [(1, "8::B (2001)::Drama"), (2, "8::B2 (2001)::Drama")]
    spark.createDataFrame(bad, "line_no long, line string").write.parquet(os.path.join(bad_base, "catalogue_lines.parquet"))
    with pytest.raises(ValueError, match="delivery catalogue"):
        ingest_raw_delivery(spark, bad_base, history=os.path.join(scratch, "h2"), delivery="y")
