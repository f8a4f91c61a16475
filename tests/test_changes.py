"""Jobs follow tables that change during a session.  The tables here are made up for the test."""

import pytest

from rateflow.plans import exploration, modelling
from rateflow.plans.ingest import ingest_raw_delivery

RATINGS, ITEMS = "user_id long, item_id long, rating double, ts long", "item_id long, title string, genres string"


def _ratings(spark, first, n):
    return spark.createDataFrame([(k % 9, k % 7, float(k % 5 + 1), k) for k in range(first, first + n)], RATINGS)


def test_later_rows_count_and_later_faults_stop_jobs(spark, scratch):
    items = spark.createDataFrame([(k, f"T{k} (1999)", "Drama") for k in range(7)], ITEMS)
    _ratings(spark, 0, 300).write.parquet(f"{scratch}/user_ratings.parquet")
    items.write.parquet(f"{scratch}/catalogue.parquet")
    total = lambda: max(r.n for r in modelling.split_audit(spark, scratch).collect())
    assert total() == 300
    _ratings(spark, 300, 200).write.mode("append").parquet(f"{scratch}/user_ratings.parquet")
    assert total() == 500
    exploration.most_rated_items(spark, scratch)
    items.limit(1).write.mode("append").parquet(f"{scratch}/catalogue.parquet")
    with pytest.raises(ValueError, match="catalogue"):
        exploration.most_rated_items(spark, scratch)


def test_profile_lists_every_stored_column(spark, scratch):
    _ratings(spark, 0, 3).selectExpr("*", "'x' as note").write.parquet(f"{scratch}/user_ratings.parquet")
    spark.createDataFrame([], ITEMS).write.parquet(f"{scratch}/catalogue.parquet")
    rows = exploration.table_profile(spark, scratch).where("table = 'user_ratings'").collect()
    assert [r["column"] for r in sorted(rows, key=lambda r: r.position)] == ["user_id", "item_id", "rating", "ts", "note"]
    assert {r.n_columns for r in rows} == {5}


def test_two_deliveries_in_one_folder_both_stay(spark, scratch):
    history = f"{scratch}/history"
    spark.createDataFrame([(1, "7::A (1999)::Drama")], "line_no long, line string").write.parquet(f"{scratch}/catalogue_lines.parquet")
    for lines in (["1::7::4::100"], ["2::7::3::200", "3::7::3::300"], ["2::7::3::200", "3::7::3::300"]):
        delivery = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
        delivery.write.mode("overwrite").parquet(f"{scratch}/rating_lines.parquet")
        ingest_raw_delivery(spark, scratch, history=history)
    assert sorted(r.user_id for r in spark.read.parquet(history).collect()) == [1, 2, 3]
