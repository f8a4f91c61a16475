"""The rating history does not depend on how or how often deliveries come."""

from rateflow.plans.history import add_deliveries

COLUMNS = "entry_no long, delivery_no long, user_id long, item_id long, rating double, ts long"
# Made up for the test: a correction (entry 3), a late older rating (entry 5) and a repeat (entry 2).
ENTRIES = [
    (1, 1, 7, 1, 3.0, 100),
    (2, 1, 7, 1, 3.0, 100),
    (3, 2, 7, 1, 4.0, 100),
    (4, 2, 8, 1, 0.0, 50),
    (5, 3, 7, 1, 1.0, 90),
    (6, 3, 7, 2, 2.0, 10),
]
EXPECTED = [(7, 1, 4.0, 100, 3, 2, 4), (7, 2, 2.0, 10, 6, 3, 1), (8, 1, 0.0, 50, 4, 2, 1)]


def test_order_and_repeats_of_deliveries_do_not_matter(spark, scratch):
    entries = spark.createDataFrame(ENTRIES, COLUMNS)
    at_once = add_deliveries(entries, f"{scratch}/at_once")
    assert sorted(map(tuple, at_once.collect())) == EXPECTED
    for number in (3, 1, 1, 2, 3):
        step = add_deliveries(entries.where(f"delivery_no = {number}"), f"{scratch}/stepwise")
    assert sorted(map(tuple, step.collect())) == EXPECTED
