"""Corrections are reported once, whatever the batches, stops and restarts."""

import pyarrow.parquet as pq
import pytest

from oracle import compare, duck
from rateflow.plans import history_sql
from rateflow.streaming.corrections import rating_corrections, stream_rating_corrections

COLUMNS = "entry_no long, delivery_no long, user_id long, item_id long, rating double, ts long"
# Made up for the test: one rating given as 3, corrected to 4, sent again, corrected to 5, and set back to 3.
ENTRIES = [
    (1, 1, 7, 1, 3.0, 100), (2, 1, 7, 1, 3.0, 100), (3, 1, 7, 1, 4.0, 100), (4, 1, 8, 1, 2.0, 100),
    (5, 2, 7, 1, 3.0, 100), (6, 2, 7, 1, 5.0, 100), (7, 2, 7, 1, 1.0, 200),
    (8, 3, 7, 1, 3.0, 100), (9, 3, 8, 1, 2.5, 100), (10, 3, 7, 1, 5.0, 100),
]
EXPECTED = [(3, 1, 7, 1, 100, 3.0, 4.0), (6, 2, 7, 1, 100, 4.0, 5.0), (9, 3, 8, 1, 100, 2.0, 2.5)]


@pytest.mark.parametrize("cuts", [(10,), (3, 7, 10), (1, 2, 5, 6, 10)])
def test_batches_do_not_matter(spark, tmp_path, cuts):
    source = tmp_path / "deliveries"
    source.mkdir()
    start, seen = 0, []
    for k, end in enumerate(cuts):
        pq.write_table(spark.createDataFrame(ENTRIES[start:end], COLUMNS).toArrow(), source / f"{k}.parquet")
        start = end
        found = sorted(map(tuple, rating_corrections(spark, str(source), str(tmp_path / "state")).collect()))
        assert found[: len(seen)] == seen  # nothing is withdrawn
        seen = found
    assert seen == EXPECTED
    again = rating_corrections(spark, str(source), str(tmp_path / "state"))
    assert sorted(map(tuple, again.collect())) == EXPECTED


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name):
    base = f"{data_root}/{name}"
    assert compare(stream_rating_corrections(spark, base), duck(base), history_sql.RATING_CORRECTIONS) is None
