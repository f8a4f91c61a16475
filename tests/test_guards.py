"""Jobs refuse a catalogue with a repeated id.  The tables here are made up for the test."""

import os

import pytest

from rateflow.plans import exploration, modelling


def test_repeated_catalogue_id_stops_jobs(spark, scratch):
    base = os.path.join(scratch, "data")
    spark.createDataFrame(
        [(1, 10, 4.0, 1000), (2, 10, 3.0, 2000), (2, 11, 5.0, 3000)],
        "user_id long, item_id long, rating double, ts long",
    ).write.parquet(os.path.join(base, "user_ratings.parquet"))
    spark.createDataFrame(
        [(10, "A (1995)", "Drama"), (10, "B (1996)", "Comedy"), (11, "C (1997)", None)],
        "item_id long, title string, genres string",
    ).write.parquet(os.path.join(base, "catalogue.parquet"))
    with pytest.raises(ValueError, match="catalogue"):
        exploration.enriched_ratings(spark, base)
    with pytest.raises(ValueError, match="catalogue"):
        modelling.item_user_test_rmse(spark, base).collect()
