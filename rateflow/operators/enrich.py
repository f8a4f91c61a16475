"""Attach catalogue attributes and derived features to ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.functions.columns import nearest_sunday, rating_type, release_year, utc_year
from rateflow.operators.joins import lookup, require_unique


def attach_catalogue(ratings: DataFrame, catalogue: DataFrame, check: bool = True) -> DataFrame:
    """Left-join title and genres onto every rating; unmatched ratings keep nulls.

    A repeated catalogue id would multiply ratings, so it is rejected first.
    """
    items = catalogue.select("item_id", "title", "genres")
    if check:
        require_unique(items, "item_id", "catalogue")
    return lookup(ratings, items, "item_id", "left")


def add_features(df: DataFrame) -> DataFrame:
    """Add date_rating, year_rating, year_release, rating_type and week."""
    return df.withColumns(
        {
            "date_rating": F.timestamp_seconds("ts"),
            "year_rating": utc_year("ts"),
            "year_release": release_year("title"),
            "rating_type": rating_type("rating"),
            "week": nearest_sunday("ts"),
        }
    )


def enrich_ratings(ratings: DataFrame, catalogue: DataFrame, check: bool = True) -> DataFrame:
    """Ratings with title, genres and all derived features."""
    return add_features(attach_catalogue(ratings, catalogue, check))
