"""Checks of the input tables before modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.functions.columns import on_scale, release_year
from rateflow.operators.joins import lookup


def catalogue_problems(catalogue: DataFrame) -> DataFrame:
    """``item_id, problem, title`` for each catalogue item and problem found.

    Problems: 'duplicate_id' (the id is on more than one row), 'no_release_year'
    (no four ASCII digits at the fifth- to second-last title characters) and
    'no_genres' (null or empty genres; '(no genres listed)' is fine).  The
    title shown is the smallest among the rows concerned.
    """
    per_row = catalogue.select(
        "item_id", "title",
        F.filter(
            F.array(
                F.when(release_year("title").isNull(), F.lit("no_release_year")),
                F.when(F.col("genres").isNull() | (F.col("genres") == ""), F.lit("no_genres")),
            ),
            lambda p: p.isNotNull(),
        ).alias("problems"),
    ).select("item_id", "title", F.explode("problems").alias("problem"))
    dup = catalogue.groupBy("item_id").agg(F.count(F.lit(1)).alias("c"), F.min("title").alias("title")).where(
        F.col("c") > 1
    ).select("item_id", F.lit("duplicate_id").alias("problem"), "title")
    return per_row.unionByName(dup).groupBy("item_id", "problem").agg(F.min("title").alias("title"))


def rating_checks(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``check, n``: rows, repeated_rows, repeated_user_item, unknown_item, off_scale."""
    totals = ratings.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~on_scale("rating")).alias("off_scale"),
    )
    # Distinct rows first (map-side combining collapses repeated copies, however
    # many), then pairs from those distinct rows; one chain yields both counts.
    rows_per_pair = (
        ratings.groupBy("user_id", "item_id", "rating", "ts").agg(F.count(F.lit(1)).alias("c"))
        .groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("k"))
    )
    distinct = rows_per_pair.agg(
        F.sum("k").alias("distinct_rows"), F.count(F.lit(1)).alias("distinct_pairs")
    )
    # Counted per item first, so the catalogue meets an item-sized table.
    per_item = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("c"))
    unknown = lookup(per_item, catalogue.select("item_id").distinct(), "item_id", "left_anti").agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("unknown_item")
    )
    row = totals.crossJoin(distinct).crossJoin(unknown)
    return row.selectExpr(
        "stack(5, 'rows', rows, 'repeated_rows', rows - distinct_rows, "
        "'repeated_user_item', rows - distinct_pairs, 'unknown_item', unknown_item, 'off_scale', off_scale) "
        "as (check, n)"
    )
