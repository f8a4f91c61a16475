"""One history of ratings out of deliveries that repeat, correct and belatedly add entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow import schemas
from rateflow.session import table_path, write_table
from rateflow.sources.tables import table_location

KEY = ["user_id", "item_id"]


def latest_ratings(entries: DataFrame) -> DataFrame:
    """Each user's latest rating of each item, and ``n_entries``, how many entries it stands for.

    The greatest ts wins, then the greatest entry_no.  ``entries`` may be rows
    of deliveries or earlier results of this function over other deliveries.
    """
    count = F.sum("n_entries") if "n_entries" in entries.columns else F.count(F.lit(1))
    latest = entries.groupBy(*KEY).agg(F.max(F.struct("ts", "entry_no", "delivery_no", "rating")).alias("_e"), count.alias("n_entries"))
    return latest.select(*KEY, "_e.rating", "_e.ts", "_e.entry_no", "_e.delivery_no", "n_entries")


def add_deliveries(deliveries: DataFrame, store: str) -> DataFrame:
    """Put deliveries into the store at ``store`` and return the latest ratings of all it holds.

    The store has one partition per delivery_no, reduced to one row per user
    and item.  A delivery that comes again replaces its own partition, so
    neither a rerun nor the order of deliveries changes the result.
    """
    reduced = deliveries.groupBy("delivery_no", *KEY).agg(
        F.max(F.struct("ts", "entry_no", "rating")).alias("_e"), F.count(F.lit(1)).alias("n_entries")
    )
    (
        reduced.select(*KEY, "_e.rating", "_e.ts", "_e.entry_no", "n_entries", "delivery_no")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("delivery_no")
        .parquet(store)
    )
    held = deliveries.sparkSession.read.schema(schemas.DELIVERY_STORE).parquet(store)
    return latest_ratings(held)


def rating_history_compaction(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Every user's latest rating of every item over all deliveries, written as a table.

    Name the ``store`` of an earlier run to add the deliveries below
    ``base_dir`` to it; by default a new one is begun.
    """
    found = spark.read.parquet(table_location(base_dir, "rating_deliveries"))
    deliveries = schemas.check_schema(found, schemas.RATING_DELIVERIES, "rating_deliveries")
    return write_table(add_deliveries(deliveries, store or table_path(spark, "deliveries")), spark, "rating_history")
