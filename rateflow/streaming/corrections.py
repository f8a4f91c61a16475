"""Corrections of ratings, reported once each while deliveries arrive.

Entries with the same user, item and time speak of one rating.  The stream
keeps every distinct value of a rating with the value it replaced, one folder
for each micro-batch.  A batch is reduced to its distinct values before it meets
those of earlier batches, so repeated deliveries and often repeated entries cost
little, and a batch that is replayed writes its own folder again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rateflow import schemas
from rateflow.sources.tables import table_location
from rateflow.streaming.rating_streams import folder_exists, read_stream, run_to_end, stream_folder

RATING = ["user_id", "item_id", "ts"]
VALUES = "user_id bigint, item_id bigint, ts bigint, rating double, entry_no bigint, delivery_no bigint, old_rating double, batch bigint"


def _held(spark: SparkSession, folder: str) -> DataFrame:
    """All distinct values so far, each with the value before it (null for a rating's first)."""
    path = f"{folder}/values"
    return spark.read.schema(VALUES).parquet(path) if folder_exists(spark, path) else spark.createDataFrame([], VALUES)


def rating_corrections(spark: SparkSession, source: str, folder: str, max_files: int | None = None) -> DataFrame:
    """Take in the entries that have arrived and return all corrections so far.

    Entries arrive in the order of entry_no.  Columns entry_no, delivery_no,
    user_id, item_id, ts, old_rating and new_rating.
    """
    entries = read_stream(spark, source, schemas.RATING_DELIVERIES, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = F.min(F.struct("entry_no", "delivery_no")).alias("_e")
        arrived = batch.groupBy(*RATING, "rating").agg(first).select(*RATING, "rating", "_e.*", F.lit(False).alias("held"))
        held = _held(batch.sparkSession, folder).where(F.col("batch") < batch_id)
        concerned = held.join(arrived.select(*RATING), RATING, "left_semi").select(*RATING, "rating", "entry_no", "delivery_no", F.lit(True).alias("held"))
        values = arrived.unionByName(concerned).groupBy(*RATING, "rating").agg(first, F.max("held").alias("held"))
        before = F.lag("rating").over(Window.partitionBy(*RATING).orderBy("_e.entry_no"))
        new = values.withColumn("old_rating", before).where(~F.col("held"))
        new.select(*RATING, "rating", "_e.*", "old_rating").write.mode("overwrite").parquet(f"{folder}/values/batch={batch_id}")

    run_to_end(entries, folder, handle)
    changed = _held(spark, folder).where(F.col("old_rating").isNotNull())
    return changed.select("entry_no", "delivery_no", *RATING, "old_rating", F.col("rating").alias("new_rating"))


def stream_rating_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every corrected rating once, with its old and new value, from a restartable stream of deliveries."""
    source = table_location(base_dir, "rating_deliveries")
    return rating_corrections(spark, source, stream_folder(spark, "corrections", source))
