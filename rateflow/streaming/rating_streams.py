"""Structured Streaming jobs over the rating log and raw rating lines.

Sources are parquet folders (or files) read as file streams with a declared
schema, so new files are picked up incrementally and every file is read
exactly once per checkpoint.

Sinks are written by ``foreachBatch`` into folders keyed by the micro-batch
id with overwrite, so replaying a batch after a failure rewrites the same
folder instead of appending twice: together with the checkpointed source
offsets this gives exactly-once output.

Running aggregates keep their per-key state in Spark's state store (no
watermark: late rows always count).  Each batch emits only the keys it
changed (update mode); the current result is, per key, the row of the latest
batch, a distributed ``max_by`` over the sink.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow import schemas
from rateflow.functions.columns import nearest_sunday
from rateflow.operators.parsing import parse_rating_lines
from rateflow.operators.timelines import join_sessions, session_pieces
from rateflow.session import durable_root, write_table
from rateflow.sources.tables import table_location

# Half a week, the offset from a rounded week's start to its Sunday.
HALF_WEEK = "3 days 12 hours"
# Weeks start on Wednesday 12:00 UTC (epoch 0 is a Thursday): 6.5 days after epoch, modulo a week.
WEEK_START_OFFSET = "6 days 12 hours"


# Layout version of the stream state and sinks.  A restart must find state
# written by the same query shape; bump this when a stream's aggregation or
# sink columns change, so the changed query starts from a fresh checkpoint.
STATE_VERSION = 1


def stream_folder(spark: SparkSession, name: str, source: str) -> str:
    """A stable folder for one stream job over one source: its checkpoint and sink live here."""
    key = hashlib.md5(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{durable_root(spark)}/streams/v{STATE_VERSION}/{name}-{key}"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def read_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A parquet file stream over a folder, or over a single parquet file.

    A file source watches folders; a single file is watched as its folder
    filtered to that file name.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _batch_writer(target: str) -> Callable[[DataFrame, int], None]:
    """Write a micro-batch to its own folder; a replay of the batch rewrites only that folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    return write


def run_to_end(stream: DataFrame, folder: str, handler, output_mode: str = "append") -> None:
    """Process everything available now, then stop; resumes from the checkpoint."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def folder_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def latest_per_key(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """Per key, the value columns from the highest batch that emitted it.

    When the sink has been compacted (see :func:`compact_sink`), reading starts
    from the newest snapshot and only the batches after it.
    """
    rows = spark.read.parquet(path).select(*keys, *values, "batch")
    snapshots = f"{path}_snapshots"
    if folder_exists(spark, snapshots):
        snap = spark.read.parquet(snapshots)
        upto = snap.agg(F.max("upto")).first()[0]
        newest = snap.where(F.col("upto") == upto).select(*keys, *values, F.col("upto").alias("batch"))
        rows = rows.where(F.col("batch") > upto).unionByName(newest)
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def compact_sink(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> None:
    """Fold the committed batches of a running aggregate into one snapshot.

    Writes the current row per key to ``<path>_snapshots/upto=<last batch>``;
    later reads start there, so their cost no longer grows with the number of
    batches.  Batch folders are left in place: removing them is a retention
    decision for whoever runs the stream.
    """
    upto = spark.read.parquet(path).agg(F.max("batch")).first()[0]
    if upto is None:
        return
    target = f"{path}_snapshots/upto={upto}"
    if folder_exists(spark, target):
        return
    latest_per_key(spark, path, keys, values).write.parquet(target)


# ---- typed ingest ------------------------------------------------------------
def ingest_rating_line_stream(spark: SparkSession, source: str, folder: str, max_files: int | None = None) -> None:
    """Parse rating lines as they arrive; valid rows and quarantined lines, each exactly once."""
    lines = read_stream(spark, source, schemas.RAW_LINES, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_rating_lines(batch)
        parsed.valid.write.mode("overwrite").parquet(f"{folder}/valid/batch={batch_id}")
        parsed.invalid.write.mode("overwrite").parquet(f"{folder}/quarantine/batch={batch_id}")

    run_to_end(lines, folder, handle)


def stream_ingest_rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed ratings of every valid rating line, kept current by a restartable stream."""
    source = table_location(base_dir, "rating_lines")
    folder = stream_folder(spark, "rating_lines", source)
    ingest_rating_line_stream(spark, source, folder)
    return spark.read.parquet(f"{folder}/valid").select("line_no", "user_id", "item_id", "rating", "ts")


# ---- running aggregates --------------------------------------------------------
def running_aggregate(
    spark: SparkSession, source: str, folder: str, keys: list, aggs: list, max_files: int | None = None
) -> None:
    """Keep ``aggs`` per key current over a rating stream (update mode, state store)."""
    ratings = read_stream(spark, source, schemas.USER_RATINGS, max_files)
    agg = ratings.groupBy(*keys).agg(*aggs)
    run_to_end(agg, folder, _batch_writer(f"{folder}/sink"), output_mode="update")


def stream_weekly_mean_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly mean rating and count, late rows included, from a restartable stream."""
    source = table_location(base_dir, "user_ratings")
    folder = stream_folder(spark, "weekly_mean", source)
    running_aggregate(
        spark, source, folder, [nearest_sunday("ts").alias("week")],
        [F.sum("rating").alias("s"), F.count(F.lit(1)).alias("n")],
    )
    cur = latest_per_key(spark, f"{folder}/sink", ["week"], ["s", "n"])
    return cur.select("week", F.round(F.col("s") / F.col("n"), 6).alias("rating"), "n")


def stream_item_rating_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running rows and mean rating per item from a restartable stream."""
    source = table_location(base_dir, "user_ratings")
    folder = stream_folder(spark, "item_counts", source)
    running_aggregate(
        spark, source, folder, ["item_id"], [F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")]
    )
    cur = latest_per_key(spark, f"{folder}/sink", ["item_id"], ["n", "s"])
    return cur.select("item_id", "n", F.round(F.col("s") / F.col("n"), 6).alias("avg_rating"))


def stream_user_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running rows, mean rating and first and last rating time per user from a restartable stream."""
    source = table_location(base_dir, "user_ratings")
    folder = stream_folder(spark, "user_activity", source)
    running_aggregate(
        spark, source, folder, ["user_id"],
        [F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"), F.min("ts").alias("first_ts"),
         F.max("ts").alias("last_ts")],
    )
    cur = latest_per_key(spark, f"{folder}/sink", ["user_id"], ["n", "s", "first_ts", "last_ts"])
    return cur.select("user_id", "n", F.round(F.col("s") / F.col("n"), 6).alias("avg_rating"), "first_ts", "last_ts")


def rating_sessions(spark: SparkSession, source: str, folder: str, gap: int, max_files: int | None = None) -> DataFrame:
    """Take in the ratings that have arrived and return all current sessions: user_id, first_ts, last_ts, n, s.

    Each batch writes its own sessions once.  A late rating may lengthen a
    session or join two, so sessions of different batches that lie less than
    ``gap`` seconds apart are joined when read.
    """
    ratings = read_stream(spark, source, schemas.USER_RATINGS, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _batch_writer(f"{folder}/sink")(join_sessions(session_pieces(batch, gap), gap), batch_id)

    run_to_end(ratings, folder, handle)
    return join_sessions(spark.read.parquet(f"{folder}/sink").drop("batch"), gap)


def stream_rating_sessions(spark: SparkSession, base_dir: str, gap: int = 86_400) -> DataFrame:
    """Each user's rating sessions, cut where ``gap`` seconds pass without a rating, from a restartable stream.

    Columns user_id, first_ts, last_ts, n and avg_rating; written as a table.
    """
    source = table_location(base_dir, "user_ratings")
    sessions = rating_sessions(spark, source, stream_folder(spark, f"sessions_{gap}", source), gap)
    current = sessions.select("user_id", "first_ts", "last_ts", "n", F.round(F.col("s") / F.col("n"), 6).alias("avg_rating"))
    return write_table(current, spark, "sessions")


# ---- bounded state ---------------------------------------------------------------
def watermarked_weekly_mean(
    spark: SparkSession, source: str, folder: str, delay: str = "28 days", max_files: int | None = None
) -> None:
    """Weekly means with bounded state: a week is emitted and dropped from state once the
    watermark (latest event time minus ``delay``) passes its end; rows for closed weeks are dropped."""
    ratings = read_stream(spark, source, schemas.USER_RATINGS, max_files).withColumn(
        "event_time", F.timestamp_seconds("ts")
    )
    weekly = (
        ratings.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "7 days", "7 days", WEEK_START_OFFSET).alias("w"))
        .agg(F.sum("rating").alias("s"), F.count(F.lit(1)).alias("n"))
        .select(
            (F.col("w.start") + F.expr(f"INTERVAL {HALF_WEEK}")).alias("week"),
            (F.col("s") / F.col("n")).alias("rating"),
            "n",
        )
    )
    run_to_end(weekly, folder, _batch_writer(f"{folder}/sink"), output_mode="append")


def stream_weekly_mean_watermarked(spark: SparkSession, base_dir: str, delay: str = "28 days") -> DataFrame:
    """Closed weeks of the watermarked weekly mean; rows later than the watermark are not counted."""
    source = table_location(base_dir, "user_ratings")
    folder = stream_folder(spark, f"weekly_watermarked_{delay.replace(' ', '')}", source)
    watermarked_weekly_mean(spark, source, folder, delay)
    try:
        out = spark.read.parquet(f"{folder}/sink")
    except AnalysisException:
        # No week has closed yet: an empty result with the declared columns.
        return spark.createDataFrame([], "week timestamp, rating double, n bigint")
    return out.select("week", F.round("rating", 6).alias("rating"), "n")
