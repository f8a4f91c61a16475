"""Ingest and validation jobs: raw deliveries in, checked typed tables out.

A delivery is a pair of line tables (rating lines and catalogue lines).  The
ingest job parses both, quarantines every bad line with its reason, checks
the delivery catalogue, enriches the ratings, writes them as a table and
appends them to the rating history under the delivery's own partition, so a
rerun replaces that partition instead of adding to it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rateflow.operators.joins import lookup, require_unique
from rateflow.operators.parsing import Parsed, catalogue_fields, rating_fields
from rateflow.operators.parsing import parse_catalogue_lines as parse_catalogue
from rateflow.operators.parsing import parse_rating_lines as parse_ratings
from rateflow.operators.quality import catalogue_problems, rating_checks
from rateflow.session import durable_root, table_path, write_table
from rateflow.sources.tables import read_catalogue, read_lines, read_user_ratings


log = logging.getLogger(__name__)


def _quarantine(parsed: Parsed, path: str) -> None:
    """Write the invalid lines to ``path`` and log how many lines were valid and invalid, and where these are."""
    seen = Observation()
    parsed.fields.observe(
        seen, F.count_if(F.col("problem").isNull()).alias("valid"), F.count_if(F.col("problem").isNotNull()).alias("invalid")
    ).where("problem is not null").select("line_no", "line", "problem").write.parquet(path)
    log.info("%d valid lines; %d invalid ones are in %s", seen.get["valid"], seen.get["invalid"], path)


def parse_rating_lines(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """Typed ratings from the valid rating lines; invalid lines go to the quarantine table."""
    parsed = parse_ratings(read_lines(spark, base_dir, "rating_lines"))
    _quarantine(parsed, quarantine or table_path(spark, "rating_lines_quarantine"))
    return parsed.valid


def rating_line_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid and invalid rating line counts of a delivery."""
    return parse_ratings(read_lines(spark, base_dir, "rating_lines")).counts()


def parse_catalogue_lines(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """Catalogue rows cut into exactly three fields; invalid lines go to the quarantine table."""
    parsed = parse_catalogue(read_lines(spark, base_dir, "catalogue_lines"))
    _quarantine(parsed, quarantine or table_path(spark, "catalogue_lines_quarantine"))
    return parsed.valid


def _parse_once(spark: SparkSession, fields: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write parsed lines as a table with one folder for each problem; return the valid ones and a name for the lines.

    The name comes from the lines' content: the same lines have the same name
    wherever they arrive.  It and the line counts are taken while the table is written.
    """
    seen, path = Observation(), table_path(spark, name)
    digest = F.coalesce(F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)")), F.lit(0))
    watched = fields.observe(seen, F.count(F.lit(1)).alias("lines"), F.count("problem").alias("invalid"), digest.alias("digest"))
    kept = watched.withColumn("line", F.when(F.col("problem").isNotNull(), F.col("line")))
    table = write_table(kept, spark, name, path, partition_by="problem")
    n, invalid = seen.get["lines"], seen.get["invalid"]
    log.info("%d valid lines; %d invalid ones are in %s, by problem", n - invalid, invalid, path)
    return table.where(F.col("problem").isNull()), f"{n}.{seen.get['digest']}"


def ingest_raw_delivery(
    spark: SparkSession, base_dir: str, history: str | None = None, delivery: str | None = None
) -> DataFrame:
    """Enriched typed ratings of one delivery; also appended to the rating history.

    The history is partitioned by ``delivery``, by default a name made of the
    delivery's content, so a new delivery in the same folder adds to it; dynamic partition overwrite
    makes a rerun replace only that delivery's own folder (written by an
    earlier run of this job), so nothing is lost or doubled.
    """
    ratings, ratings_name = _parse_once(spark, rating_fields(read_lines(spark, base_dir, "rating_lines")), "delivery_ratings")
    items, items_name = _parse_once(spark, catalogue_fields(read_lines(spark, base_dir, "catalogue_lines")), "delivery_catalogue")

    catalogue = items.select("item_id", "title", "genres").distinct()
    require_unique(catalogue, "item_id", "delivery catalogue")
    enriched = lookup(ratings, catalogue, "item_id", "left").select(
        "line_no", "user_id", "item_id", "rating", "ts", "title", "genres"
    )
    enriched = write_table(enriched, spark, "delivery_enriched")

    target = history or f"{durable_root(spark)}/rating_history"
    tag = delivery or f"{ratings_name}-{items_name}".replace(".-", ".m")
    (
        enriched.select("user_id", "item_id", "rating", "ts", F.lit(tag).alias("delivery"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("delivery")
        .parquet(target)
    )
    return enriched


def validate_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue problems per item: duplicate_id, no_release_year, no_genres."""
    return catalogue_problems(read_catalogue(spark, base_dir))


def validate_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of repeated rows, repeated user-item pairs, unknown items and off-scale ratings."""
    checks = rating_checks(read_user_ratings(spark, base_dir), read_catalogue(spark, base_dir))
    return write_table(checks, spark, "rating_checks")
