"""Readers for headerless ``::``-delimited text files.

Both kinds are read as lines.  Rating lines (``user::item::rating::ts``) follow
the same rules as raw deliveries, and those that break one are set aside.
Catalogue lines (``item::title::genres``) are cut into exactly three fields, as a
title may itself contain ``::``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.functions.columns import digits_to_long, split_fixed, trim_blanks
from rateflow.operators.parsing import parse_rating_lines
from rateflow.session import table_path


def read_ratings_file(spark: SparkSession, path: str, quarantine: str | None = None) -> DataFrame:
    """Typed ratings from ``user::item::rating::ts`` lines.

    Lines that don't parse are written to ``quarantine``, by default a new table
    in the shared folder, with the first rule they break: line, problem.
    """
    lines = spark.read.text(path).select(F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line"))
    parsed = parse_rating_lines(lines)
    parsed.invalid.drop("line_no").write.parquet(quarantine or table_path(spark, "ratings_file_quarantine"))
    return parsed.valid.drop("line_no")


def read_items_file(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue rows from ``item::title::genres`` lines, cut at the first two separators."""
    lines = spark.read.text(path)
    return lines.select(
        digits_to_long(trim_blanks(split_fixed("value", "::", 3, 0))).alias("item_id"),
        split_fixed("value", "::", 3, 1).alias("title"),
        split_fixed("value", "::", 3, 2).alias("genres"),
    ).where(F.col("item_id").isNotNull())


def write_delimited(df: DataFrame, path: str, columns: list[str]) -> None:
    """Write rows as ``::``-delimited text lines (the delivery format)."""
    df.select(F.concat_ws("::", *[F.col(c).cast("string") for c in columns]).alias("value")).write.text(path)
