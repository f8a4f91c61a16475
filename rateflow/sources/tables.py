"""Readers for the rating service's stored tables.

Each reader checks the declared schema on entry and projects the declared
columns, so later column pruning and filter pushdown reach the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow import schemas


def table_location(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_user_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed rating log: user_id, item_id, rating, ts."""
    df = spark.read.parquet(table_location(base_dir, "user_ratings"))
    return schemas.check_schema(df, schemas.USER_RATINGS, "user_ratings")


def read_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The item catalogue: item_id, title, genres."""
    df = spark.read.parquet(table_location(base_dir, "catalogue"))
    return schemas.check_schema(df, schemas.CATALOGUE, "catalogue")


def read_lines(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A raw text delivery stored as (line_no, line) rows."""
    df = spark.read.parquet(table_location(base_dir, name))
    return schemas.check_schema(df, schemas.RAW_LINES, name)


def table_state(spark: SparkSession, base_dir: str, *names: str) -> tuple:
    """What tells whether the tables' files have changed: their number and a digest of names, sizes and times.

    Lists the files without reading them.
    """
    state = []
    for name in names:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_location(base_dir, name))
        digest = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)"))
        state.append(tuple(files.agg(F.count("path"), digest).first()))
    return tuple(state)
