"""Declared schemas of the input tables and the typed rating rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

USER_RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]
)

CATALOGUE = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

RAW_LINES = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

RATING_DELIVERIES = T.StructType(
    [
        T.StructField("entry_no", T.LongType()),
        T.StructField("delivery_no", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]
)

# Stored deliveries: one row per user and item, delivery_no being the partition.
DELIVERY_STORE = T.StructType([*RATING_DELIVERIES, T.StructField("n_entries", T.LongType())])

RATING_COLUMNS = ["user_id", "item_id", "rating", "ts"]


class SchemaMismatch(ValueError):
    """An input table does not carry the declared columns and types."""


def check_schema(df: DataFrame, expected: T.StructType, name: str) -> DataFrame:
    """Fail fast when ``df`` lacks a declared column or has another type.

    Returns ``df`` projected onto the declared columns, in declared order.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in expected.fields])
