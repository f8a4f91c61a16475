"""Shaping of published job results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Published doubles carry six decimals: enough for ratings, effects and
# errors, and stable against the summation order of a distributed sum.
DECIMALS = 6


def publish(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Project ``columns`` (default all) and round double columns to six decimals."""
    cols = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        *[
            F.round(F.col(c), DECIMALS).alias(c) if isinstance(types[c], T.DoubleType) else F.col(c)
            for c in cols
        ]
    )
