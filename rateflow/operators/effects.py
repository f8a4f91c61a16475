"""Additive rating model: ``rating ~ mu + b_item + b_user + b_week + b_genre``.

Every term is a grouped mean of the residual left by the terms before it,
optionally shrunk toward zero: ``effect = sum(residual) / (n + lam)``.  A
term is fitted with one partial aggregation on its key, so a hot item or user
never gathers in one task.  Scoring attaches each term by a key lookup.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateflow.operators.joins import lookup


def global_mean(df: DataFrame, column: str = "rating") -> float:
    """Mean of a column over all rows (a scalar, brought to the driver)."""
    return df.agg(F.avg(column)).first()[0]


def effect_sums(df: DataFrame, key: str | Sequence[str], residual: Column, prefix: str = "") -> DataFrame:
    """Per key: ``s`` the residual sum and ``n`` the rows behind it."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(
        F.sum(residual).alias(f"{prefix}s"), F.count(F.lit(1)).alias(f"{prefix}n")
    )


def shrink(s: str | Column, n: str | Column, lam: float | Column) -> Column:
    """``s / (n + lam)``: the plain mean at ``lam = 0``, shrunk toward 0 above it."""
    s = F.col(s) if isinstance(s, str) else s
    n = F.col(n) if isinstance(n, str) else n
    lam = F.lit(lam) if not isinstance(lam, Column) else lam
    return s / (n.cast("double") + lam)


def fit_effect(df: DataFrame, key: str, residual: Column, lam: float = 0.0, name: str = "effect") -> DataFrame:
    """One term: ``key, name, n`` with ``name = sum(residual) / (n + lam)``."""
    sums = effect_sums(df, key, residual)
    return sums.select(key, shrink("s", "n", lam).alias(name), "n")


@dataclass(frozen=True)
class Term:
    """A fitted term: a lookup table of ``key -> column`` values."""

    key: str
    column: str
    table: DataFrame
    null_safe: bool = False


def attach_terms(df: DataFrame, terms: Sequence[Term]) -> DataFrame:
    """Left-join each term's effect column onto ``df`` by its key."""
    out = df
    for t in terms:
        out = lookup(out, t.table.select(t.key, t.column), t.key, "left", null_safe=[t.key] if t.null_safe else ())
    return out


def prediction(mu: float, columns: Sequence[str]) -> Column:
    """``mu`` plus the named effect columns; null when any is missing; never clipped."""
    total = F.lit(mu)
    for c in columns:
        total = total + F.col(c)
    return total


def rmse_summary(df: DataFrame, actual: str, predicted: Column) -> DataFrame:
    """One row: ``n`` rows, ``n_unscored`` rows without a prediction, ``rmse``.

    ``rmse`` is null when any row is unscored, so a missing effect is never
    silently left out of the error.
    """
    err = F.col(actual) - predicted
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(predicted.isNull()).alias("n_unscored"),
        F.sqrt(F.avg(err * err)).alias("_rmse"),
    ).select(
        "n",
        "n_unscored",
        F.when(F.col("n_unscored") == 0, F.col("_rmse")).cast("double").alias("rmse"),
    )
