"""Fixed-width histograms, bins centred on multiples of the width.

Bin ``k`` covers ``(k*w - w/2, k*w + w/2]``: closed on the right, centred at
``k*w``.  A value falls in ``k = ceil(x/w - 0.5 - 1e-8)``, raised to at least
``floor(min/w + 0.5)`` so the smallest value lands in the first bin.  With a
target bin count, ``w = (max - min) / (bins - 1)``.  Bins run from the first
to the last occupied one and empty bins are emitted with ``n = 0``.

Values are counted per bin with one partial aggregation; only the per-series
range (one row per series) and the bin grid (bounded by the bin count) are
broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDGE_EPS = 1e-8


def bin_index(x: Column, w: Column, kmin: Column) -> Column:
    """Bin of ``x`` for width ``w``; every value of a zero-width series shares bin ``kmin``."""
    k = F.ceil(x / w - F.lit(0.5) - F.lit(EDGE_EPS))
    return F.when(w > 0, F.greatest(k, kmin)).otherwise(kmin)


def histogram(
    df: DataFrame,
    value: str,
    series: Sequence[str] = (),
    groups: Sequence[str] = (),
    width: float | None = None,
    bins: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Counts per bin: ``*series, *groups, centre, lo, hi, n``.

    Each ``series`` value is an independent histogram with its own range and
    width; the ``groups`` within a series share its bins, and every group gets
    every bin.  Give either a fixed ``width`` or a target number of ``bins``.
    Null values are not counted.  With ``weight``, each row counts that many
    times (for input already aggregated per value).
    """
    if (width is None) == (bins is None):
        raise ValueError("give exactly one of width or bins")
    series, groups = list(series), list(groups)
    wcol = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    vals = df.where(F.col(value).isNotNull()).select(
        *series, *groups, F.col(value).cast("double").alias("_x"), wcol.alias("_wt")
    )
    rng = vals.groupBy(*series).agg(F.min("_x").alias("_min"), F.max("_x").alias("_max"))
    w = F.lit(float(width)) if width is not None else (F.col("_max") - F.col("_min")) / F.lit(float(bins - 1))
    rng = rng.withColumn("_w", w).withColumn(
        "_kmin", F.when(F.col("_w") > 0, F.floor(F.col("_min") / F.col("_w") + F.lit(0.5))).otherwise(F.lit(0))
    )
    # One row per series: a proven small broadcast.
    keyed = (vals.crossJoin(F.broadcast(rng)) if not series else vals.join(F.broadcast(rng), series)).withColumn(
        "_k", bin_index(F.col("_x"), F.col("_w"), F.col("_kmin"))
    )
    counts = keyed.groupBy(*series, *groups, "_k").agg(F.sum("_wt").alias("n"))
    top = counts.groupBy(*series).agg(F.max("_k").alias("_kmax"))
    grid = (rng.crossJoin(top) if not series else rng.join(top, series)).select(
        *series, "_w", "_min", F.explode(F.sequence(F.col("_kmin"), F.col("_kmax"))).alias("_k")
    )
    if groups:
        present = vals.select(*series, *groups).distinct()
        grid = grid.join(present, series) if series else grid.crossJoin(present)
    out = grid.join(counts, [*series, *groups, "_k"], "left")
    centre = F.when(F.col("_w") > 0, F.col("_k") * F.col("_w")).otherwise(F.col("_min"))
    half = F.col("_w") / F.lit(2.0)
    return out.select(
        *series, *groups,
        centre.alias("centre"), (centre - half).alias("lo"), (centre + half).alias("hi"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )
