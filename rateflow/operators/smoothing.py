"""Local quadratic (LOESS-style) smoothing of a series with a tricube kernel.

For each point ``x0`` the bandwidth ``h`` is the distance to its ``q``-th
nearest point (``q = floor(span * N)``, itself included); neighbours get
weight ``(1 - (|x - x0| / h)^3)^3`` inside ``h`` and 0 outside, and the fit is
the weighted least-squares quadratic evaluated at ``x0``.  With
``u = (x - x0) / h`` the fit is the intercept of the quadratic in ``u``,
solved in closed form from nine weighted moment sums.

Neighbours are found with range joins expressed as equi-joins on buckets, so
only pairs inside a bandwidth are ever formed:

* the ``q`` nearest points of ``x0`` are a run of consecutive points in sorted
  order, so ``h`` is the smallest over the candidate runs that contain
  ``x0`` of the farther run end; runs are joined by start index;
* points within ``h`` are joined through fixed-width buckets of ``x``.

The band is ``fit +- z * sigma * ||l||``, where ``l`` are the smoother weights
at ``x0`` and ``sigma`` the residual standard deviation with the smoother's
trace as degrees of freedom.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rateflow.session import checkpoint

# Bucket count over the x range for the neighbour range join.
RANGE_BUCKETS = 64


def loess(points: DataFrame, x: str, y: str, span: float = 0.75, z: float = 1.96) -> DataFrame:
    """``x, y, fit, lo, hi`` for every point of ``points`` (distinct ``x``)."""
    pts = points.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    # Points are ordered once to index them; the series is one row per x value.
    pts = pts.withColumn("i", F.row_number().over(Window.orderBy("x")))
    pts = pts.transform(checkpoint)
    stats = pts.agg(F.count(F.lit(1)).alias("N"), F.min("x").alias("xmin"), F.max("x").alias("xmax"))
    stats = stats.withColumn("q", F.greatest(F.floor(F.lit(span) * F.col("N")), F.lit(1)).cast("int"))
    stats = F.broadcast(stats)

    # Runs of q consecutive points: start index s, x at both ends.
    ends = pts.select(F.col("i").alias("e"), F.col("x").alias("x_end"))
    runs = pts.select(F.col("i").alias("s"), F.col("x").alias("x_start")).crossJoin(stats.select("q")).withColumn(
        "e", F.col("s") + F.col("q") - 1
    ).join(ends, "e")
    cand = pts.crossJoin(stats.select("q", "N")).select(
        "i", "x",
        F.explode(F.sequence(F.greatest(F.col("i") - F.col("q") + 1, F.lit(1)),
                             F.least(F.col("i"), F.col("N") - F.col("q") + 1))).alias("s"),
    )
    bw = cand.join(runs.select("s", "x_start", "x_end"), "s").groupBy("i").agg(
        F.min(F.greatest(F.col("x") - F.col("x_start"), F.col("x_end") - F.col("x"))).alias("h")
    )
    centres = pts.join(bw, "i").crossJoin(stats.select("xmin", "xmax"))
    bucket_w = F.greatest((F.col("xmax") - F.col("xmin")) / F.lit(RANGE_BUCKETS), F.lit(1e-9))
    centres = centres.withColumn("bw", bucket_w)
    probes = centres.select(
        F.col("i").alias("i0"), F.col("x").alias("x0"), "h", "y",
        F.explode(F.sequence(
            F.floor((F.col("x") - F.col("h") - F.col("xmin")) / F.col("bw")).cast("long"),
            F.floor((F.col("x") + F.col("h") - F.col("xmin")) / F.col("bw")).cast("long"),
        )).alias("b"),
    )
    members = pts.crossJoin(stats.select("xmin", "xmax")).withColumn("bw", bucket_w).select(
        "x", F.col("y").alias("yj"), F.floor((F.col("x") - F.col("xmin")) / F.col("bw")).cast("long").alias("b")
    )
    pairs = probes.join(members, "b").where((F.abs(F.col("x") - F.col("x0")) < F.col("h")) | (F.col("x") == F.col("x0")))
    # In a series of one or two points each stands alone: h is 0 and the fit is the point itself.
    u = F.when(F.col("h") > 0, (F.col("x") - F.col("x0")) / F.col("h")).otherwise(0.0)
    w = F.pow(F.lit(1.0) - F.pow(F.abs(u), 3), 3)
    pairs = pairs.select("i0", "x0", "y", u.alias("u"), w.alias("w"), "yj")
    m = pairs.groupBy("i0", "x0", "y").agg(
        *[F.sum(F.col("w") * F.pow(F.col("u"), k)).alias(f"S{k}") for k in range(5)],
        *[F.sum(F.col("w") * F.col("yj") * F.pow(F.col("u"), k)).alias(f"T{k}") for k in range(3)],
        *[F.sum(F.col("w") * F.col("w") * F.pow(F.col("u"), k)).alias(f"W{k}") for k in range(5)],
    )
    S = [F.col(f"S{k}") for k in range(5)]
    T = [F.col(f"T{k}") for k in range(3)]
    W = [F.col(f"W{k}") for k in range(5)]
    c00 = S[2] * S[4] - S[3] * S[3]
    c01 = S[2] * S[3] - S[1] * S[4]
    c02 = S[1] * S[3] - S[2] * S[2]
    det = S[0] * c00 + S[1] * c01 + S[2] * c02
    ok = F.abs(det) > F.lit(1e-12) * F.greatest(F.abs(S[0] * c00), F.lit(1e-300))
    # First row of the inverse normal matrix; a local constant where singular.
    a0 = F.when(ok, c00 / det).otherwise(F.lit(1.0) / S[0])
    a1 = F.when(ok, c01 / det).otherwise(F.lit(0.0))
    a2 = F.when(ok, c02 / det).otherwise(F.lit(0.0))
    fitted = m.select(
        "i0", "x0", "y",
        (a0 * T[0] + a1 * T[1] + a2 * T[2]).alias("fit"),
        a0.alias("trace_i"),
        (a0 * a0 * W[0] + 2 * a0 * a1 * W[1] + (a1 * a1 + 2 * a0 * a2) * W[2] + 2 * a1 * a2 * W[3]
         + a2 * a2 * W[4]).alias("l2"),
    )
    spread = fitted.agg(
        F.sum(F.pow(F.col("y") - F.col("fit"), 2)).alias("rss"),
        F.sum("trace_i").alias("nu"), F.count(F.lit(1)).alias("N"),
    ).select(
        F.when(F.col("N") - F.col("nu") > 0, F.sqrt(F.col("rss") / (F.col("N") - F.col("nu")))).alias("sigma")
    )
    half = F.coalesce(F.lit(z) * F.col("sigma") * F.sqrt(F.greatest(F.col("l2"), F.lit(0.0))), F.lit(0.0))
    return fitted.crossJoin(F.broadcast(spread)).select(
        F.col("x0").alias("x"), "y", "fit", (F.col("fit") - half).alias("lo"), (F.col("fit") + half).alias("hi")
    )
