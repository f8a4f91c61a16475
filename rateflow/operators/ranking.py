"""Ordering operators that stay distributed.

A window with an ORDER BY and no PARTITION BY sorts the whole input in one
task.  These helpers avoid that for inputs that grow with the data:

* :func:`global_position` numbers rows 1..N in a total order with a
  range-partitioned sort plus per-partition offsets (the DataFrame form of
  ``zipWithIndex``);
* :func:`top_n_with_ties` finds the n-th best score with a partial top-n
  (``TakeOrderedAndProject``) and then keeps every row at least that good, so
  only the survivors are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateflow.session import checkpoint


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position", kind: str = "int") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (a total order).

    ``kind`` is the position's type; more than two billion rows need "long".
    """
    ordered = df.orderBy(*order)
    marked = ordered.withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
    # Fix the partitioning and ids before counting, so both passes agree.
    marked = marked.transform(checkpoint)
    counts = marked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_start", F.coalesce(F.sum("_c").over(w), F.lit(0))).drop("_c")
    # One row per partition: always small enough to broadcast.
    out = marked.join(F.broadcast(offsets), "_pid").withColumn(
        name,
        (F.col("_start") + F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33) + F.lit(1)).cast(kind),
    )
    return out.drop("_pid", "_mid", "_start")


def top_n_with_ties(
    df: DataFrame, score: str, n: int, descending: bool = True, rank_name: str = "rank"
) -> DataFrame:
    """Rows whose rank by ``score`` is at most ``n``; ties at the cut are kept.

    ``rank`` is one plus the number of rows with a strictly better score.
    Rows with a null score are never ranked.
    """
    scored = df.where(F.col(score).isNotNull())
    order = F.col(score).desc() if descending else F.col(score).asc()
    cut = scored.orderBy(order).limit(n).agg(
        (F.min(score) if descending else F.max(score)).alias("_cut")
    )
    keep = F.col(score) >= F.col("_cut") if descending else F.col(score) <= F.col("_cut")
    survivors = scored.crossJoin(F.broadcast(cut)).where(keep).drop("_cut")
    return survivors.withColumn(rank_name, F.rank().over(Window.orderBy(order)).cast("int"))


def arg_min(df: DataFrame, label: str, score: str, position: str) -> DataFrame:
    """One row: the ``label`` of the smallest non-null ``score``, first ``position`` on ties."""
    return df.where(F.col(score).isNotNull()).agg(
        F.min_by(F.col(label), F.struct(F.col(score), F.col(position))).alias(label)
    )


def running_total(df: DataFrame, order: str, value: str, name: str = "cum") -> DataFrame:
    """Add ``name`` = sum of ``value`` over all rows up to this one in ``order`` (ascending, unique).

    A range-partitioned sort, a running sum within each partition and the
    totals of earlier partitions as offsets: no task sees more than its own
    range of the input.
    """
    ordered = df.repartitionByRange(order).sortWithinPartitions(order)
    marked = ordered.withColumn("_pid", F.spark_partition_id()).transform(checkpoint)
    totals = marked.groupBy("_pid").agg(F.sum(value).alias("_t"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_start", F.coalesce(F.sum("_t").over(before), F.lit(0))).drop("_t")
    within = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per partition: always small enough to broadcast.
    return (
        marked.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_start") + F.sum(value).over(within))
        .drop("_pid", "_start")
    )
