"""Exact, repeatable stratified splits.

A row's fate depends only on its content: the salted MD5 of
``salt|user_id|item_id|ts|2*rating`` orders the rows of each rating-quartile
stratum, and the first ``ceil(n/d)`` of them are sampled.  The result does not
change with partitioning, row order or a rerun.

Ranking a whole stratum in one window would put a quarter of the data in one
task.  Instead the rows are stored once, unsorted, with the first digits of their
hashes, and the last sampled row is located among those with low hashes, a
little more than the sampled share: by counting them per hash prefix (a small
aggregate with map-side combining), and then, among those that share its prefix,
by counting rows per content.  The stored digits tell on which side of that row
all others are; only rows that share its digits are compared by content.  So each
row is hashed and written once, and the parts of a split are read from there.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateflow.functions.columns import split_hash
from rateflow.operators.joins import lookup
from rateflow.operators.ranking import running_total
from rateflow.session import checkpoint, write_table

# Hash digits stored with each row and compared in the first count, and those compared in the second: 65,536 prefixes each.
FIRST_DIGITS = 4
SECOND_DIGITS = 8

# Rows whose hash is at most this many times as high as the sampled share hold the cuts, unless a stratum is small.
MARGIN = 1.1

# Rows of a stratum are taken in this order.
ORDER = ["_h", "user_id", "item_id", "ts", "rating"]


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float], weight: str | None = None) -> list[float]:
    """Exact quantiles with linear interpolation between order statistics.

    Rows are counted per distinct value and the counts accumulated in value
    order on the cluster.  With ``weight`` each row counts that many times.
    Without values every quantile is None.
    """
    rows = F.sum(weight) if weight else F.count(F.lit(1))
    cum = running_total(df.where(F.col(column).isNotNull()).groupBy(column).agg(rows.alias("c")), column, "c")
    total = cum.agg(F.max("cum")).first()[0]
    if not total:
        return [None] * len(probs)
    positions = []
    for p in probs:
        h = (total - 1) * p
        lo = int(h // 1)
        positions.append((lo, min(lo + 1, total - 1), h - lo))
    needed = sorted({i for lo, hi, _ in positions for i in (lo, hi)})
    row = cum.agg(*[F.min(F.when(F.col("cum") > F.lit(i), F.col(column))).alias(f"v{i}") for i in needed]).first()
    return [row[f"v{lo}"] + frac * (row[f"v{hi}"] - row[f"v{lo}"]) if frac else row[f"v{lo}"] for lo, hi, frac in positions]


def stratum_of(rating: Column, q: Sequence[float]) -> Column:
    """How many of q1, q2, q3 satisfy ``rating > q`` and ``q > q0``; 0 for a null rating."""
    terms = [F.when(rating > F.lit(qi), 1).otherwise(0) for qi in q[1:4] if qi is not None and qi > q[0]]
    return sum(terms, F.lit(0)).cast("int")


def _locate_cut(counts: DataFrame, key: Column, need: dict[int, int]) -> dict:
    """The group that holds each stratum's ``need``-th row in order of ``key``: (key, rows to take of it, its rows).

    ``counts`` has one row per stratum and group, with the group's rows as c.
    """
    so_far = Window.partitionBy("stratum").orderBy("_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wanted = F.create_map(*[F.lit(x) for pair in need.items() for x in pair])[F.col("stratum")]
    located = (
        counts.select("stratum", key.alias("_key"), "c")
        .withColumns({"end": F.sum("c").over(so_far), "need": wanted})
        .where(F.col("end") >= F.col("need"))
        .groupBy("stratum")
        .agg(F.min_by(F.struct("_key", "c", "end", "need"), F.col("end")).alias("cut"))
        .collect()
    )
    return {r.stratum: (r.cut["_key"], r.cut.need - (r.cut.end - r.cut.c), r.cut.c) for r in located}


def _in_groups(cuts: dict, key: Column) -> Column:
    """Whether a row belongs to the group that its stratum's cut falls in."""
    return F.coalesce(key == F.create_map(*[F.lit(x) for s, cut in cuts.items() for x in (s, cut[0])])[F.col("stratum")], F.lit(False))


def _sample_first(alike: DataFrame, m: int) -> DataFrame:
    """Mark ``m`` rows as sampled; the rows are interchangeable and may be any number.

    They are numbered within their partitions, from where the partitions before end.
    """
    fixed = checkpoint(alike.withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = fixed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c")).select(
        "_pid", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_start")
    )
    place = F.col("_start") + F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    # One row per partition: always small enough to broadcast.
    return fixed.join(F.broadcast(starts), "_pid").withColumn("sampled", place < m).drop("_pid", "_mid", "_start")


def _divide(df: DataFrame, salt: str, d: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All rows of ``df`` as they are stored, those that are not sampled and those that are, with their ``stratum``."""
    spark = df.sparkSession
    digits = F.conv(F.substring(split_hash(salt), 1, FIRST_DIGITS), 16, 10).cast("int")
    rows = write_table(df.withColumn("_p", digits), spark, "split_rows")
    by_value = write_table(rows.groupBy("rating").agg(F.count(F.lit(1)).alias("c")), spark, "rating_counts")
    stratum = stratum_of(F.col("rating"), exact_quantiles(by_value, "rating", [0.0, 0.25, 0.5, 0.75], "c"))
    need = {r.stratum: -(-r.n // d) for r in by_value.groupBy(stratum.alias("stratum")).agg(F.sum("c").alias("n")).collect()}
    rows = rows.withColumn("stratum", stratum)
    if not need:
        return rows, rows, rows
    near, cuts = rows, {}
    for share in (MARGIN / d, 1.0):
        if share < 1:
            near = write_table(rows.where(F.col("_p") < math.ceil(share * 16**FIRST_DIGITS)), spark, "split_near")
        else:
            near = rows  # a stratum is small, or much of it is alike
        # At most 65,536 rows for each stratum.
        counts = near.groupBy("stratum", F.col("_p").alias("b")).agg(F.count(F.lit(1)).alias("c"))
        cuts = _locate_cut(counts, F.col("b"), need)
        if len(cuts) == len(need):
            break
    level = F.lit(None).cast("int")
    for s, (digits, _, _) in cuts.items():
        level = F.when(F.col("stratum") == s, digits).otherwise(level)
    # One row in 65,536 is left, unless many are alike.
    beside = write_table(near.where(F.col("_p") == level).withColumn("_h", split_hash(salt)), spark, "split_beside")
    edge = write_table(beside.groupBy("stratum", *ORDER).agg(F.count(F.lit(1)).alias("c")), spark, "split_edge")
    prefix = F.substring("_h", 1, SECOND_DIGITS)
    counts = edge.groupBy("stratum", prefix.alias("b")).agg(F.sum("c").alias("c"))
    cuts = _locate_cut(counts, F.col("b"), {s: m for s, (_, m, _) in cuts.items()})
    cuts = _locate_cut(edge.where(_in_groups(cuts, prefix)), F.struct(*ORDER), {s: m for s, (_, m, _) in cuts.items()})

    # Each row is compared with its stratum's last sampled row: by the stored digits, and by content where these agree.
    content, types, cut = F.struct(*ORDER), dict(edge.dtypes), F.lit(None)
    for s, (last, _, _) in cuts.items():
        cut = F.when(F.col("stratum") == s, F.struct(*[F.lit(last[name]).cast(types[name]).alias(name) for name in ORDER])).otherwise(cut)
    partly = {s: m for s, (_, m, c) in cuts.items() if m < c}  # strata that end among rows alike
    above, below = beside.where(content > cut), beside.where(content <= cut)
    for s, m in partly.items():
        fixed = _sample_first(beside.where((F.col("stratum") == s) & (content == cut)), m)
        above = above.unionByName(fixed.where(~F.col("sampled")).drop("sampled"))
        below = below.where((F.col("stratum") != s) | (content != cut)).unionByName(fixed.where("sampled").drop("sampled"))
    kept = rows.where(F.col("_p") > level).unionByName(above.drop("_h"))
    return rows, kept, near.where(F.col("_p") < level).unionByName(below.drop("_h"))


def stratified_split(df: DataFrame, salt: str = "1:holdout", d: int = 10) -> DataFrame:
    """Label every row with its rating stratum and whether it is sampled.

    ``df`` needs user_id, item_id, rating and ts; all its columns are kept and
    ``stratum`` (int) and ``sampled`` (boolean) are added.
    """
    _, kept, drawn = _divide(df, salt, d)
    return kept.withColumn("sampled", F.lit(False)).unionByName(drawn.withColumn("sampled", F.lit(True))).drop("_p")


def membership_flags(sampled: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``user_seen`` and ``item_seen``: does the row's user / item occur in ``rows`` outside ``sampled``?

    ``sampled`` is a part of ``rows``, so a key with no more rows in all than
    sampled ones is unseen (partial aggregation absorbs hot keys).  Such keys are
    rare, so they are stored by themselves: Spark broadcasts them when they are
    few, and the sampled rows stay where they are.
    """
    out = sampled
    for key, name in (("user_id", "user_seen"), ("item_id", "item_seen")):
        own = sampled.groupBy(key).agg(F.count(F.lit(1)).alias("_own"))
        every = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_every"))
        unseen = own.join(every, key).where(F.col("_every") <= F.col("_own")).select(key, F.lit(False).alias(name))
        out = lookup(out, write_table(unseen, rows.sparkSession, "split_unseen"), key, "left")
        out = out.withColumn(name, F.coalesce(name, F.col(key).isNotNull()))
    return out


def _repaired(df: DataFrame, salt: str, d: int, names: tuple[str, str, str]) -> DataFrame:
    """``df`` with split, one of ``names`` (not sampled, sampled, sampled with an unseen user or item), and reason.

    The result reads stored tables only and need not be stored again.
    """
    rest, taken, unseen = map(F.lit, names)
    rows, kept, drawn = _divide(df, salt, d)
    drawn = membership_flags(drawn.select(*df.columns), rows)
    ok = F.col("user_seen") & F.col("item_seen")
    drawn = drawn.select(*df.columns, F.when(ok, taken).otherwise(unseen).alias("split"), _reason().alias("reason"))
    drawn = write_table(drawn, df.sparkSession, "split_labelled")
    return kept.select(*df.columns, rest.alias("split"), F.lit(None).cast("string").alias("reason")).unionByName(drawn)


def holdout_with_repair(df: DataFrame, salt: str = "1:holdout", d: int = 10) -> DataFrame:
    """Label rows 'dev' or 'validation'; sampled rows with an unseen user or item stay in dev.

    Adds ``split`` and ``reason`` (why a sampled row went back: 'user',
    'item' or 'both'; null otherwise).  One output row per input row.
    """
    return _repaired(df, salt, d, ("dev", "validation", "dev"))


def tuning_split(dev: DataFrame, salt: str = "1:tune", d: int = 5) -> DataFrame:
    """Label dev rows 'train', 'test' or 'dropped' (sampled with an unseen user or item)."""
    return _repaired(dev, salt, d, ("train", "test", "dropped"))


def _reason() -> Column:
    return (
        F.when(~F.col("user_seen") & ~F.col("item_seen"), F.lit("both"))
        .when(~F.col("user_seen"), F.lit("user"))
        .when(~F.col("item_seen"), F.lit("item"))
    )
