"""Key lookups that leave the join strategy to Spark.

The planner broadcasts a scan whose file size is under
``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution re-plans a
shuffle join as a broadcast once the lookup side's actual shuffle size is
known.  Beyond that the join shuffles on the key and adaptive execution
splits skewed partitions, so a hot item never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Rows of a table that every executor can hold, at less than 100 bytes each.
FEW_ROWS = 2_000_000


def placed(table: DataFrame, rows: int | None = None) -> DataFrame:
    """A stored lookup ``table`` (of at most ``rows`` rows, counted if not given) that spares the other side a sort.

    A table of up to :data:`FEW_ROWS` goes to every executor, whatever its files
    measure, and the rows that look it up stay where they are.  For a larger one
    they are shuffled once, but not sorted.
    """
    return table.hint("broadcast" if (table.count() if rows is None else rows) <= FEW_ROWS else "shuffle_hash")


def lookup(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | str,
    how: str = "left",
    null_safe: Sequence[str] = (),
) -> DataFrame:
    """Join ``right`` onto ``left`` by the named key columns.

    Keys listed in ``null_safe`` match null to null.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not null_safe:
        return left.join(right, keys, how)
    renamed = {k: f"__rk_{k}" for k in keys}
    r = right.withColumnsRenamed(renamed)
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[renamed[k]]) if k in null_safe else left[k] == r[renamed[k]]
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return joined
    return joined.drop(*renamed.values())


def require_unique(df: DataFrame, key: str | Sequence[str], what: str) -> None:
    """Raise when a key value occurs on more than one row of ``df``."""
    keys = [key] if isinstance(key, str) else list(key)
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        example = {k: dup[0][k] for k in keys}
        raise ValueError(f"{what}: key {example} occurs {dup[0]['count']} times")
