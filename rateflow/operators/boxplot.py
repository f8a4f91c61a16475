"""Box-plot statistics per group: quartiles, whiskers and outlier count.

Quartiles use Spark's ``percentile`` (exact, linear interpolation), which
aggregates a map of distinct value -> count, so memory follows the number of
distinct values in a group rather than its rows.  Whiskers need a second
pass: the per-group fences are joined back (one row per group) and the
extreme in-fence values and the outliers are aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHISKER_IQR = 1.5


def boxplot_stats(df: DataFrame, value: str, by: Sequence[str], approximate: bool = False,
                  accuracy: int = 10_000) -> DataFrame:
    """``*by, n_items, q1, median, q3, whisker_lo, whisker_hi, n_outliers`` per group.

    Null group keys form one group.  With ``approximate`` the quartiles come
    from ``percentile_approx`` (values that occur in the group).
    """
    by = list(by)
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    if approximate:
        q = F.percentile_approx(F.col(value), probs, accuracy)
    else:
        q = F.percentile(F.col(value), probs)
    quart = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n_items"), q.alias("_q")).select(
        *by, "n_items",
        F.col("_q")[0].cast("double").alias("q1"),
        F.col("_q")[1].cast("double").alias("median"),
        F.col("_q")[2].cast("double").alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    fences = quart.withColumns(
        {"_lo": F.col("q1") - F.lit(WHISKER_IQR) * iqr, "_hi": F.col("q3") + F.lit(WHISKER_IQR) * iqr}
    )
    v = F.col(value)
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    renamed = fences.select(*[F.col(k).alias(f"_g_{k}") for k in by], "_lo", "_hi")
    cond = None
    for k in by:
        term = F.col(k).eqNullSafe(F.col(f"_g_{k}"))
        cond = term if cond is None else cond & term
    joined = df.join(renamed, cond)
    whiskers = joined.groupBy(*[F.col(f"_g_{k}") for k in by]).agg(
        F.min(F.when(inside, v)).alias("whisker_lo"),
        F.max(F.when(inside, v)).alias("whisker_hi"),
        F.count_if(~inside).alias("n_outliers"),
    )
    cond2 = None
    for k in by:
        term = F.col(k).eqNullSafe(F.col(f"_g_{k}"))
        cond2 = term if cond2 is None else cond2 & term
    return quart.join(whiskers, cond2).select(
        *by, "n_items", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers"
    )
