"""Approximate profiling jobs for very large rating logs.

Each runs as a single aggregation with fixed-size partial state per task:
HyperLogLog sketches for distinct counts, Greenwald-Khanna summaries for
quantiles and frequent-item sketches for top lists, merged on the reduce side.  No global sort is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.operators.boxplot import boxplot_stats
from rateflow.plans.distributions import per_item_release_years
from rateflow.plans.output import publish
from rateflow.sources.tables import read_user_ratings

# Distinct-count sketches have 2**16 registers: a standard error of 0.4%.
SKETCH_BITS = 16
# Items tracked by a top-list sketch, for each item asked for; its counts are
# off by at most some 3.5 / (100 * k) of all rows.
TRACKED_PER_ITEM = 100
# percentile_approx accuracy: rank error at most 1/ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000
QUANTILE_PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]


def approx_distinct_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct users and items (HyperLogLog)."""
    ratings = read_user_ratings(spark, base_dir)
    return ratings.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS))).alias("n_users"),
        F.hll_sketch_estimate(F.hll_sketch_agg("item_id", F.lit(SKETCH_BITS))).alias("n_items"),
    )


def approx_rating_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate rating quantiles at 0, 0.25, 0.5, 0.75 and 1; the ends are exact."""
    ratings = read_user_ratings(spark, base_dir)
    inner = [p for p in QUANTILE_PROBS if 0 < p < 1]
    row = ratings.agg(
        F.min("rating").alias("lo"),
        F.max("rating").alias("hi"),
        F.percentile_approx("rating", F.array(*[F.lit(p) for p in inner]), QUANTILE_ACCURACY).alias("q"),
    )
    cells = [F.struct(F.lit(0.0).alias("p"), F.col("lo").alias("q"))]
    cells += [F.struct(F.lit(p).alias("p"), F.col("q")[i].alias("q")) for i, p in enumerate(inner)]
    cells += [F.struct(F.lit(1.0).alias("p"), F.col("hi").alias("q"))]
    return row.select(F.inline(F.array(*cells)))


def approx_boxplot_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per release year, box-plot statistics of ratings per item from approximate quartiles."""
    per_item = per_item_release_years(spark, base_dir)
    return publish(boxplot_stats(per_item, "c", ["year_release"], approximate=True, accuracy=QUANTILE_ACCURACY))


def approx_most_rated_items(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most rated items with estimated counts, in one pass with bounded memory.

    A frequent-item sketch follows a fixed number of items, however many there are.
    """
    top = F.expr(f"approx_top_k(item_id, {k}, {k * TRACKED_PER_ITEM})")
    ratings = read_user_ratings(spark, base_dir)
    return ratings.agg(top.alias("top")).select(F.inline("top").alias("item_id", "n_est"))
