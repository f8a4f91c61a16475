"""Distribution jobs: histograms, box-plot statistics and the weekly trend.

Each is a table that a chart (or a test) can read, computed with
aggregations on the cluster rather than by a plotting library.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.functions.columns import nearest_sunday, rating_type, release_year
from rateflow.operators.boxplot import boxplot_stats as box_stats
from rateflow.operators.histograms import histogram
from rateflow.operators.joins import lookup
from rateflow.operators.smoothing import loess
from rateflow.plans.modelling import active_users
from rateflow.plans.output import publish
from rateflow.plans.study import study_for
from rateflow.sources.tables import read_catalogue, read_user_ratings


def histogram_by_width(spark: SparkSession, base_dir: str, w: float = 0.2) -> DataFrame:
    """Ratings in bins of width ``w``, per whole or half rating type, sharing one bin range."""
    counts = read_user_ratings(spark, base_dir).groupBy("rating").agg(F.count(F.lit(1)).alias("c"))
    out = histogram(counts.withColumn("rating_type", rating_type("rating")), "rating", groups=["rating_type"], width=w, weight="c")
    return publish(out, ["rating_type", "centre", "lo", "hi", "n"])


def per_item_release_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per rated item with its release year (null when unknown or unreadable)."""
    ratings = read_user_ratings(spark, base_dir)
    catalogue = read_catalogue(spark, base_dir).select("item_id", release_year("title").alias("year_release"))
    counts = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("c"))
    return lookup(counts, catalogue, "item_id", "left")


def histogram_by_bins(spark: SparkSession, base_dir: str, bins: int = 30, after: int = 1970) -> DataFrame:
    """Release years after ``after`` over all ratings, in ``bins`` bins."""
    per_item = per_item_release_years(spark, base_dir).where(F.col("year_release") > after)
    # Ratings are counted per year first; each year then counts with its weight.
    per_year = per_item.groupBy("year_release").agg(F.sum("c").alias("c"))
    return publish(histogram(per_year, "year_release", bins=bins, weight="c"))


def histogram_log_activity(spark: SparkSession, base_dir: str, bins: int = 10) -> DataFrame:
    """log10 of ratings per item and per user, ``bins`` bins each."""
    ratings = read_user_ratings(spark, base_dir)
    items = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("c")).select(
        F.lit("item").alias("entity"), F.log10(F.col("c").cast("double")).alias("x")
    )
    users = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("c")).select(
        F.lit("user").alias("entity"), F.log10(F.col("c").cast("double")).alias("x")
    )
    out = histogram(items.unionByName(users), "x", series=["entity"], bins=bins)
    return publish(out, ["entity", "centre", "lo", "hi", "n"])


def effect_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fitted item effects in 10 bins and active users' mean ratings in 30 bins."""
    st = study_for(spark, base_dir)
    b_i = st.effects("item", "x", "n").select(F.lit("b_i").alias("measure"), "x")
    means = active_users(st).select(F.lit("active_user_mean").alias("measure"), F.col("avg_rating").alias("x"))
    out = histogram(b_i, "x", series=["measure"], bins=10).unionByName(
        histogram(means, "x", series=["measure"], bins=30)
    )
    return publish(out, ["measure", "centre", "lo", "hi", "n"])


def boxplot_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per release year (null one group): quartiles, whiskers and outliers of ratings per item."""
    per_item = per_item_release_years(spark, base_dir)
    return publish(box_stats(per_item, "c", ["year_release"]))


def weekly_trend_smooth(spark: SparkSession, base_dir: str, span: float = 0.75) -> DataFrame:
    """Local quadratic trend with a ~95% band through the weekly mean ratings."""
    ratings = read_user_ratings(spark, base_dir)
    weekly = ratings.groupBy(nearest_sunday("ts").alias("week")).agg(F.avg("rating").alias("rating"))
    pts = weekly.select(F.unix_seconds("week").alias("x"), "rating")
    sm = loess(pts, "x", "rating", span=span)
    out = sm.select(
        F.timestamp_seconds(F.col("x").cast("long")).alias("week"), F.col("y").alias("rating"), "fit", "lo", "hi"
    )
    return publish(out)
