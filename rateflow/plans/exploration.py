"""Descriptive jobs over the rating log: volumes, distributions, genres, velocity.

Where a statistic is per item or per genre, ratings are first aggregated per
``item_id`` (partial aggregation on the map side) and only that item-sized
table meets the catalogue, instead of joining every rating.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rateflow.functions.columns import nearest_sunday, rating_type, release_year, utc_year
from rateflow.operators.enrich import add_features, attach_catalogue
from rateflow.operators.joins import lookup, require_unique
from rateflow.operators.ranking import global_position, top_n_with_ties
from rateflow.plans.output import publish
from rateflow.session import write_table
from rateflow.sources.tables import read_catalogue, read_user_ratings, table_location, table_state

ENRICHED_COLUMNS = [
    "user_id", "item_id", "rating", "ts", "title", "genres",
    "date_rating", "year_rating", "year_release", "rating_type", "week",
]
# Genre patterns counted by default.
DEFAULT_PATTERNS = ["Drama", "Comedy", "Thriller", "Romance"]


_CHECKED: dict[tuple[str, str], tuple] = {}


def _tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The rating log and the catalogue; the catalogue's ids are checked whenever its files have changed."""
    catalogue = read_catalogue(spark, base_dir)
    key, state = (spark.sparkContext.applicationId, base_dir.rstrip("/")), table_state(spark, base_dir, "catalogue")
    if _CHECKED.get(key) != state:
        require_unique(catalogue, "item_id", "catalogue")
        _CHECKED[key] = state
    return read_user_ratings(spark, base_dir), catalogue


def _items(catalogue: DataFrame) -> DataFrame:
    """Catalogue with its release year (ids already checked by :func:`_tables`)."""
    return catalogue.withColumn("year_release", release_year("title"))


def _per_item(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Rows per rated item with title, genres and release year (null when unknown)."""
    counts = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    return lookup(counts, _items(catalogue), "item_id", "left")


def enriched_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rating with catalogue title and genres and the derived features, written as a table."""
    ratings, catalogue = _tables(spark, base_dir)
    enriched = add_features(attach_catalogue(ratings, catalogue, check=False)).select(*ENRICHED_COLUMNS)
    return write_table(enriched, spark, "enriched_ratings")


def genre_match_counts(spark: SparkSession, base_dir: str, patterns: Sequence[str] = DEFAULT_PATTERNS) -> DataFrame:
    """Ratings whose genre string matches each regular expression (case-sensitive, unanchored)."""
    ratings, catalogue = _tables(spark, base_dir)
    per_genre = _per_item(ratings, catalogue).groupBy("genres").agg(F.sum("n").alias("n"))
    sums = per_genre.agg(
        *[F.coalesce(F.sum(F.when(F.col("genres").rlike(p), F.col("n"))), F.lit(0)).alias(f"c{k}")
          for k, p in enumerate(patterns)]
    )
    rows = F.array(*[F.struct(F.lit(p).alias("pattern"), F.col(f"c{k}").cast("long").alias("n"))
                     for k, p in enumerate(patterns)])
    return sums.select(F.inline(rows))


def most_rated_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items by number of ratings, most first, ties by item_id."""
    ratings, catalogue = _tables(spark, base_dir)
    counts = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    titled = lookup(counts, catalogue.select("item_id", "title"), "item_id", "left")
    ranked = global_position(titled, [F.col("n").desc(), F.col("item_id").asc()])
    return ranked.select("position", "item_id", "title", "n")


def rating_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per rating value, most frequent first (off-scale values included)."""
    ratings = read_user_ratings(spark, base_dir)
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    # Distinct rating values are few; ranking them in one task is cheap.
    w = Window.orderBy(F.col("n").desc(), F.col("rating").asc())
    return counts.withColumn("position", F.row_number().over(w).cast("int"))


def whole_vs_half(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per rating value with its whole or half star type."""
    ratings = read_user_ratings(spark, base_dir)
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("rating", rating_type("rating").alias("rating_type"), "n")


def items_of_year_sample(spark: SparkSession, base_dir: str, year: int = 1915) -> DataFrame:
    """For each item released in ``year``, its first rating row by ts, user_id, rating."""
    ratings, catalogue = _tables(spark, base_dir)
    items = _items(catalogue).where(F.col("year_release") == year)
    first = ratings.groupBy("item_id").agg(F.min(F.struct("ts", "user_id", "rating")).alias("r"))
    return lookup(first, items, "item_id", "inner").select("item_id", "title", "genres", "r.rating")


def ratings_by_release_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating volume per release year (null: unreadable year or unknown item)."""
    ratings, catalogue = _tables(spark, base_dir)
    per_year = _per_item(ratings, catalogue).groupBy("year_release").agg(F.sum("n").cast("long").alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col("year_release").asc_nulls_last())
    return per_year.withColumn("position", F.row_number().over(w).cast("int"))


def ratings_by_rating_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating volume per UTC calendar year of the rating."""
    ratings = read_user_ratings(spark, base_dir)
    return ratings.groupBy(utc_year("ts").alias("year_rating")).agg(
        F.count(F.lit(1)).alias("n")
    )


def most_rated_in_year(spark: SparkSession, base_dir: str, year: int = 1995, n: int | None = None) -> DataFrame:
    """Items released in ``year`` by rating count; with ``n``, the top n with ties."""
    ratings, catalogue = _tables(spark, base_dir)
    items = _items(catalogue).where(F.col("year_release") == year).select("item_id", "title")
    counts = lookup(ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("cnt")), items, "item_id", "inner")
    if n is not None:
        counts = top_n_with_ties(counts, "cnt", n).drop("rank")
    ranked = global_position(counts, [F.col("cnt").desc(), F.col("item_id").asc()])
    return ranked.select("position", "item_id", "title", "cnt")


def _tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per single genre tag: genre strings are counted first, then split at '|'."""
    ratings, catalogue = _tables(spark, base_dir)
    per_genre = _per_item(ratings, catalogue).groupBy("genres").agg(F.sum("n").alias("n"))
    tags = per_genre.select(F.explode_outer(F.split("genres", r"\|")).alias("genre"), "n")
    return tags.groupBy("genre").agg(F.sum("n").cast("long").alias("n"))


def genre_tag_counts(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """Ratings per genre tag, with rank and the top ``top`` (ties kept) marked."""
    tags = _tag_counts(spark, base_dir)
    # The tag vocabulary is small and fixed; one task ranks it.
    ranked = tags.withColumn("rank", F.rank().over(Window.orderBy(F.col("n").desc())).cast("int"))
    return ranked.withColumn("is_top", F.col("rank") <= top).select("genre", "n", "rank", "is_top")


def genre_tag_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each tag's share of all tag occurrences, smallest share first."""
    tags = _tag_counts(spark, base_dir)
    total = tags.agg(F.sum("n").cast("long").alias("total"))
    shared = tags.crossJoin(F.broadcast(total)).withColumn("share", F.col("n") / F.col("total"))
    w = Window.orderBy(F.col("share").asc(), F.col("genre").asc_nulls_first())
    return publish(
        shared.withColumn("position", F.row_number().over(w).cast("int")),
        ["position", "genre", "n", "total", "share"],
    )


def _velocity(spark: SparkSession, base_dir: str, min_year: int, as_of: int) -> DataFrame:
    ratings, catalogue = _tables(spark, base_dir)
    items = _items(catalogue).where(F.col("year_release") >= min_year).select("item_id", "title", "year_release")
    per_item = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("cnt"), F.avg("rating").alias("rating"))
    joined = lookup(per_item, items, "item_id", "inner")
    years = (F.lit(as_of) - F.col("year_release")).cast("int")
    return joined.withColumn("years", years).withColumn(
        "rate", F.when(F.col("years") != 0, F.col("cnt") / F.col("years"))
    )


def top_rating_velocity(
    spark: SparkSession, base_dir: str, min_year: int = 1993, as_of: int = 2018, n: int = 25
) -> DataFrame:
    """Items released from ``min_year`` with the most ratings per year since release, top n with ties."""
    v = _velocity(spark, base_dir, min_year, as_of)
    top = top_n_with_ties(v, "rate", n)
    return publish(top, ["rank", "item_id", "title", "cnt", "years", "rating", "rate"])


def velocity_vs_rating(spark: SparkSession, base_dir: str, min_year: int = 1993, as_of: int = 2018) -> DataFrame:
    """Ratings per year since release against mean rating, per item released from ``min_year``."""
    return publish(_velocity(spark, base_dir, min_year, as_of), ["item_id", "rating", "rate"])


def user_mean_vs_global(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's mean rating beside the mean over all ratings."""
    ratings = read_user_ratings(spark, base_dir)
    per_user = ratings.groupBy("user_id").agg(
        F.sum("rating").alias("s"), F.count(F.lit(1)).alias("c")
    )
    overall = per_user.agg((F.sum("s") / F.sum("c")).alias("global_mean"))
    out = per_user.crossJoin(F.broadcast(overall)).select(
        "user_id", (F.col("s") / F.col("c")).alias("avg_rating"), "global_mean"
    )
    return publish(out)


def weekly_mean_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rating and rows per week (nearest Sunday 00:00 UTC)."""
    ratings = read_user_ratings(spark, base_dir)
    weekly = ratings.groupBy(nearest_sunday("ts").alias("week")).agg(
        F.avg("rating").alias("rating"), F.count(F.lit(1)).alias("n")
    )
    return publish(weekly)


def genre_combo_intervals(spark: SparkSession, base_dir: str, min_n: int = 1000, z: float = 2.0) -> DataFrame:
    """Mean rating +- z standard errors per whole genre string with at least ``min_n`` ratings.

    Ratings are reduced per item to (count, mean, sum of squared deviations)
    and those item moments are pooled per genre string, so no rating row
    meets the catalogue; the pooled variance is exact.
    """
    ratings, catalogue = _tables(spark, base_dir)
    per_item = ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("m"),
        (F.var_pop("rating") * F.count(F.lit(1))).alias("m2"),
    )
    items = lookup(per_item, _items(catalogue).select("item_id", "genres"), "item_id", "left")
    means = items.groupBy("genres").agg(
        F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("m")) / F.sum("n")).alias("avg")
    ).where(F.col("n") >= min_n)
    pooled = lookup(items, means.select("genres", F.col("avg").alias("g_avg")), "genres", "inner",
                    null_safe=["genres"])
    spread = pooled.groupBy("genres").agg(
        F.sum(F.col("m2") + F.col("n") * F.pow(F.col("m") - F.col("g_avg"), 2)).alias("ss")
    )
    sd = F.when(F.col("n") > 1, F.sqrt(F.col("ss") / (F.col("n") - F.lit(1))))
    stats = lookup(means, spread, "genres", "inner", null_safe=["genres"]).withColumn(
        "se", sd / F.sqrt(F.col("n").cast("double"))
    ).withColumns({"lo": F.col("avg") - F.lit(z) * F.col("se"), "hi": F.col("avg") + F.lit(z) * F.col("se")})
    # Genre strings are bounded by the catalogue; the qualifying groups are few.
    w = Window.orderBy(F.col("avg").asc(), F.col("genres").asc_nulls_last())
    return publish(
        stats.withColumn("position", F.row_number().over(w).cast("int")),
        ["position", "genres", "n", "avg", "se", "lo", "hi"],
    )


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count, column count and each stored column's name, position and type for both inputs."""
    out = None
    for name in ("user_ratings", "catalogue"):
        df = spark.read.parquet(table_location(base_dir, name))
        fields = F.array(*[
            F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                     F.lit(f.dataType.simpleString()).alias("type"))
            for i, f in enumerate(df.schema.fields)
        ])
        part = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table"), F.inline(fields), "n_rows", F.lit(len(df.columns)).alias("n_columns")
        )
        out = part if out is None else out.unionByName(part)
    return out.select("table", "position", "column", "type", "n_rows", "n_columns")


def count_matching_ratings(spark: SparkSession, base_dir: str, values: Sequence[float] = (0.0, 3.0)) -> DataFrame:
    """Rows whose rating equals each given value exactly."""
    ratings = read_user_ratings(spark, base_dir)
    sums = ratings.agg(*[F.count_if(F.col("rating") == F.lit(float(v))).alias(f"c{k}") for k, v in enumerate(values)])
    rows = F.array(*[F.struct(F.lit(float(v)).alias("value"), F.col(f"c{k}").alias("n")) for k, v in enumerate(values)])
    return sums.select(F.inline(rows))


def count_distinct_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct users and distinct rated items (unknown items included)."""
    ratings = read_user_ratings(spark, base_dir)
    users = ratings.select("user_id").distinct().agg(F.count(F.lit(1)).alias("n_users"))
    items = ratings.select("item_id").distinct().agg(F.count(F.lit(1)).alias("n_items"))
    return users.crossJoin(items)


def earliest_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first rating year and the first readable release year among rated items."""
    ratings, catalogue = _tables(spark, base_dir)
    first_rating = ratings.agg(F.min("ts").alias("t")).select(utc_year("t").alias("year"))
    rated = ratings.select("item_id").distinct()
    first_release = lookup(rated, _items(catalogue), "item_id", "inner").agg(F.min("year_release").alias("year"))
    return first_rating.select(F.lit("year_rating").alias("name"), F.col("year").cast("int").alias("year")).unionByName(
        first_release.select(F.lit("year_release").alias("name"), F.col("year").cast("int").alias("year"))
    )


def distinct_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rated item with its catalogue title (null when unknown)."""
    ratings, catalogue = _tables(spark, base_dir)
    rated = ratings.select("item_id").distinct()
    return lookup(rated, catalogue.select("item_id", "title"), "item_id", "left")


def genre_string_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings and distinct items per whole genre string (null one group)."""
    ratings, catalogue = _tables(spark, base_dir)
    per_item = _per_item(ratings, catalogue)
    return per_item.groupBy("genres").agg(
        F.sum("n").cast("long").alias("n"), F.count(F.lit(1)).alias("n_items")
    )


def item_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item: title, release year, count, mean, spread, first and last rating time; written as a table."""
    ratings, catalogue = _tables(spark, base_dir)
    per_item = ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"), F.stddev_samp("rating").alias("sd"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )
    out = lookup(per_item, _items(catalogue).select("item_id", "title", "year_release"), "item_id", "left")
    out = out.select("item_id", "title", "year_release", "n", "avg_rating", "sd", "first_ts", "last_ts")
    return publish(write_table(out, spark, "item_rating_summary"))


def user_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: count, distinct items, mean rating, first and last rating time; written as a table."""
    ratings = read_user_ratings(spark, base_dir)
    # Collapse repeats per (user, item) first so distinct items is a plain count.
    pairs = ratings.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("c"), F.sum("rating").alias("s"), F.min("ts").alias("lo"), F.max("ts").alias("hi")
    )
    per_user = pairs.groupBy("user_id").agg(
        F.sum("c").alias("n"), F.count(F.lit(1)).alias("n_items"), (F.sum("s") / F.sum("c")).alias("avg_rating"),
        F.min("lo").alias("first_ts"), F.max("hi").alias("last_ts"),
    )
    return publish(write_table(per_user, spark, "user_activity_summary"))


def orphan_item_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rated item ids missing from the catalogue, with rows, users and time span."""
    ratings, catalogue = _tables(spark, base_dir)
    # Repeats per item and user collapse first, so the users of a hot item are a plain count.
    pairs = ratings.groupBy("item_id", "user_id").agg(
        F.count(F.lit(1)).alias("c"), F.min("ts").alias("lo"), F.max("ts").alias("hi")
    )
    per_item = pairs.groupBy("item_id").agg(
        F.sum("c").alias("n"), F.count("user_id").alias("n_users"), F.min("lo").alias("first_ts"), F.max("hi").alias("last_ts")
    )
    return lookup(per_item, catalogue.select("item_id"), "item_id", "left_anti")


def unrated_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue items that no rating refers to."""
    ratings, catalogue = _tables(spark, base_dir)
    rated = ratings.select("item_id").distinct()
    return catalogue.join(rated, "item_id", "left_anti").select("item_id", "title", "genres")
