from datetime import datetime, timezone

from pyspark.sql import functions as F

from rateflow.functions.columns import (
    nearest_sunday_seconds,
    rating_type,
    release_year,
    split_fixed,
    utc_year,
)


def epoch(*args):
    return int(datetime(*args, tzinfo=timezone.utc).timestamp())


def test_week_rounds_to_nearest_sunday(spark):
    cases = [
        (epoch(2000, 1, 5, 11, 59, 59), epoch(2000, 1, 2)),
        (epoch(2000, 1, 5, 12, 0, 0), epoch(2000, 1, 9)),
        (epoch(1969, 12, 30), epoch(1969, 12, 28)),
        (epoch(2000, 1, 9), epoch(2000, 1, 9)),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "ts long")
    got = [r[0] for r in df.select(nearest_sunday_seconds("ts")).collect()]
    assert got == [w for _, w in cases]


def test_release_year(spark):
    titles = ["Toy (1995)", "No year", "Toy (1995) ", "Span (1990-1995)", "1995", None, "X (19a5)"]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    got = [r[0] for r in df.select(release_year("title")).collect()]
    # A year range reads as its last year: only the four characters before ")" count.
    assert got == [1995, None, None, 1995, None, None, None]


def test_rating_type(spark):
    df = spark.createDataFrame([(4.0,), (3.5,), (0.0,), (None,)], "rating double")
    got = [r[0] for r in df.select(rating_type("rating")).collect()]
    assert got == ["whole_rating", "half_rating", "half_rating", None]


def test_split_fixed_keeps_rest_and_pads(spark):
    df = spark.createDataFrame([("3::a::b::c",), ("4::only",)], "line string")
    got = df.select(*[split_fixed("line", "::", 3, i).alias(f"f{i}") for i in range(3)]).collect()
    assert [tuple(r) for r in got] == [("3", "a", "b::c"), ("4", "only", "")]


def test_utc_year_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(epoch(2001, 1, 1, 3),)], "ts long")
        assert df.select(utc_year("ts")).first()[0] == 2001
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_tag_split_of_empty_and_null(spark):
    df = spark.createDataFrame([("",), (None,)], "genres string")
    tags = [r[0] for r in df.select(F.explode_outer(F.split("genres", r"\|"))).collect()]
    assert sorted(tags, key=lambda x: (x is None, x)) == ["", None]


def test_numeric_grid_is_exact_and_inclusive(spark):
    from rateflow.functions.columns import numeric_grid

    got = spark.range(1).select(numeric_grid(0.0, 10.0, 0.25).alias("g")).first().g
    assert len(got) == 41 and got[0] == 0.0 and got[-1] == 10.0 and got[10] == 2.5
