"""Raw delivery lines.  Every line here is made up for the test."""
from rateflow.operators.quality import catalogue_problems

RATING_LINES = [
    (1, "user_id::item_id::rating::ts"),
    (2, "7::42::3.5::946771200"),
    (3, ""),
    (4, "7::42::3.5"),
    (5, "7::42::3.5::946771200::1"),
    (6, "7\t42\t3.5\t946771200"),
    (7, "u7::42::3.5::946771200"),
    (8, "7::42::NaN::946771200"),
    (9, "7::42::3,5::946771200"),
    (10, "7::42::4::946771200.0"),
    (11, " 8 :: 43 ::4.00:: 946771201  "),
    (12, "9::44::7::946771202"),
    (13, "7::42::3.5::946771200"),
    (14, "-7::42::3.5::946771200"),
    (15, "99999999999999999999::1::1::1"),
]


def test_catalogue_problems(spark):
    cat = spark.createDataFrame(
        [(1, "A (1995)", "Drama"), (1, "B (1996)", "Drama"), (2, "No year", None), (3, "C (2000) ", ""),
         (4, "D (1999)", "(no genres listed)")],
        "item_id long, title string, genres string",
    )
    got = {(r.item_id, r.problem): r.title for r in catalogue_problems(cat).collect()}
    assert got == {
        (1, "duplicate_id"): "A (1995)",
        (2, "no_release_year"): "No year",
        (2, "no_genres"): "No year",
        (3, "no_release_year"): "C (2000) ",
        (3, "no_genres"): "C (2000) ",
    }
