"""Delimited delivery files read back equal to what was written.  Rows are made up for the test."""

import os

from rateflow.sources.delimited import read_items_file, read_ratings_file, write_delimited


def test_ratings_round_trip(spark, scratch):
    rows = [(7, 42, 3.5, 946771200), (8, 43, 5.0, 946771201), (7, 42, 3.5, 946771200)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")
    path = os.path.join(scratch, "ratings")
    write_delimited(df, path, ["user_id", "item_id", "rating", "ts"])
    back = read_ratings_file(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_malformed_rating_lines_are_set_aside(spark, scratch):
    path = os.path.join(scratch, "ratings.dat")
    with open(path, "w", encoding="utf-8") as f:
        f.write("7::42::3.5::946771200\nuserId::movieId::rating::timestamp\n7::42::3.5\n\n8:: 43 ::NaN::1\n 9::43::4.0::2\n")
    back = read_ratings_file(spark, path, f"{scratch}/bad")
    assert sorted(map(tuple, back.collect())) == [(7, 42, 3.5, 946771200), (9, 43, 4.0, 2)]
    bad = {r.line: r.problem for r in spark.read.parquet(f"{scratch}/bad").collect()}
    assert bad == {"userId::movieId::rating::timestamp": "user_id", "7::42::3.5": "field_count", "": "blank", "8:: 43 ::NaN::1": "rating"}


def test_items_keep_separators_in_the_last_field(spark, scratch):
    path = os.path.join(scratch, "items.dat")
    with open(path, "w", encoding="utf-8") as f:
        f.write('42::Harbour: A Story, The (1995)::Drama|War\n3::a::b::c\n4::only\n2::"Q" x (1989)::Comedy\n\n')
    got = {r.item_id: (r.title, r.genres) for r in read_items_file(spark, path).collect()}
    assert got == {
        42: ("Harbour: A Story, The (1995)", "Drama|War"),
        3: ("a", "b::c"),
        4: ("only", ""),
        2: ('"Q" x (1989)', "Comedy"),
    }
