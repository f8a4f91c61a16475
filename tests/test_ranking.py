from pyspark.sql import Window
from pyspark.sql import functions as F

from rateflow.operators.ranking import arg_min, global_position, top_n_with_ties


def test_top_n_keeps_ties(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate([9, 7, 7, 1])], "id long, score long")
    rows = top_n_with_ties(df, "score", 2).collect()
    assert sorted(r.score for r in rows) == [7, 7, 9]
    assert sorted(r["rank"] for r in rows) == [1, 2, 2]


def test_global_position_equals_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("n"), F.col("id").alias("k")).repartition(7)
    order = [F.col("n").desc(), F.col("k").asc()]
    got = {r.k: r.position for r in global_position(df, order).collect()}
    want = {r.k: r.p for r in df.withColumn("p", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def test_arg_min_first_wins_ties(spark):
    df = spark.createDataFrame([("a", 2.0, 1), ("b", 1.0, 2), ("c", 1.0, 3), ("d", None, 0)],
                               "label string, score double, pos int")
    assert arg_min(df, "label", "score", "pos").first()[0] == "b"
