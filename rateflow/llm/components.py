"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.session import write_table


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has columns a and b (never null, both directions count once);
    the result has node and root, one row per node that has a link to another.
    Each step hangs nodes under the smallest neighbour, first for the greater
    neighbours of a node and then for the smaller ones, until nothing moves;
    the number of steps grows with the logarithm of the longest chain.  Every
    step is written to the shared folder, so a lost executor costs one step.
    """
    spark = links.sparkSession
    edges = write_table(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), spark, "links"
    )
    before = None
    while True:
        state = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state[0] == 0 or state == before:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
        # Greater neighbours move to the smallest neighbour of each node ...
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        moved = edges.join(low.withColumnRenamed("a", "_a"), F.col("b") == F.col("_a"), "left").select(
            "a", F.coalesce("low", "b").alias("b")
        )
        # ... and then the smaller ones do.
        least = moved.groupBy("a").agg(F.min("b").alias("low"))
        hung = moved.join(least, "a")
        edges = write_table(
            hung.select("a", F.col("low").alias("b"))
            .unionByName(hung.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
            .distinct(),
            spark,
            "links",
        )
