"""Approximate nearest neighbours by cosine with multi-probe p-stable hashing.

On unit vectors the nearest by cosine is the nearest by distance.  Each of
several tables projects vectors on random directions and cuts the projections
into slots; the slots together are a bucket.  A query looks into its own bucket
and then into those whose slots differ by one step, in the order in which they
are likely to hold its neighbours: by the squared distance from the query's
projections to the slots' borders.  Candidates are compared exactly.

Equal vectors are searched for once and share their answer.  Buckets that grow
beyond a fixed size are cut into parts, each of which a query visits, so no task
holds more than one part.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rateflow.session import write_table

#: Scores count as equal up to these decimals: vectors of one direction differ by rounding.
DIGITS = 12
TIE = 10.0**-DIGITS


def directions(size: int, tables: int, hashes: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Normally distributed directions and uniform shifts (in slot widths) for all tables."""
    draw = np.random.default_rng(seed)
    return draw.standard_normal((size, tables * hashes)), draw.random(tables * hashes)


def probes(place: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` most promising slot steps for each row of ``place``, one table's projections in slot widths.

    Returns rows x n x hashes, the query's own bucket first.
    """
    hashes = place.shape[1]
    steps = [np.zeros(hashes, np.int64)]
    for many in range(1, min(hashes, 4) + 1):
        for chosen in combinations(range(hashes), many):
            for signs in product((-1, 1), repeat=many):
                step = np.zeros(hashes, np.int64)
                step[list(chosen)] = signs
                steps.append(step)
    steps = np.array(steps)
    inside = place - np.floor(place)
    cost = (inside**2) @ (steps == -1).T + ((1 - inside) ** 2) @ (steps == 1).T
    order = np.argsort(cost, axis=1, kind="stable")[:, :n]
    return steps[order]


def _unit(vectors: pd.Series) -> np.ndarray:
    v = np.stack(vectors.to_numpy()).astype(np.float64)
    return v / np.sqrt(np.einsum("ij,ij->i", v, v))[:, None]


def _first(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """The places of the ``n`` highest scores in each row; among equal ones, of the smallest ids."""
    best = np.argpartition(-scores, n - 1, axis=1)[:, :n]
    least = np.take_along_axis(scores, best, axis=1).min(axis=1)
    within = scores >= least[:, None] - TIE
    for row in np.flatnonzero(within.sum(axis=1) > n):
        tied = np.flatnonzero(within[row])
        best[row] = tied[np.lexsort((ids[tied], -np.round(scores[row, tied], DIGITS)))[:n]]
    return best


def nearest(
    vectors: DataFrame,
    queries: str,
    k: int = 5,
    tables: int = 8,
    hashes: int = 6,
    width: float = 2.0,
    n_probes: int = 32,
    bucket_rows: int = 20_000,
) -> DataFrame:
    """The ``k`` nearest rows found for each row of ``vectors`` that fulfils the SQL condition ``queries``.

    ``vectors`` has vec_id and embedding.  Returns query_id, rank, vec_id and
    score, the cosine in double precision; ties go to the smaller vec_id, and a
    row is never its own neighbour.  Rows whose vector is null, zero, or holds
    null or non-finite numbers take no part.  All vectors must have one length;
    those of a length other than the most frequent one take no part either.
    """
    spark = vectors.sparkSession
    plain = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), F.expr(queries).alias("_asks")
    ).where("vec_id is not null and embedding is not null")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    plain = plain.where(~F.exists("embedding", bad) & F.exists("embedding", lambda x: x != 0))
    length = plain.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    if length is None:
        return spark.createDataFrame([], schema)
    size = length["size"]
    plain = plain.where(F.size("embedding") == size)
    # Of equal vectors, k + 1 are enough for any answer: the nearest are those with the smallest ids.
    order = Window.partitionBy("embedding").orderBy("vec_id")
    few = plain.withColumn("_n", F.row_number().over(order)).where(f"_n <= {k + 1}")
    asking = plain.where("_asks").groupBy("embedding").agg(F.lit(True).alias("_asks"))
    classes = few.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("members"))
    classes = write_table(
        classes.join(asking, "embedding", "left").select(F.element_at("members", 1).alias("id"), "members", "embedding", "_asks"), spark, "vectors"
    )

    def keys(frames, ask: bool):
        """Bucket numbers of each vector, in all tables; for queries, those to visit."""
        lines, shifts = directions(size, tables, hashes)
        spread = np.random.default_rng(9).integers(1, 1 << 62, hashes) | 1
        for frame in frames:
            place = _unit(frame["embedding"]) @ lines / width + shifts
            for t in range(tables if len(frame) else 0):
                own = place[:, t * hashes : (t + 1) * hashes]
                slot = np.floor(own).astype(np.int64)[:, None, :]
                slot = slot + probes(own, n_probes) if ask else slot
                with np.errstate(over="ignore"):
                    bucket = (slot * spread).sum(axis=2) * np.int64(64) + t
                many = bucket.shape[1]
                yield pd.DataFrame({"id": np.repeat(frame["id"].to_numpy(), many), "bucket": bucket.ravel()})

    ids = "id bigint, bucket bigint"
    held = classes.select("id", "embedding").mapInPandas(lambda x: keys(x, False), ids)
    asked = classes.where("_asks").select("id", "embedding").mapInPandas(lambda x: keys(x, True), ids)
    # Large buckets are cut into parts of bounded size; queries visit all parts.
    parts = write_table(held.groupBy("bucket").agg(F.ceil(F.count("id") / bucket_rows).cast("int").alias("parts")), spark, "buckets")
    vector = classes.select("id", "embedding")
    rows = held.join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")).join(vector, "id")
    visits = asked.join(parts, "bucket").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).join(vector, "id")

    def compare(found: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
        """The k + 1 best rows of one part of a bucket for each query that visits it."""
        out = []
        if len(found) and len(asks):
            v, own = _unit(found["embedding"]), found["id"].to_numpy()
            most = min(k + 1, len(own))
            for start in range(0, len(asks), 512):
                some = asks.iloc[start : start + 512]
                q = _unit(some["embedding"])
                best = _first(q @ v.T, own, most).ravel()
                q = np.repeat(q, most, axis=0)
                out.append(pd.DataFrame({"query": np.repeat(some["id"].to_numpy(), most), "id": own[best], "score": np.einsum("ij,ij->i", q, v[best])}))
        return pd.concat(out) if out else pd.DataFrame({"query": [], "id": [], "score": []})

    near = (
        rows.select("bucket", "part", "id", "embedding")
        .groupBy("bucket", "part")
        .cogroup(visits.select("bucket", "part", "id", "embedding").groupBy("bucket", "part"))
        .applyInPandas(compare, "query bigint, id bigint, score double")
        .groupBy("query", "id")
        .agg(F.max("score").alias("score"))
    )
    best = Window.partitionBy("query").orderBy(F.round("score", DIGITS).desc(), "id")
    near = near.withColumn("_n", F.row_number().over(best)).where(f"_n <= {k + 1}").drop("_n")
    found = near.join(classes.select("id", "members"), "id").select("query", "score", F.explode("members").alias("vec_id"))
    ask = plain.where("_asks").select(F.col("vec_id").alias("query_id"), "embedding")
    ask = ask.join(classes.where("_asks").select(F.col("id").alias("query"), "embedding"), "embedding").drop("embedding")
    rank = Window.partitionBy("query_id").orderBy(F.round("score", DIGITS).desc(), "vec_id")
    return (
        ask.join(found, "query").where("query_id <> vec_id").withColumn("rank", F.row_number().over(rank)).where(f"rank <= {k}")
        .select("query_id", "rank", "vec_id", "score")
    )
