"""Near-duplicates by SimHash fingerprints that differ in few bits.

Comparing all fingerprints is out of the question, so each is mapped to the
number of set bits in its 32 two-bit segments.  The Manhattan distance of two
such vectors never exceeds the number of differing bits.  Vectors within
distance d agree wholly on all but d of their blocks, which gives a grid: one
cell per choice of blocks.  Fingerprints that share a cell are compared by the
Manhattan bound first and then bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateflow.llm.batches import LOWER, add_columns, utf8
from rateflow.llm.components import components
from rateflow.session import write_table

SEED = 42

#: The low bit of each two-bit segment, as a signed 64-bit number.
_LOW_BITS = 0x5555555555555555

#: Cells with more fingerprints than this are linked by shared neighbours.
DENSE_CELL = 500


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The unsigned 64-bit fingerprint of a UTF-8 text.

    A bit is one if it is set in over half the hashes of the text's word
    shingles, repeats included.  Shorter texts are one shingle; a text without
    words has fingerprint zero.
    """
    found = text.translate(LOWER.tobytes()).split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    n = max(1, len(found) - shingle + 1)
    starts = np.concatenate(([0], ends[: n - 1] + 1)).tolist()
    stops = ends[-n:].tolist()
    hashed = xxhash.xxh64_intdigest
    h = np.array([hashed(joined[a:b], SEED) for a, b in zip(starts, stops, strict=True)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65_536):  # bounded memory for very long texts
        part = h[at : at + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with its text replaced by fingerprint, a signed 64-bit number (null text: zero)."""

    def compute(part: pa.RecordBatch) -> list:
        data, at = utf8(part.column("text"))
        whole = data.tobytes()
        found = [fingerprint(whole[a:b], shingle) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
        return [np.array(found, np.uint64).view(np.int64)]

    return add_columns(docs, "text", "fingerprint bigint", compute).drop("text")


def _counts(value: Column) -> Column:
    """The number of set bits of each two-bit segment, in the segment's own place."""
    high, low = F.shiftrightunsigned(value, 1), F.lit(_LOW_BITS)
    two = F.shiftleft(value.bitwiseAND(high).bitwiseAND(low), 1)
    return value.bitwiseXOR(high).bitwiseAND(low).bitwiseOR(two)


def _manhattan(a: Column, b: Column) -> Column:
    """Manhattan distance of two vectors packed by :func:`_counts`, whose fields are 0, 1 or 2."""
    x = a.bitwiseXOR(b)
    high = F.shiftrightunsigned(x, 1)
    return F.bit_count(x.bitwiseAND(F.lit(_LOW_BITS))) + 2 * F.bit_count(
        high.bitwiseAND(F.bitwise_not(x)).bitwiseAND(F.lit(_LOW_BITS))
    )


def _cells(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Rows (choice, cell, a): the grid cells of each fingerprint."""
    blocks = np.array_split(np.arange(32), max_bits + 3)
    keys = []
    for k, chosen in enumerate(combinations(blocks, 3)):
        mask = sum(3 << (2 * int(i)) for i in np.concatenate(chosen))
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(k).alias("choice"), _counts(F.col("fingerprint")).bitwiseAND(F.lit(signed)).alias("cell")))
    return distinct.select(F.explode(F.array(*keys)).alias("_k"), F.col("fingerprint").alias("a")).select("_k.*", "a")


def near_pairs(distinct: DataFrame, max_bits: int = 2, dense: int = DENSE_CELL) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``max_bits`` apart (0 to 2).

    In cells of up to ``dense`` members every pair is verified.  Members of
    larger cells list the values one bit away instead: two fingerprints at most
    two bits apart share such a value, and linking all who share one to the
    smallest of them is exact, connects the same groups and needs no pairs.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    cells = _cells(distinct, max_bits)
    shared = cells.groupBy("choice", "cell").agg(F.count("a").alias("_n")).where("_n > 1")
    members = cells.join(shared, ["choice", "cell"])
    small = members.where(F.col("_n") <= dense).drop("_n")
    other = small.withColumnRenamed("a", "b")
    pairs = small.join(other, ["choice", "cell"]).where(
        (F.col("a") < F.col("b"))
        & (_manhattan(_counts(F.col("a")), _counts(F.col("b"))) <= max_bits)
        & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    )
    crowd = members.where(F.col("_n") > dense).select("a").distinct()
    bits = [1 << i if i < 63 else -(1 << 63) for i in range(64)] if max_bits == 2 else []
    around = crowd.select("a", F.explode(F.array(F.col("a"), *(F.col("a").bitwiseXOR(F.lit(b)) for b in bits))).alias("near"))
    if max_bits == 1:  # the neighbour itself is the shared value
        flips = [F.col("a").bitwiseXOR(F.lit(1 << i if i < 63 else -(1 << 63))) for i in range(64)]
        around = crowd.select("a", F.explode(F.array(*flips)).alias("b")).join(crowd.withColumnRenamed("a", "b"), "b")
        return pairs.select("a", "b").unionByName(around.select("a", "b"))
    centre = around.groupBy("near").agg(F.min("a").alias("b"))
    return pairs.select("a", "b").unionByName(around.join(centre, "near").where("a <> b").select("a", "b"))


def _groups(found: DataFrame, max_bits: int) -> DataFrame:
    """The group of every distinct fingerprint: fingerprint, root (a fingerprint of the group), component_id."""
    distinct = found.groupBy("fingerprint").agg(F.min("doc_id").alias("_first"))
    linked = components(near_pairs(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    first = rooted.groupBy("root").agg(F.min("_first").alias("component_id"))
    return rooted.select("fingerprint", "root").join(first, "root")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint (signed) and component_id for every row of ``docs``.

    component_id is the smallest doc_id whose fingerprint can be reached by
    links of at most ``max_bits`` differing bits, the row's own included.
    Texts without words (null and empty ones too) share fingerprint zero.
    """
    found = write_table(fingerprints(docs.select("doc_id", "text"), shingle), docs.sparkSession, "fingerprints")
    return found.join(_groups(found, max_bits), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that with the smallest doc_id.

    Where a doc_id is null or occurs on several rows, each row still counts by
    its own text: null ids come last, and among rows with one id the smallest in
    order of their columns stays, so reruns agree.
    """
    spark = docs.sparkSession
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").limit(1).count() == 0:
        groups = write_table(near_duplicates(docs, shingle, max_bits), spark, "groups")
        others = groups.where("doc_id <> component_id").select("doc_id")
        # Texts are shuffled once and never sorted, whatever the number of ids.
        return docs.join(others.hint("shuffle_hash"), "doc_id", "left_anti")
    # No id tells the rows apart, so the texts travel with their fingerprints.
    marked = docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "text")
    found = write_table(fingerprints(marked, shingle), spark, "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("_first")
    kept = found.join(_groups(found, max_bits), "fingerprint").groupBy("root").agg(first)
    return kept.select("_first._row.*")
