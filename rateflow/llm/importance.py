"""Draws the documents that look most like a target text, by importance resampling.

A document's weight adds up how much likelier each of its word runs is in the
target than in the corpus; runs are counted in hash buckets.  Random Gumbel noise
turns the highest scores into a draw without replacement.

Most text consists of few words.  The corpus's most frequent words and word
pairs, the head, travel to every task with their hash already worked out; every
other run is hashed where it occurs.  Both ways give the same bucket, so the
counts are exact and the head's size changes only the speed.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rateflow.llm.batches import chunks
from rateflow.operators.ranking import global_position
from rateflow.session import write_table

#: ASCII letters and digits, and all bytes of other characters.
WORD = rb"[0-9a-z\x80-\xff]+"

#: Words, and pairs of them, in the head at most; longer ones than this many bytes stay out.
HEAD = 20_000
HEAD_BYTES = 64

#: Distinct words or pairs a task holds before it forgets the rare ones.
GATHERED = 200_000


class _States(dict):
    """The CRC-32 of each word: looked up for the head, computed for the tail."""

    def __missing__(self, word: bytes) -> int:
        return zlib.crc32(word)


class _Runs(dict):
    """The CRC-32 of each longer run, given as a tuple of words; the tail continues from its first word's state."""

    def __init__(self, head: dict, states: _States):
        super().__init__(head)
        self.states = states

    def __missing__(self, run: tuple[bytes, ...]) -> int:
        return zlib.crc32(b" " + b" ".join(run[1:]), self.states[run[0]])


def words(text: str | None) -> list[bytes]:
    """The words of a text, A-Z lower-cased, in UTF-8."""
    return re.findall(WORD, text.encode().lower()) if text else []


def runs(found: list[bytes], length: int) -> Iterator[tuple[bytes, ...]]:
    """All runs of ``length`` consecutive words."""
    return zip(*(found[k:] for k in range(length)))


def head(docs: DataFrame, longest: int, size: int = HEAD, text: str = "text") -> tuple[dict, dict]:
    """The words that make up at least one in ``size`` of all words, with their CRC-32, and longer runs of them likewise.

    There can be no more than ``size`` of each length, so that many come to the
    driver at most.  A run that frequent is so in one task at least, and tasks
    pass on no others.  Runs count only if all their words are in the head.
    """

    def frequent(length: int, known: dict) -> list[bytes]:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found, total = Counter(), 0
            for batch in batches:
                for value in batch.column(0):
                    here = words(value.as_py())
                    total += max(len(here) - length + 1, 0)
                    found.update(here if length == 1 else (b" ".join(r) for r in runs(here, length) if all(w in known for w in r)))
                    if len(found) > GATHERED:  # what has been rare so far starts anew
                        found = Counter({r: n for r, n in found.items() if n * size >= total})
            kept = [(r, n) for r, n in found.items() if n * size >= total and len(r) <= HEAD_BYTES * length]
            columns = [pa.array([None, *(r for r, _ in kept)], pa.binary()), pa.array([total, *(n for _, n in kept)], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["run", "n"])  # the null run holds the total

        counts = write_table(docs.select(text).mapInArrow(count, "run binary, n long"), docs.sparkSession, "frequent-runs")
        total = counts.where("run is null").agg(F.sum("n")).first()[0] or 0
        top = counts.where("run is not null").groupBy("run").agg(F.sum("n").alias("n")).where(F.col("n") * size >= total)
        return [bytes(r.run) for r in top.collect()]

    states = {w: zlib.crc32(w) for w in frequent(1, {})}
    longer = {tuple(r.split(b" ")): zlib.crc32(r) for length in range(2, longest + 1) for r in frequent(length, states)}
    return states, longer


def _bucketer(known: tuple[dict, dict], longest: int, buckets: int):
    """A function from a text to its word count and the bucket of each of its runs."""
    states = _States(known[0])
    longer = _Runs(known[1], states)

    def run(text: str | None) -> tuple[int, np.ndarray]:
        found = words(text)
        hashes = list(map(states.__getitem__, found))
        for length in range(2, longest + 1):
            hashes.extend(map(longer.__getitem__, runs(found, length)))
        return len(found), np.array(hashes, np.int64) % buckets

    return run


def bucket_counts(docs: DataFrame, known: tuple[dict, dict], longest: int, buckets: int, text: str = "text") -> np.ndarray:
    """How many runs of all texts fall into each bucket: one row per bucket comes to the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucketed, total = _bucketer(known, longest, buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(bucketed(value.as_py())[1], minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in docs.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier each bucket is in the target: thousandths of the natural log ratio, rounded down."""
    s, t, b = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.floor(1000 * np.log((target + 1.0) * (s + b) / ((corpus + 1.0) * (t + b)))).astype(np.int64)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 2,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, the likeliest in ``target`` first.

    Features are all runs of 1 to ``longest`` words.  Columns: doc_id; n_features,
    repeats counted; weight, the sum of their gains; score, weight plus noise
    that depends on ``seed`` and doc_id alone; rank from 1 in order of score
    (ties: the smaller doc_id), null if not drawn.  One row per document.

    Null and empty texts have no features and weight 0.  Rows that share a
    doc_id are scored and ranked each by itself; a null doc_id comes last among
    ties.  An empty target leaves the weights to the corpus alone.  Only the
    columns doc_id and text are read.
    """
    spark = docs.sparkSession
    known = head(docs, longest)
    gain = gains(bucket_counts(docs, known, longest, buckets), bucket_counts(target, known, longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucketed = _bucketer(known, longest, buckets)
        for batch in batches:
            for part in chunks(batch, "text"):
                found = [bucketed(value.as_py()) for value in part.column(1)]
                columns = [[n for n, _ in found], [len(at) for _, at in found], [int(gain[at].sum()) for _, at in found]]
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", "_words", "n_features", "weight"])

    rows = docs.select("doc_id", "text")
    schema = T.StructType([rows.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in ("_words", "n_features", "weight"))])
    h = F.conv(F.left(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), F.lit(8)), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((h.cast("double") + 0.5) / 4294967296.0)))
    weighed = write_table(rows.mapInArrow(weigh, schema).withColumn("score", F.col("weight") + noise), spark, "importance")
    takes_part = F.col("_words") >= least_words
    drawn = weighed.where(takes_part).count() * percent // 100
    # Those that take part come first, so their positions are their ranks.
    order = [takes_part.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    placed = global_position(weighed, order, "_position", "long")
    rank = F.when(takes_part & (F.col("_position") <= drawn), F.col("_position")).alias("rank")
    return placed.select("doc_id", "n_features", "weight", "score", rank)
