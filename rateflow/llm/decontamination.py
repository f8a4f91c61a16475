"""Finds benchmark passages, exact or slightly edited, inside documents.

A passage of m characters that reappears with at most k edits keeps at least
m - q + 1 - kq of its q-grams, all on neighbouring diagonals (document position
minus passage position).  So the q-grams that a document shares with a passage
are counted in overlapping diagonal bands, and only bands that reach the bound
are aligned, within the band.  Nothing that meets the edit budget is missed.

Texts are compared in lower case, with every run of white space and ASCII
punctuation as one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.llm.batches import LOWER, add_columns, chunks, utf8
from rateflow.session import checkpoint

#: Length of the shared character sequences that are counted.
Q = 10

#: Edits allowed for each character of a passage.
EDIT_SHARE = 0.07

#: Longer benchmark items are searched for in overlapping passages of this length.
PASSAGE = 400

#: Characters from the start of one passage to the next: the edits allowed in one.
STEP = int(PASSAGE * EDIT_SHARE)

#: Benchmark text sent to the tasks at once.
BLOCK_BYTES = 4_000_000

_FOLD = LOWER.copy()
_FOLD[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


@dataclass(frozen=True)
class Passages:
    """Benchmark passages with an index of their q-grams."""

    item: np.ndarray  # position of each passage's benchmark item
    texts: list[np.ndarray]
    edits: np.ndarray  # budget of each passage
    least: np.ndarray  # q-grams that a match within the budget must share
    band: np.ndarray  # diagonals in half a band, a power of two above the budget
    grams: np.ndarray  # sorted distinct q-gram hashes ...
    first: np.ndarray  # ... where the occurrences of each begin in the next two
    passage: np.ndarray
    position: np.ndarray


def fold(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts in the form in which they are compared, and their new offsets."""
    folded = _FOLD[data]
    blank = folded == 0x20
    keep = np.ones(len(data), bool)
    keep[1:] = ~(blank[1:] & blank[:-1])
    starts = at[:-1][at[:-1] < len(data)]
    keep[starts] = ~blank[starts]  # no text begins with a space
    return folded[keep], np.concatenate(([0], np.cumsum(keep)))[at]


def _hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the q-gram at every position, from two overlapping eight-byte words."""
    if len(text) < Q:
        return np.zeros(0, np.uint64)
    text = np.ascontiguousarray(text)
    word = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    n = len(text) - Q + 1
    h = word[:n] * np.uint64(0x9E3779B97F4A7C15)
    h ^= word[Q - 8 : Q - 8 + n] * np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> np.uint64(32))


def index(items: list[str | None]) -> Passages:
    """Cut benchmark texts into passages and index them; texts under q characters take no part."""
    of, texts = [], []
    for k, item in enumerate(items):
        data, _ = fold(*utf8(pa.array([item], pa.string())))
        data = data[:-1] if len(data) and data[-1] == 0x20 else data
        ends = [*range(PASSAGE, len(data), STEP), len(data)]
        for end in ends if len(data) >= Q else []:
            of.append(k)
            texts.append(data[max(0, end - PASSAGE) : end])
    size = np.array([len(t) for t in texts], np.int64)
    edits = np.minimum((size * EDIT_SHARE).astype(np.int64), np.maximum(size - Q, 0) // Q)
    hashed = [_hashes(t) for t in texts]
    every = np.concatenate([np.zeros(0, np.uint64), *hashed])
    order = np.argsort(every, kind="stable")
    grams, first = np.unique(every[order], return_index=True)
    where = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])[order]
    return Passages(
        np.array(of, np.int64), texts, edits, size - Q + 1 - edits * Q, 1 << np.array([int(e).bit_length() for e in edits], np.int64),
        grams, np.append(first, len(every)),
        where([np.full(len(h), k) for k, h in enumerate(hashed)]), where([np.arange(len(h)) for h in hashed]),
    )


def _align(passages: list[np.ndarray], regions: np.ndarray) -> np.ndarray:
    """Fewest edits that turn each passage into some part of its region, staying in the region's band.

    Row r of ``regions`` holds the document's bytes from the band's first
    diagonal on; zeros stand for places outside the document.
    """
    longest = max(map(len, passages))
    size = np.array([len(p) for p in passages])
    wanted = np.zeros((len(passages), longest), np.uint8)
    for k, p in enumerate(passages):
        wanted[k, : len(p)] = p
    width = regions.shape[1] - longest
    step = np.arange(width, dtype=np.int32)
    cost = np.zeros((len(passages), width), np.int32)
    best = np.zeros(len(passages), np.int64)
    for i in range(longest):
        new = cost + (regions[:, i : i + width] != wanted[:, i : i + 1])
        new[:, :-1] = np.minimum(new[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(new - step, axis=1) + step
        done = size == i + 1
        if done.any():
            best[done] = cost[done].min(axis=1)
    return best


def search(data: np.ndarray, at: np.ndarray, known: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, item, edits) of every benchmark item found in the given texts, fewest edits each."""
    none = (np.zeros(0, np.int64),) * 3
    if not len(known.grams):
        return none
    text, at = fold(data, at)
    h = _hashes(text)
    size = max(16, min(24, len(known.grams).bit_length() + 4))
    shift = np.uint64(64 - size)
    seen = np.zeros(1 << size, bool)
    seen[known.grams >> shift] = True
    hit = np.flatnonzero(seen[h >> shift])
    gram = np.minimum(np.searchsorted(known.grams, h[hit]), len(known.grams) - 1)
    doc = np.searchsorted(at, hit, side="right") - 1
    real = (known.grams[gram] == h[hit]) & (hit + Q <= at[doc + 1])
    hit, gram, doc = hit[real], gram[real], doc[real]
    times = known.first[gram + 1] - known.first[gram]
    found = []
    # Bands never cross texts, so texts are taken a few at a time to bound memory.
    done = np.concatenate(([0], np.cumsum(times)))
    start = 0
    while start < len(hit):
        stop = int(np.searchsorted(done, done[start] + 2_000_000, side="right")) - 1
        stop = int(np.searchsorted(doc, doc[max(stop, start + 1) - 1], side="right"))
        part = slice(start, stop)
        n = times[part]
        each = np.repeat(np.arange(stop - start), n)
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        occurrence = known.first[gram[part]][each] + inside
        passage = known.passage[occurrence]
        diagonal = hit[part][each] - at[doc[part]][each] - known.position[occurrence] + PASSAGE
        band = diagonal // known.band[passage]
        # The band takes as few bits as it needs, plus one for the band before the first.
        bits = int(band.max(initial=0) + 1).bit_length()
        key = (doc[part][each] * len(known.texts) + passage) << bits | (band + 1)
        # A band and the one before it overlap by half, so each hit counts in both.
        keys, count = np.unique(np.concatenate((key, key - 1)), return_counts=True)
        passage = (keys >> bits) % len(known.texts)
        full = count >= known.least[passage]
        found.append((keys[full] >> bits, (keys[full] & (1 << bits) - 1) - 1))
        start = stop
    if not found:
        return none
    pair, band = (np.concatenate(x) for x in zip(*found, strict=True))
    doc, passage = pair // len(known.texts), pair % len(known.texts)
    edits = np.full(len(pair), 1 << 30)
    order = np.lexsort((passage, known.band[passage]))
    for width in np.unique(known.band[passage]):
        group = order[known.band[passage[order]] == width]
        for some in np.array_split(group, -(-len(group) // 256)):
            texts = [known.texts[p] for p in passage[some]]
            low = at[doc[some]] + band[some] * width - PASSAGE
            place = low[:, None] + np.arange(max(map(len, texts)) + 2 * width)
            inside = (place >= at[doc[some]][:, None]) & (place < at[doc[some] + 1][:, None])
            regions = np.where(inside, text[np.clip(place, 0, len(text) - 1)], 0)
            edits[some] = _align(texts, regions.astype(np.uint8))
    good = edits <= known.edits[passage]
    doc, item, edits = doc[good], known.item[passage[good]], edits[good]
    order = np.lexsort((edits, item, doc))
    doc, item, edits = doc[order], item[order], edits[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1])
    return doc[new], item[new], edits[new]


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[tuple[list, Passages, bool]]:
    """Item ids and index of the benchmark, block by block, and whether it is the only one; each block's size is bounded."""
    items = benchmark.where("text is not null").select("item_id", "text")
    own = F.octet_length("text").cast("long")
    indexed = F.when(own > PASSAGE, own * (PASSAGE // STEP)).otherwise(own)  # passages of long items overlap
    size = items.agg(F.sum(indexed)).first()[0] or 0
    n = -(-size // block_bytes)
    for k in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).orderBy("item_id").collect()
        yield [r.item_id for r in rows], index([r.text for r in rows]), n == 1


def matches(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """doc_id, item_id and edits for every benchmark item found in a document.

    A document matches if it holds the whole item, or a whole passage of a
    long one, with at most the budgeted edits.  Null and empty texts match
    nothing; an item that the benchmark repeats is reported once for each row.
    """

    def finder(ids: list, known: Passages):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in chunks(batch, "text"):
                    doc, item, edits = search(*utf8(part.column("text")), known)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(pa.array(doc)), pa.array([ids[k] for k in item], pa.int64()), pa.array(edits, pa.int64())],
                        ["doc_id", "item_id", "edits"],
                    )

        return run

    schema = "doc_id bigint, item_id bigint, edits bigint"
    texts = docs.select("doc_id", "text")
    found = []
    for ids, known, alone in _blocks(benchmark, block_bytes):
        part = texts.mapInArrow(finder(ids, known), schema)
        found.append(part if alone else checkpoint(part))  # one of several is done with before the next is indexed
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], schema)


def without_matches(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; no row is moved between tasks."""

    def clean(known: Passages):
        def compute(part: pa.RecordBatch) -> list:
            kept = np.ones(part.num_rows, bool)
            kept[search(*utf8(part.column("text")), known)[0]] = False
            return [pa.array(kept)]

        return compute

    for _, known, alone in _blocks(benchmark, block_bytes):
        docs = add_columns(docs, "text", "_kept boolean", clean(known), keep_if="_kept")
        docs = docs if alone else checkpoint(docs)  # the driver holds one block's index at a time
    return docs
