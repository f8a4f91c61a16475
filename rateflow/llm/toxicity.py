"""Toxicity scores from a sparse linear model over hashed word patterns.

The model is a logistic regression trained with the follow-the-regularised-
leader rule: each coordinate has its own learning rate, and an L1 term keeps
most weights at exactly zero.  What is left (some hundred weights) is
sent to every task.  Features are single words, pairs of neighbours and pairs
with one word between them, each counted once per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.llm.batches import add_columns, chunks, mix, utf8, words

#: Letters, digits and every non-ASCII byte belong to words; the rest separates them.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed features with weights other than zero, in ascending order, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def _features(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts and, for each, its text's position."""
    h, first = words(data, at, SEPARATORS)
    of = np.repeat(np.arange(len(at) - 1), np.diff(first))
    found, owner = [h], [of]
    for gap, factor in ((1, 0xD6E8FEB86659FD93), (2, 0xA0761D6478BD642F)):
        same = of[gap:] == of[:-gap]
        found.append(mix(h[:-gap] * np.uint64(factor) + h[gap:])[same])
        owner.append(of[gap:][same])
    return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owner)


def fit(
    examples: list[tuple[np.ndarray, int]], alpha: float = 1.0, beta: float = 1.0, l1: float = 8.0, l2: float = 1.0, epochs: int = 3
) -> ToxicityModel:
    """Train on (distinct feature numbers, label) pairs; without pairs every score is 0.5."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(i):
        w = (np.sign(z[i]) * l1 - z[i]) / ((beta + np.sqrt(n[i])) / alpha + l2)
        return np.where(np.abs(z[i]) > l1, w, 0.0)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for k in order.permutation(len(examples)):
            i, label = examples[k]
            i = np.append(i, 1 << BITS)  # the intercept
            w = weights(i)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            rate = (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha
            z[i] += g - rate * w
            n[i] += g * g
    w = weights(slice(None))
    kept = np.flatnonzero(w[:-1])
    return ToxicityModel(kept, w[kept], float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, max_examples: int = 12_000) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` labelled texts, chosen by a hash of their ids.

    ``labels`` has doc_id and toxic (0 or 1); rows with a null in either are
    left out.  The bound keeps training a matter of seconds and its examples
    within some tens of megabytes; scoring has no bound.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                found, of = _features(*utf8(part.column("text")))
                key = np.unique((of << BITS) | found)
                cut = np.searchsorted(key, np.arange(part.num_rows + 1) << BITS)
                ids = (key & ((1 << BITS) - 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("_toxic"), pa.ListArray.from_arrays(cut.astype(np.int32), ids)],
                    ["doc_id", "toxic", "features"],
                )

    # max_examples narrow rows at most: the bound of this broadcast.
    joined = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = joined.select("doc_id", F.col("_toxic").cast("int").alias("_toxic"), "text").mapInArrow(
        examples, "doc_id bigint, toxic int, features array<int>"
    ).toArrow().sort_by("doc_id")
    lists = [np.asarray(x.values) for x in rows["features"]]
    return fit(list(zip(lists, rows["toxic"].to_pylist(), strict=True)))


def score(docs: DataFrame, model: ToxicityModel, keep_below: float | None = None) -> DataFrame:
    """``docs`` with column score: the probability, 0 to 1, that a text is toxic.

    Null and empty texts get the score of a text without known features.  With
    ``keep_below``, only rows scoring less are returned, and no score.
    """

    def compute(part: pa.RecordBatch) -> list:
        found, of = _features(*utf8(part.column("text")))
        known = np.zeros(1 << BITS, np.float32)
        known[model.features] = 1
        hit = known[found] > 0
        key = np.unique((of[hit] << BITS) | found[hit])
        w = model.weights[np.searchsorted(model.features, key & ((1 << BITS) - 1))]
        total = np.bincount(key >> BITS, weights=w, minlength=part.num_rows) + model.intercept
        p = 1 / (1 + np.exp(-np.clip(total, -35, 35)))
        return [p if keep_below is None else pa.array(p < keep_below)]

    if keep_below is None:
        return add_columns(docs, "text", "score double", compute)
    return add_columns(docs, "text", "_kept boolean", compute, keep_if="_kept")
