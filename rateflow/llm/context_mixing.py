"""A byte-level language model that mixes bit predictors, beside a word-count baseline.

Each byte is predicted as eight binary decisions.  For every decision, one
predictor per context length (one to five bytes) looks up how often either bit
followed.  The counts are a table that grows with the corpus, dealt out by
context, so every context keeps its own.  A logistic mixer adds the predictors'
opinions with weights chosen by how much is known about the context; a last
table corrects the mixed probability towards what was observed.  Both are fitted
to all training texts and frozen before scoring, so a text's score depends on
nothing but the text and the corpus.

The model reads a text as lower-case words with one space between them and an
end mark, the same events that the baseline predicts word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.llm.batches import LOWER, WHITE_SPACE, chunks, per_text, utf8, words
from rateflow.session import write_table

ORDERS = 5
GATES = 4 * (ORDERS + 1)
END = 0x0A

#: Words whose counts are sent to every task; the counts of rarer ones are joined.
FREQUENT_WORDS = 300_000

#: The same for the grams of the texts to be scored.
FREQUENT_GRAMS = 2_000_000

_LOG10 = float(np.log(10))
_SYMBOL = np.uint64(8 * ORDERS)
_BEFORE = np.uint64((1 << 8 * ORDERS) - 1)


def grams(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each predicted byte with the five before it, as one number, and where each text's begin.

    The earliest byte is the lowest.  Before a text stand end marks.
    """
    low, blank = LOWER[data], WHITE_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    keep = ~blank
    keep[:-1] |= ~blank[1:] & ~edge[1:-1]  # the last white space before a word
    low, at = low[keep], np.concatenate(([0], np.cumsum(keep)))[at]
    low[WHITE_SPACE[low]] = 0x20
    keep = np.ones(len(low), bool)
    starts = at[:-1][at[:-1] < at[1:]]
    keep[starts] = low[starts] != 0x20
    low, at = low[keep], np.concatenate(([0], np.cumsum(keep)))[at]
    n = len(at) - 1
    line = np.full(len(low) + (ORDERS + 1) * n + 8, END, np.uint8)
    line[np.arange(len(low)) + np.repeat((ORDERS + 1) * np.arange(n) + ORDERS, np.diff(at))] = low
    word = np.ndarray(len(line) - 7, "<u8", line, strides=(1,))
    first = at + np.arange(n + 1)
    here = np.arange(first[-1]) + np.repeat(ORDERS * np.arange(n), np.diff(first))
    return word[here] & np.uint64((1 << 8 * (ORDERS + 1)) - 1), first


@dataclass
class Followers:
    """How often each byte followed each context of one length: sorted numbers of both, and running totals."""

    length: int
    keys: np.ndarray
    total: np.ndarray

    @classmethod
    def of(cls, gram: np.ndarray, n: np.ndarray, length: int) -> Followers:
        keys, back = np.unique(_context(gram, length) | gram >> _SYMBOL, return_inverse=True)
        return cls(length, keys, np.concatenate(([0.0], np.cumsum(np.bincount(back, n, len(keys))))))


def _context(gram: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` bytes before the predicted one, the last one highest, and room for a byte."""
    return (gram & _BEFORE) >> np.uint64(8 * (ORDERS - length)) << np.uint64(8)


def decisions(gram: np.ndarray, followers: list[Followers]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each of the eight bits: the bit, and how often a zero and a one followed each context."""
    symbol = gram >> _SYMBOL
    own = [_context(gram, f.length) for f in followers]
    low = [np.searchsorted(f.keys, c) for f, c in zip(followers, own, strict=True)]
    high = [np.searchsorted(f.keys, c + np.uint64(256)) for f, c in zip(followers, own, strict=True)]
    for b in range(8):
        bit = (symbol >> np.uint64(7 - b) & np.uint64(1)).astype(np.int64)
        half = (symbol >> np.uint64(7 - b) | np.uint64(1)) << np.uint64(7 - b)  # the first byte with a one here
        zeros, ones = np.empty((2, len(gram), len(followers)))
        for k, f in enumerate(followers):
            middle = np.searchsorted(f.keys, own[k] + half)
            zeros[:, k] = f.total[middle] - f.total[low[k]]
            ones[:, k] = f.total[high[k]] - f.total[middle]
            low[k], high[k] = np.where(bit == 1, middle, low[k]), np.where(bit == 1, high[k], middle)
        yield bit, zeros, ones


@dataclass
class Mixer:
    """Weights for the predictors' opinions, and corrections of what they add up to."""

    weights: np.ndarray  # by what is known about the context, then context length
    seen: np.ndarray  # by bit number and mixed probability: how often, ...
    hits: np.ndarray  # ... and how often the bit was one

    @staticmethod
    def _opinions(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each predictor's log odds, and the number of the weights to mix them with."""
        total = zeros + ones
        top = np.where(total.any(axis=1), ORDERS - np.argmax(total[:, ::-1] > 0, axis=1), 0)
        sure = np.take_along_axis(total, np.maximum(top - 1, 0)[:, None], 1)[:, 0]
        return np.log((ones + 0.05) / (zeros + 0.05)), top * 4 + np.minimum(np.log2(sure + 1).astype(np.int64) // 2, 3)

    def _mixed(self, x: np.ndarray, gate: np.ndarray, b: int) -> tuple[np.ndarray, np.ndarray]:
        """The mixed probability of a one, and its place among the corrections."""
        odds = np.clip((x * self.weights[gate]).sum(axis=1), -12, 12)
        return 1 / (1 + np.exp(-odds)), b * 48 + np.clip(((odds + 12) * 2).astype(np.int64), 0, 47)

    def evidence(self, gram: np.ndarray, n: np.ndarray, followers: list[Followers]) -> np.ndarray:
        """What counted grams say about the mixer; the sums over all grams are what it learns from.

        For each set of weights the loss, its slope and its curvature, then the
        corrections.  Each occurrence is judged by the counts without itself.
        """
        fit, seen = np.zeros((GATES, 1 + ORDERS + ORDERS**2)), np.zeros((2, 8 * 48))
        for b, (bit, zeros, ones) in enumerate(decisions(gram, followers)):
            x, gate = self._opinions(zeros - (1 - bit[:, None]), ones - bit[:, None])
            p, place = self._mixed(x, gate, b)
            slope, bend = n * (p - bit), n * p * (1 - p)
            seen += [np.bincount(place, n, 8 * 48), np.bincount(place, n * bit, 8 * 48)]
            fit[:, 0] -= np.bincount(gate, n * np.log(np.where(bit == 1, p, 1 - p)), GATES)
            for i in range(ORDERS):
                fit[:, 1 + i] += np.bincount(gate, slope * x[:, i], GATES)
                for j in range(i, ORDERS):
                    both = np.bincount(gate, bend * x[:, i] * x[:, j], GATES)
                    fit[:, 1 + ORDERS + i * ORDERS + j] += both
                    if i < j:
                        fit[:, 1 + ORDERS + j * ORDERS + i] += both
        return np.concatenate((fit.ravel(), seen.ravel()))

    def log10(self, gram: np.ndarray, followers: list[Followers]) -> np.ndarray:
        """Log10 probability of each gram's last byte after the others."""
        out = np.zeros(len(gram))
        for b, (bit, zeros, ones) in enumerate(decisions(gram, followers)):
            p, place = self._mixed(*self._opinions(zeros, ones), b)
            p = 0.5 * p + 0.5 * (self.hits[place] + 20 * p) / (self.seen[place] + 20)
            out += np.log(np.where(bit == 1, p, 1 - p)) / _LOG10
        return out


def _by_context(counts: DataFrame) -> DataFrame:
    """``counts`` dealt out and ordered by the last three bytes before the predicted one."""
    context = F.shiftright(F.col("key").bitwiseAND(int(_BEFORE)), 8 * (ORDERS - 3))
    dealt = counts.withColumn("_context", context).repartition("_context").sortWithinPartitions("_context")
    return dealt.select(*counts.columns)


def _whole_contexts(batches: Iterator[pa.RecordBatch], least: int = 50_000) -> Iterator[list[np.ndarray]]:
    """The columns of rows ordered by context, in steps that never part the rows of one three-byte context."""
    held: list[list[np.ndarray]] = []
    size, wanted = 0, least
    for batch in batches:
        held.append([c.to_numpy() for c in batch.columns])
        size += batch.num_rows
        if size >= wanted:
            columns = [np.concatenate(c) for c in zip(*held, strict=True)]
            context = _context(columns[0].view(np.uint64), 3)
            cut = int(np.flatnonzero(context != context[-1])[-1]) + 1 if context[0] != context[-1] else 0
            if cut:
                yield [c[:cut] for c in columns]
            held, size = [[c[cut:] for c in columns]], size - cut
            wanted = max(least, 2 * size)
    if size:
        yield [np.concatenate(c) for c in zip(*held, strict=True)]


@dataclass
class ByteModel:
    """Counts of all grams of the training texts, and the mixer fitted to them."""

    counts: DataFrame  # key, n
    short: list[Followers]  # of contexts of one and two bytes: 2**24 entries at most
    mixer: Mixer

    def values(self, wanted: DataFrame) -> DataFrame:
        """``wanted`` (key, n: distinct grams and any number) with value, the log10 probability of the last byte."""
        mixer, short = self.mixer, self.counts.sparkSession.sparkContext.broadcast(self.short)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for key, n, asked in _whole_contexts(batches):
                gram, known = key.view(np.uint64), n > 0
                followers = short.value + [Followers.of(gram[known], n[known], k) for k in range(3, ORDERS + 1)]
                key, asked = key[~known], asked[~known]
                for at in range(0, len(key), 50_000):
                    part = slice(at, at + 50_000)
                    value = mixer.log10(key[part].view(np.uint64), followers)
                    yield pa.RecordBatch.from_arrays([pa.array(key[part]), pa.array(asked[part]), pa.array(value)], ["key", "n", "value"])

        none = F.lit(0).cast("long")
        both = self.counts.select("key", "n", none.alias("asked")).unionAll(wanted.select("key", none.alias("n"), F.col("n").alias("asked")))
        return _by_context(both).mapInArrow(run, "key bigint, n bigint, value double")

    def log10(self, gram: np.ndarray) -> np.ndarray:
        """Log10 probability of each of a few distinct grams' last byte after the others."""
        asked = self.counts.sparkSession.createDataFrame([(int(g), k) for k, g in enumerate(gram)], "key bigint, n bigint")
        return np.array([r.value for r in sorted(self.values(asked).collect(), key=lambda r: r.n)])


class Lookup:
    """Values of grams, found by a first guess for the most frequent ones and by bisection for the others."""

    def __init__(self, keys: np.ndarray, n: np.ndarray, values: np.ndarray, guess_bits: int = 21):
        order = np.argsort(keys)
        self.keys, self.values = np.append(keys[order], np.uint64(np.iinfo(np.uint64).max)), np.append(values[order], 0.0)
        self.shift, self.guess = np.uint64(64 - guess_bits), np.zeros(1 << guess_bits, np.int32)
        rising = np.argsort(n[order], kind="stable")
        self.guess[self._place(self.keys[rising])] = rising  # of several at one place, the most frequent stays

    def _place(self, gram: np.ndarray) -> np.ndarray:
        return gram * np.uint64(0x9E3779B97F4A7C15) >> self.shift

    def __call__(self, gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each gram's value, and whether it has one here (otherwise 0)."""
        at = self.guess[self._place(gram)]
        other = np.flatnonzero(self.keys[at] != gram)
        at[other] = np.searchsorted(self.keys[:-1], gram[other])
        hit = self.keys[at] == gram
        return np.where(hit, self.values[at], 0.0), hit


def _counted(docs: DataFrame, schema: str, values) -> DataFrame:
    """Distinct 64-bit numbers that ``values`` finds in the texts, with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                key, n = np.unique(values(*utf8(part.column("text"))), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["key", "n"])

    return docs.select("text").mapInArrow(run, schema).groupBy("key").agg(F.sum("n").alias("n"))


def _gram_counts(docs: DataFrame) -> DataFrame:
    return write_table(_counted(docs, "key bigint, n bigint", lambda data, at: grams(data, at)[0]), docs.sparkSession, "grams")


def train(docs: DataFrame, most_steps: int = 12) -> ByteModel:
    """Count every text of ``docs`` and fit the mixer to all that was counted.

    Each step sums the evidence of all grams and moves every set of weights to
    the least of its fitted parabola, or half-way back if the last move made
    it worse, until the loss no longer falls by a ten-thousandth.
    """
    spark, counts = docs.sparkSession, _gram_counts(docs)
    rows = counts.groupBy(F.shiftright("key", 8 * (ORDERS - 2)).alias("key")).agg(F.sum("n").alias("n")).toArrow()
    gram, n = rows["key"].to_numpy().view(np.uint64) << np.uint64(8 * (ORDERS - 2)), rows["n"].to_numpy()
    short = [Followers.of(gram, n, k) for k in (1, 2)]
    shared = spark.sparkContext.broadcast(short)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _whole_contexts(batches):
            yield pa.RecordBatch.from_arrays([pa.array([c], pa.list_(pa.int64())) for c in columns], ["key", "n"])

    packs = write_table(_by_context(counts).mapInArrow(packed, "key array<bigint>, n array<bigint>"), spark, "contexts")

    def evidence(mixer: Mixer) -> tuple[np.ndarray, np.ndarray]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros(GATES * (1 + ORDERS + ORDERS**2) + 2 * 8 * 48)
            for batch in batches:
                for key, n in zip(*batch.columns, strict=True):
                    gram, n = key.values.to_numpy().view(np.uint64), n.values.to_numpy()
                    followers = shared.value + [Followers.of(gram, n, k) for k in range(3, ORDERS + 1)]
                    for at in range(0, len(gram), 50_000):
                        out += mixer.evidence(gram[at : at + 50_000], n[at : at + 50_000], followers)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(out))), pa.array(out)], ["place", "value"])

        out = np.zeros(GATES * (1 + ORDERS + ORDERS**2) + 2 * 8 * 48)
        for r in packs.mapInArrow(run, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value")).collect():
            out[r.place] = r.value
        return out[: -2 * 8 * 48].reshape(GATES, -1), out[-2 * 8 * 48 :].reshape(2, -1)

    start = np.full((GATES, ORDERS), 0.3)
    mixer, best, least = Mixer(start, *np.zeros((2, 8 * 48))), start, np.full(GATES, np.inf)
    move = np.zeros_like(start)
    for _ in range(most_steps):
        fit, (seen, hits) = evidence(mixer)
        loss = fit[:, 0] + ((mixer.weights - start) ** 2).sum(axis=1) / 2  # weights that little is known about stay near the start
        before, better = least.sum(), loss <= least
        best, least = np.where(better[:, None], mixer.weights, best), np.where(better, loss, least)
        mixer = Mixer(mixer.weights, seen, hits)
        if better.all() and before - least.sum() <= 1e-4 * before < np.inf:
            break
        slope = fit[:, 1 : 1 + ORDERS] + mixer.weights - start
        bend = fit[:, 1 + ORDERS :].reshape(GATES, ORDERS, ORDERS) + np.eye(ORDERS)
        move = np.where(better[:, None], -np.linalg.solve(bend, slope[:, :, None])[:, :, 0], move / 2)
        mixer = Mixer(np.round(best + move, 6), seen, hits)
    else:
        mixer = Mixer(best, *evidence(Mixer(best, seen, hits))[1])
    return ByteModel(counts, short, mixer)


def _left(keys: np.ndarray, found: np.ndarray, first: np.ndarray) -> pa.Array:
    """Each text's keys that were not found, ``first`` as :func:`words` returns it."""
    at = np.concatenate(([0], np.cumsum(~found)))[first]
    return pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(keys[~found].view(np.int64)))


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows of ``counts`` with the greatest n, as many as fit; rows with about the same n stay together."""
    size = F.floor(F.log2("n") * 8)
    held, least = 0, 1 << 20
    for row in sorted(counts.groupBy(size.alias("k")).count().collect(), reverse=True):
        held += row["count"]
        if held > most:
            break
        least = row.k
    return counts.where(size >= least)


def score(docs: DataFrame, training: DataFrame, frequent: int = FREQUENT_WORDS, frequent_grams: int = FREQUENT_GRAMS) -> DataFrame:
    """Scores of every text of ``docs`` (doc_id, text) after learning from ``training``.

    Returns doc_id, n_tokens (words and one end), n_known (those that occur in
    the training texts), train_tokens, base_score (the sum of log10((c + 1) /
    (N + V + 1)) over the tokens, from their training counts), score (the mixed
    model's log10 probability of the text) and bits_per_byte.  Null texts are
    scored as empty ones: an end alone.
    """
    spark = docs.sparkSession
    counts = write_table(_counted(training, "key bigint, n bigint", lambda data, at: words(data, at)[0]), spark, "words")
    ends = training.count()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    total, distinct = total + ends, distinct + (ends > 0)
    top = _most_frequent(counts, frequent).toArrow()
    order = np.argsort(top["key"].to_numpy().view(np.uint64))
    known = np.append(top["key"].to_numpy().view(np.uint64)[order], np.uint64(np.iinfo(np.uint64).max))
    worth = np.append(np.log10(top["n"].to_numpy()[order] + 1.0), 0)
    unit = float(np.log10(total + distinct + 1))
    end_worth, end_known = float(np.log10(ends + 1)) - unit, int(ends > 0)
    values = write_table(train(training).values(_gram_counts(docs)), spark, "gram-values")
    common = _most_frequent(values, frequent_grams).toArrow()
    common = (common["key"].to_numpy().view(np.uint64), common["n"].to_numpy(), common["value"].to_numpy())
    shared = spark.sparkContext.broadcast((common, known, worth))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, known, worth = shared.value
        lookup = Lookup(*common)
        for batch in batches:
            for part in chunks(batch, "text", 1_000_000):
                data, at = utf8(part.column("text"))
                h, first = words(data, at)
                place = np.searchsorted(known[:-1], h)
                hit = known[place] == h
                n = np.diff(first)
                base = per_text(np.where(hit, worth[place], 0), first) - unit * n + end_worth
                gram, begins = grams(data, at)
                value, found = lookup(gram)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), pa.array(n + 1), pa.array(per_text(hit, first) + end_known), pa.array(base),
                        pa.array(per_text(value, begins)), pa.array(np.diff(at)), _left(h, hit, first), _left(gram, found, begins),
                    ],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score", "n_bytes", "rare", "rare_grams"],
                )

    schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double, n_bytes bigint, rare array<bigint>, rare_grams array<bigint>"
    scored = docs.select("doc_id", "text").mapInArrow(run, schema).withColumn("_row", F.monotonically_increasing_id())
    scored = write_table(scored, spark, "scores")
    rare = scored.select("_row", F.explode("rare").alias("key")).join(counts, "key")
    more = rare.groupBy("_row").agg(F.sum(F.log10(F.col("n") + 1.0)).alias("_base"), F.count("n").alias("_known"))
    spelt = scored.select("_row", F.explode("rare_grams").alias("key")).join(values, "key").groupBy("_row").agg(F.sum("value").alias("_value"))
    full = F.col("score") + F.coalesce("_value", F.lit(0.0))
    return scored.join(more, "_row", "left").join(spelt, "_row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("_base", F.lit(0.0))).alias("base_score"),
        full.alias("score"),
        (-full * float(np.log2(10)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )
