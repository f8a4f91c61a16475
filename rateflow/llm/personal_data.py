"""Finds and masks personal data: e-mail and IP addresses, card and phone numbers.

Well-formed values are found by their patterns and check digits.  A character
tagger, trained on such values in their surroundings, adds values that are
written another way.  Every kind holds an ``@`` or a digit, so the tagger reads
only the surroundings of those characters, in windows that overlap by half; each
window decides the half in its middle, and spans are joined across windows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.llm import char_tagger
from rateflow.llm.batches import add_columns, chunks, utf8
from rateflow.llm.char_tagger import WINDOW, Weights
from rateflow.llm.spans import Span, apart, digest, finder, joined, touched

KINDS = ("email", "ip", "card", "phone")

_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_NOT_DIGIT = re.compile(r"[^0-9]+")
_MARKED = re.compile(r"[@0-9]")

#: Bytes without which a text holds no personal data.
_MARKS = np.zeros(256, bool)
_MARKS[[ord("@"), *range(ord("0"), ord("9") + 1)]] = True

#: Characters read on either side of an ``@`` or a digit.
AROUND = 24

#: Digits that a span found by the tagger alone must have, unless it holds an ``@``: an IP address has four parts.
LEAST_DIGITS = {"email": 7, "ip": 4, "card": 7, "phone": 7}


def _luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    twice = sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])
    return (twice + sum(map(int, digits[::-2]))) % 10 == 0


def _valid(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in value.split("."))
    digits = _NOT_DIGIT.sub("", value)
    if kind == "card":
        return 16 <= len(digits) <= 19 and _luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def well_formed(text: str) -> list[Span]:
    """Spans by pattern and check, by kind and start; spans of different kinds may overlap."""
    return [
        (kind, m.start(), m.end())
        for kind in KINDS
        if kind != "email" or "@" in text
        for m in _PATTERNS[kind].finditer(text)
        if _valid(kind, m.group())
    ]


def _regions(text: str) -> list[tuple[int, int]]:
    """Stretches around the characters that personal data needs."""
    out: list[tuple[int, int]] = []
    for m in _MARKED.finditer(text):
        if out and m.start() - AROUND <= out[-1][1]:
            out[-1] = (out[-1][0], min(len(text), m.end() + AROUND))
        else:
            out.append((max(0, m.start() - AROUND), min(len(text), m.end() + AROUND)))
    return out


def _tags(spans: list[Span], start: int) -> np.ndarray:
    """Tags of the window at ``start``: 0 outside; 2k + 1 begins kind k and 2k + 2 goes on with it."""
    tags = np.zeros(WINDOW, np.int64)
    for kind, a, b in reversed(spans):
        a, b, k = a - start, b - start, KINDS.index(kind)
        if b > 0 and a < WINDOW:
            tags[max(a, 0) : b] = 2 * k + 2
            if a >= 0:
                tags[a] = 2 * k + 1
    return tags


def _spaced(window: str, tags: list[int]) -> tuple[str, list[int]]:
    """The window with spaces around every dot and ``@`` of its addresses, and its tags."""
    text, tagged = [], []
    for c, tag in zip(window.ljust(WINDOW), tags, strict=True):
        is_spaced = c in ".@" and KINDS[(tag - 1) // 2] in ("email", "ip") if tag else False
        text.append(f" {c} " if is_spaced else c)
        tagged += [tag] * (3 if is_spaced else 1)
    return "".join(text)[:WINDOW], tagged[:WINDOW]


def train(docs: DataFrame, max_windows: int = 4_000) -> Weights | None:
    """Fit the tagger to at most ``max_windows`` windows of the corpus, labelled by the patterns.

    The windows are the distinct ones with the smallest hashes, so reruns agree
    and a line that is copied often counts once.  Those with addresses are also
    learned with spaces inside these, which no pattern finds.  Returns None, a tagger that adds nothing, if no text holds well-formed data.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = utf8(batch.column("text"))
            marked = batch.column("text").filter(pa.array(touched(_MARKS[data], at))).to_pylist()
            texts, tags = [], []
            for text in marked:
                between = finder(well_formed(text))
                for a, b in _regions(text):
                    for start in range(a, b, WINDOW):
                        texts.append(text[start : start + WINDOW])
                        tags.append("".join(map(str, _tags(between(start, start + WINDOW), start))))
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), pa.array(tags, pa.string())], ["window", "tags"])

    found = docs.select("text").mapInArrow(windows, "window string, tags string")
    sample = found.distinct().orderBy(F.xxhash64("window"), "window", "tags").limit(max_windows).collect()
    labelled = [(r.window, [int(t) for t in r.tags]) for r in sample]
    labelled += [more for w, tags in labelled if any(tags) and (more := _spaced(w, tags))[0].rstrip() != w.rstrip()]
    tags = np.array([tags for _, tags in labelled], np.int64)
    if not tags.any():
        return None
    return char_tagger.train([w for w, _ in labelled], tags, 2 * len(KINDS) + 1)


def find(texts: list[str], tagger: Weights | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text its well-formed spans, and those that only the tagger finds (``likely_`` kinds)."""
    base = [well_formed(t) for t in texts]
    if tagger is None:
        return [(spans, []) for spans in base]
    regions, windows = [], []
    for k, text in enumerate(texts):
        for a, b in _regions(text):
            starts = range(a, max(a + 1, b - WINDOW // 2), WINDOW // 2)
            regions.append((k, a, b, len(windows)))
            windows += [text[s : min(b, s + WINDOW)] for s in starts]
    tags = char_tagger.decode(tagger, windows)
    added: list[list[Span]] = [[] for _ in texts]
    quarter = WINDOW // 4
    ends = [first for *_, first in regions[1:]] + [len(windows)] * bool(regions)
    for (k, a, b, first), after in zip(regions, ends, strict=True):
        own = [row[0 if i == 0 else quarter : 3 * quarter if i < after - first - 1 else WINDOW] for i, row in enumerate(tags[first:after])]
        line = np.concatenate(own)[: b - a]
        kind = (line + 1) // 2
        cuts = np.flatnonzero((kind[1:] != kind[:-1]) | (line[1:] % 2 == 1)) + 1
        for s, e in zip([0, *cuts], [*cuts, len(line)], strict=True):
            if tag := int(kind[s]):
                value = texts[k][a + s : a + e]
                s, e, value = s + len(value) - len(value.lstrip()), e - len(value) + len(value.rstrip()), value.strip()
                if "@" in value or len(_NOT_DIGIT.sub("", value)) >= LEAST_DIGITS[KINDS[tag - 1]]:
                    added[k].append((f"likely_{KINDS[tag - 1]}", int(a + s), int(a + e)))
    order = [f"likely_{k}" for k in KINDS]
    return [
        (spans, sorted(apart(more, spans), key=lambda s: (order.index(s[0]), s[1]))) for spans, more in zip(base, added, strict=True)
    ]


def _marked(part: pa.RecordBatch, tagger: Weights | None) -> tuple[np.ndarray, list[str], list]:
    """Positions of the texts that can hold personal data, those texts, and their spans."""
    data, at = utf8(part.column("text"))
    rows = np.flatnonzero(touched(_MARKS[data], at))
    texts = part.column("text").take(pa.array(rows)).to_pylist()
    return rows, texts, find(texts, tagger)


def report(docs: DataFrame, tagger: Weights | None) -> DataFrame:
    """``docs`` without text, with counts by kind, a digest of the well-formed spans, and all spans.

    Null and empty texts have no spans; the digest is then that of the empty string.
    """

    def compute(part: pa.RecordBatch) -> list:
        counts = np.zeros((len(KINDS), part.num_rows), np.int64)
        digests, every = [digest([])] * part.num_rows, [""] * part.num_rows
        rows, _, found = _marked(part, tagger)
        for row, (base, more) in zip(rows.tolist(), found, strict=True):
            for kind, _, _ in base:
                counts[KINDS.index(kind), row] += 1
            digests[row], every[row] = digest(base), joined(base + more)
        return [*counts, digests, every]

    schema = ", ".join(f"n_{k} bigint" for k in KINDS) + ", base_sha256 string, spans string"
    return add_columns(docs, "text", schema, compute).drop("text")


def mask(docs: DataFrame, tagger: Weights | None) -> DataFrame:
    """``docs`` with every span replaced by its kind, such as ``[EMAIL]``; other text stays as it is.

    If there is a column n_chars, it follows the new text.
    """
    counted = next((c for c in docs.columns if c.lower() == "n_chars"), None)

    def compute(part: pa.RecordBatch) -> list:
        out = part.column("text").to_pylist()
        rows, texts, found = _marked(part, tagger)
        for row, text, (base, more) in zip(rows.tolist(), texts, found, strict=True):
            pieces, at = [], 0
            for kind, a, b in sorted(base + more, key=lambda s: (s[1], -s[2])):
                if b > at:
                    pieces += [text[at:a], f"[{kind.removeprefix('likely_').upper()}]"] if a >= at else []
                    at = b
            out[row] = "".join([*pieces, text[at:]])
        return [out]

    masked = add_columns(docs, "text", "text string", compute)
    if counted:
        masked = masked.withColumn(counted, F.length("text").cast(docs.schema[counted].dataType))
    return masked.select(*docs.columns)
