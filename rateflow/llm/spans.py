"""Spans in texts: kind, start and end in code points (end exclusive), and their digests."""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable

import numpy as np

Span = tuple[str, int, int]


def joined(spans: Iterable[Span]) -> str:
    """``kind:start:end`` of each span, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(spans: Iterable[Span]) -> str:
    """SHA-256 of :func:`joined`, in lower-case hex."""
    return hashlib.sha256(joined(spans).encode()).hexdigest()


def apart(spans: Iterable[Span], taken: Iterable[Span]) -> list[Span]:
    """The spans that overlap none of the ``taken`` ones."""
    starts, ends = [], []  # of stretches that taken spans cover, in order and apart from each other
    for _, start, end in sorted(taken, key=lambda s: s[1]):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)

    def is_free(span: Span) -> bool:
        at = bisect_right(ends, span[1])  # the first stretch that ends behind the span's start
        return at == len(ends) or starts[at] >= span[2]

    return [s for s in spans if is_free(s)]


def finder(spans: list[Span]) -> Callable[[int, int], list[Span]]:
    """A function that returns the spans between two places, in their given order, without looking at all of them."""
    order = sorted(range(len(spans)), key=lambda k: spans[k][1])
    starts, longest = [spans[k][1] for k in order], max((end - start for _, start, end in spans), default=0)

    def between(low: int, high: int) -> list[Span]:
        near = sorted(order[bisect_left(starts, low - longest) : bisect_left(starts, high)])
        return [spans[k] for k in near if spans[k][2] > low]

    return between


def touched(mask: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each text, whether any of its bytes is set in ``mask``; ``at`` holds the texts' offsets."""
    out = np.zeros(len(at) - 1, bool)
    out[np.searchsorted(at, np.flatnonzero(mask), side="right") - 1] = True
    return out
