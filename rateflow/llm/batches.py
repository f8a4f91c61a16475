"""Arrow batches as UTF-8 byte arrays, and word hashes computed on them.

The text operators work on the bytes of a whole Arrow batch at once: no text
becomes a Python string unless an operator needs one.  Memory is bounded by
:data:`CHUNK_BYTES` of text per step, whatever the batch holds, except that a
single longer text is always taken whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

CHUNK_BYTES = 4_000_000

#: Bytes that separate words: ASCII white space.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, joined, and the offsets where each starts (null: empty)."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, at, data = column.buffers()
    at = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def chunks(batch: pa.RecordBatch, text: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` with at most ``limit`` bytes of text, one row at least."""
    at = utf8(batch.column(text))[1]
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(at, at[start] + limit, side="right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def add_columns(
    df: DataFrame, text: str, schema: str, compute: Callable[[pa.RecordBatch], list], keep_if: str | None = None
) -> DataFrame:
    """``df`` with the columns of ``schema`` computed from each chunk of rows.

    A result column replaces an input column of the same name (upper and lower
    case alike).  With ``keep_if``, a boolean column of ``schema``, only rows
    where it is true are returned, without that column.
    """
    new = T._parse_datatype_string(schema)
    taken = {f.name.lower() for f in new}
    kept = [f for f in df.schema if f.name.lower() not in taken]
    shown = [f for f in new if f.name != keep_if]
    types = [to_arrow_type(f.dataType) for f in new]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text):
                made = {
                    f.name: x if isinstance(x, pa.Array) else pa.array(x, t)
                    for f, t, x in zip(new, types, compute(part), strict=True)
                }
                out = pa.RecordBatch.from_arrays(
                    [part.column(n) for n in names] + [made[f.name] for f in shown], [*names, *(f.name for f in shown)]
                )
                yield out.filter(made[keep_if]) if keep_if else out

    return df.mapInArrow(run, T.StructType([*kept, *shown]))


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n`` - 1, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def words(data: np.ndarray, at: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word (A-Z lower-cased), and the index of each text's first word.

    The second array has one entry more than there are texts.  A word's hash is
    a polynomial in its bytes, taken from differences of running sums, so the
    cost does not depend on how many words there are.
    """
    gap = separators[data]
    edge = np.zeros(len(data) + 1, bool)  # a text begins or ends here
    edge[at] = True
    before = np.concatenate(([True], gap[:-1])) if len(data) else gap
    begins = np.flatnonzero(~gap & (before | edge[:-1]))
    after = np.concatenate((gap[1:], [True])) if len(data) else gap
    ends = np.flatnonzero(~gap & (after | edge[1:])) + 1
    hashes = np.empty(len(begins), np.uint64)
    step, first = 1 << 18, 0
    up, down = _powers(_BASE, step), _powers(pow(_BASE, -1, 1 << 64), step)
    while first < len(begins):  # runs of whole words, a quarter of a megabyte each
        last = max(first + 1, int(np.searchsorted(ends, begins[first] + step, side="right")))
        low, high = int(begins[first]), int(ends[last - 1])
        if high - low > len(up):  # one very long word
            up, down = _powers(_BASE, high - low), _powers(pow(_BASE, -1, 1 << 64), high - low)
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum((LOWER[data[low:high]].astype(np.uint64) + np.uint64(1)) * up[: high - low], out=total[1:])
        b, e = begins[first:last] - low, ends[first:last] - low
        hashes[first:last] = (total[e] - total[b]) * down[b]
        first = last
    return mix(hashes), np.searchsorted(begins, at)


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each text, ``first`` as :func:`words` returns it."""
    total = np.concatenate(([0], np.cumsum(values)))
    return total[first[1:]] - total[first[:-1]]
