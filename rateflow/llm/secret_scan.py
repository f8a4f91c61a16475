"""Finds secrets in texts that hold source code or configuration.

Well-known forms are found by pattern.  Besides, a small lexer reads assignments
as pairs of a name and a literal, follows names that stand for other literals,
and scores each literal by how sensitive the names are that it reaches and by
how random it looks.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rateflow.llm.batches import add_columns, utf8
from rateflow.llm.spans import Span, apart, digest, joined, touched

KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: A value may stand on a later line, unless that line assigns to a name of its own.
_PAIR = re.compile(
    r"(?<![\w.$-])([A-Za-z_$][\w.$-]*+)[\"']?\s*+(?::=|=>|[:=])"
    r"(?:[ \t]*+(?!\s)|\s*+(?![\"']?[A-Za-z_$][\w.$-]*+[\"']?(?:[ \t]*+(?::=|=[ \t]*+[^\s=])|[ \t]++:|:[\s\"'])))"
    r"(?:[rbuf]?\"((?:[^\"\\\n]++|\\.)++)\"|[rbuf]?'((?:[^'\\\n]++|\\.)++)'|([A-Za-z_$][\w.$-]*)(?=\s*(?:[;,)}#\n]|\Z))|([^\s\"',;(){}\[\]]+))",
    re.A,
)

#: A word as prose has it, and words that passphrases do without.
_PLAIN = re.compile(r"[\"'(]*(?:[A-Za-z]?[a-z]+(?:['-][a-z]+)*|[A-Z]+)?[\"').,:;!?]*")
_PROSE = frozenset("a an and are be by can for from has have if in is it must no not of on or that the this to was will with you your".split())

#: How strongly a part of a name suggests that its value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.9, "apikey": 0.9, "credential": 0.9,
    "credentials": 0.9, "private": 0.7, "bearer": 0.9, "auth": 0.6, "authorization": 0.8, "signature": 0.5, "key": 0.5, "salt": 0.5, "session": 0.4,
}

_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

#: Bytes of which a text needs one to hold an assignment.
_SIGNS = np.zeros(256, bool)
_SIGNS[[ord("="), ord(":")]] = True
_HEX_BYTES = np.zeros(256, bool)
_HEX_BYTES[[ord(c) for c in "0123456789abcdef"]] = True


def well_known(text: str) -> list[Span]:
    """Spans of the well-known forms, by start and then kind."""
    spans = [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _randomness(value: str) -> float:
    """Bits of a literal, by the frequencies of its own characters.

    In a literal with spaces, words of plain prose add nothing, unless all are
    lower-case words as in a passphrase: these have six bits each.
    """
    if " " in value:
        parts = value.split()
        if all(p.isalpha() and p.islower() and p not in _PROSE for p in parts):
            return 6.0 * len(set(parts))
        value = "".join(p for p in parts if not _PLAIN.fullmatch(p))
    n = len(value)
    return -sum(c * math.log2(c / n) for c in Counter(value).values())


def sensitivity(name: str) -> float:
    """0 to 1: how much a name suggests a secret."""
    return max((SENSITIVE.get(p.lower(), 0.0) for p in _NAME_PART.findall(name)), default=0.0)


def literals(text: str, least: float = 20.0) -> list[Span]:
    """Literals assigned to sensitive names, directly or through other names.

    A literal's score is its randomness in bits times the greatest sensitivity
    of the names that it reaches; ``least`` is the score that counts.
    """
    held: dict[str, tuple[int, int, str]] = {}
    means: dict[str, str] = {}
    direct = []
    for m in _PAIR.finditer(text):
        k = next((k for k in (2, 3, 5) if m[k] is not None), None)
        if k is None:
            means[m[1]] = m[4]
            if _randomness(m[4]) >= 30 and re.search("[0-9]", m[4]):  # a bare value, not a name
                direct.append((m[1], (m.start(4), m.end(4), m[4])))
        else:
            held[m[1]] = (m.start(k), m.end(k), m[k])
            direct.append((m[1], held[m[1]]))
    for name in means:
        seen, at = {name}, means[name]
        while at not in held and at in means and at not in seen:
            seen.add(at)
            at = means[at]
        if at in held:
            direct.append((name, held[at]))
    found = {(a, b) for name, (a, b, value) in direct if (s := sensitivity(name)) and s * _randomness(value) >= least}
    return [("literal", a, b) for a, b in sorted(found)]


def _hex_run(data: np.ndarray) -> np.ndarray:
    """Where 24 hexadecimal digits begin."""
    run = _HEX_BYTES[data]
    for step in (1, 2, 4, 8, 8):  # runs of 2, 4, 8, 16 and 24
        run = run[:-step] & run[step:] if len(run) > step else run[:0]
    return run


def scan(docs: DataFrame) -> DataFrame:
    """``docs`` without text, with counts of the well-known forms, their digest, and all spans.

    Null and empty texts have no spans; the digest is then that of the empty string.
    """

    def compute(part: pa.RecordBatch) -> list:
        data, at = utf8(part.column("text"))
        run = _hex_run(data)
        signs = _SIGNS[data]
        signs[: len(run)] |= run
        if len(data) > 3:
            signs[:-3] |= (data[:-3] == ord("A")) & (data[1:-2] == ord("K")) & (data[2:-1] == ord("I")) & (data[3:] == ord("A"))
        counts = np.zeros((len(KINDS), part.num_rows), np.int64)
        digests, every = [digest([])] * part.num_rows, [""] * part.num_rows
        rows = np.flatnonzero(touched(signs, at))
        for row, text in zip(rows.tolist(), part.column("text").take(pa.array(rows)).to_pylist(), strict=True):
            base = well_known(text)
            for kind, _, _ in base:
                counts[KINDS.index(kind), row] += 1
            more = apart(literals(text), base)
            digests[row] = digest(base)
            every[row] = joined(sorted(base + more, key=lambda s: (s[1], [*KINDS, "literal"].index(s[0]))))
        return [*counts, digests, every]

    schema = ", ".join(f"n_{k} bigint" for k in KINDS) + ", base_sha256 string, spans string"
    return add_columns(docs, "text", schema, compute).drop("text")
