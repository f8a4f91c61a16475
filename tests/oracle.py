"""Compare a Spark job with reference SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["user_ratings", "catalogue", "catalogue_lines", "rating_lines", "rating_deliveries"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    return v


def spark_rows(df: DataFrame, digits: int = 5) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_seconds(F.col(f.name).cast("timestamp")).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.unix_date(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(_norm(v, digits) for v in r) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str, digits: int = 5) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    names = rel.columns
    types = [str(t) for t in rel.types]
    exprs = []
    for n, t in zip(names, types):
        q = f'"{n}"'
        if t.startswith("TIMESTAMP"):
            exprs.append(f"CAST(epoch({q}) AS BIGINT) AS {q}")
        elif t == "DATE":
            exprs.append(f"CAST(date_diff('day', DATE '1970-01-01', {q}) AS BIGINT) AS {q}")
        else:
            exprs.append(q)
    rows = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()
    return names, [tuple(_norm(v, digits) for v in r) for r in rows]


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
    return a == b


def compare(df: DataFrame, con, sql: str, digits: int = 5, tol: float = 2e-5) -> str | None:
    """None when equal as multisets (doubles within ``tol``), else a description."""
    names, expected = duck_rows(con, sql, digits)
    if [n.lower() for n in names] != [c.lower() for c in df.columns]:
        return f"columns differ: spark {df.columns} sql {names}"
    got = spark_rows(df, digits)
    if len(got) != len(expected):
        return f"row count differs: spark {len(got)} sql {len(expected)}"
    if Counter(got) == Counter(expected):
        return None

    def key(r):
        return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 3)) for v in r)

    gs, es = sorted(got, key=key), sorted(expected, key=key)
    for a, b in zip(gs, es):
        if not all(_close(x, y, tol) for x, y in zip(a, b)):
            return f"first difference: spark {a} sql {b}"
    return None
