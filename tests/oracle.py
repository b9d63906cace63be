"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb


def duckdb_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__), v if not isinstance(v, tuple) else str(v)) for v in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _rounded(row, digits=6):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append(round(v, digits))
        elif isinstance(v, tuple):
            out.append(tuple(round(x, digits) if isinstance(x, float) else x for x in v))
        else:
            out.append(v)
    return tuple(out)


def compare(spark_df, sf_dir: str, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9) -> str | None:
    """None when the Spark rows equal the SQL rows as multisets (floats within tolerance), else a message."""
    cols, expected = duckdb_rows(sf_dir, sql)
    got_cols = spark_df.columns
    if [c.lower() for c in got_cols] != [c.lower() for c in cols]:
        return f"columns differ: spark {got_cols} vs sql {cols}"
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    if len(got) != len(exp):
        return f"row counts differ: spark {len(got)} vs sql {len(exp)}"
    got.sort(key=lambda r: _key(_rounded(r)))
    exp.sort(key=lambda r: _key(_rounded(r)))
    for i, (a, b) in enumerate(zip(got, exp)):
        if not _close(a, b, rel, abs_tol):
            return f"row {i} differs:\n spark {a}\n sql   {b}"
    return None
