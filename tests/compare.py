"""Order-insensitive comparison of a Spark result with a DuckDB result.

Rows are compared as bags. Floating-point values match within a relative tolerance, since
the engines sum in different orders.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("log_lines", "track_files", "json_path_files", "track_deliveries"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ", timespec="microseconds")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.4g}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_sort_key)


def same_bag(a: list[tuple], b: list[tuple]) -> tuple[bool, str]:
    a, b = normalized(a), normalized(b)
    if len(a) != len(b):
        return False, f"row counts differ: Spark {len(a)}, DuckDB {len(b)}"
    for x, y in zip(a, b):
        if not (len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))):
            return False, f"first difference:\n  Spark  {x}\n  DuckDB {y}"
    return True, ""
