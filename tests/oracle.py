"""Run reference SQL in DuckDB over the same tables and compare with Spark results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["log_lines", "pings", "cube_batches", "map_requests"]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        f = float(v)
        return ("n", "nan" if math.isnan(f) else f)
    if v is None:
        return ("z", None)
    return ("s", str(v))


def _key(row):
    return tuple((k, str(x)) for k, x in row)


def _close(a, b, tol):
    if a[0] != b[0]:
        return False
    if a[0] == "n" and isinstance(a[1], float) and isinstance(b[1], float):
        return a[1] == b[1] or abs(a[1] - b[1]) <= tol * max(1.0, abs(a[1]), abs(b[1]))
    return a == b


def compare(spark_rows, spark_cols, duck_cols, duck_result, tol: float = 1e-9) -> str | None:
    """None when equal as multisets (doubles within ``tol``), else a short description."""
    if list(spark_cols) != list(duck_cols):
        return f"columns differ: {spark_cols} vs {duck_cols}"
    left = sorted(([_norm(v) for v in r] for r in spark_rows), key=_key)
    right = sorted(([_norm(v) for v in r] for r in duck_result), key=_key)
    if len(left) != len(right):
        return f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    for a, b in zip(left, right):
        if not all(_close(x, y, tol) for x, y in zip(a, b)):
            return f"first difference: spark {a} vs duckdb {b}"
    return None
