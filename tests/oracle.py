"""Comparison of a Spark result with DuckDB reference SQL over the same source tables."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

from vitrina.sources import SOURCE_TABLES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= 1e-9 * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def rows_equal(spark_rows, duck_rows) -> tuple[bool, str]:
    got = sorted([tuple(_norm(x) for x in r) for r in spark_rows], key=_key)
    exp = sorted([tuple(_norm(x) for x in r) for r in duck_rows], key=_key)
    if len(got) != len(exp):
        return False, f"{len(got)} rows vs {len(exp)} expected"
    for g, e in zip(got, exp):
        if len(g) != len(e) or not all(_same(x, y) for x, y in zip(g, e)):
            return False, f"first difference: {g} vs {e}"
    return True, ""
