"""Row comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def norm(value):
    if value is None or isinstance(value, bool):
        return value
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.12g}")
    if isinstance(value, Decimal):
        return int(value) if value == value.to_integral_value() else float(f"{float(value):.12g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    return value


def bag(rows):
    """Rows as a sorted list of normalised tuples (a multiset)."""
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def same_as_sql(df, folder: str, sql: str) -> tuple[bool, str]:
    got = bag(df.collect())
    want = bag(duck(folder).execute(sql).fetchall())
    if got == want:
        return True, ""
    return False, f"spark={len(got)} sql={len(want)} extra={sorted(set(got) - set(want), key=repr)[:3]} " \
                  f"missing={sorted(set(want) - set(got), key=repr)[:3]}"


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
