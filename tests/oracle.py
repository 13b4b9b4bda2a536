"""Run reference SQL in DuckDB over the same tables and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import math
import os
from importlib import resources

import duckdb

from tickwise.schemas import TABLES

EXTRA_TABLES = ("events",)


def sql_text(name: str) -> str:
    return resources.files("tickwise.plans").joinpath("sql", f"{name}.sql").read_text()


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return sorted(_norm(x) for x in v)
    return v


def _key(row, idx):
    return tuple((0, "") if row[i] is None else (1, row[i]) for i in idx)


def same(a, b, rel: float = 1e-9, abs_: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_df, base_dir: str, sql: str, key: list[str], rel: float = 1e-9, abs_: float = 1e-9):
    """Assert the Spark result equals the SQL result as a multiset of rows, matched on
    ``key`` columns, numbers within tolerance. Returns the number of rows."""
    cols, drows = duck_rows(base_dir, sql)
    scols = spark_df.columns
    assert set(cols) == set(scols), (cols, scols)
    srows = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    drows = [tuple(_norm(v) for v in r) for r in drows]
    idx = [cols.index(k) for k in key]
    srows.sort(key=lambda r: _key(r, idx))
    drows.sort(key=lambda r: _key(r, idx))
    assert len(srows) == len(drows), f"row count: spark {len(srows)} vs sql {len(drows)}"
    bad = []
    for s, d in zip(srows, drows):
        if not all(same(x, y, rel, abs_) for x, y in zip(s, d)):
            bad.append((s, d))
    assert not bad, f"{len(bad)} rows differ; first: {bad[:3]} columns {cols}"
    return len(srows)
