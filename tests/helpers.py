"""Builders of small input tables for unit tests."""

from __future__ import annotations

import datetime as dt

from tickwise import schemas

EPOCH = dt.datetime(2026, 3, 2, 0, 0, 0)


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def messages(spark, values, topic="stock-analyzer", start=1.0, step=1.0, copies=()):
    """Tick-topic records with the given payloads, one per second (offsets 0..)."""
    rows = []
    for i, v in enumerate(values):
        payload = v.encode() if isinstance(v, str) else v
        rows.append((topic, 0, i, at(start + i * step), 0, None, payload))
    for i in copies:
        rows.append(rows[i])
    return spark.createDataFrame(rows, schemas.MESSAGES)


def ticks(spark, points):
    """Decoded ticks from (symbol, seconds, price) triples; offsets follow list order."""
    rows = [("stock-analyzer", 0, i, s, at(t), float(p)) for i, (s, t, p) in enumerate(points)]
    return spark.createDataFrame(
        rows, "topic string, partition int, offset bigint, symbol string, ts timestamp, price double"
    )


def plan(df) -> str:
    """How Spark will run ``df``."""
    return df._jdf.queryExecution().executedPlan().toString()
