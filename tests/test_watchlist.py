"""Watchlist commands: state, intervals, gating, responses, series purge."""

from __future__ import annotations

import datetime as dt

from tests.helpers import at, ticks
from tickwise import schemas
from tickwise.operators import series, watchlist

# Commands made up for the test: repeats, a remove of an unwatched symbol, an empty
# symbol, a browser preflight and an exact copy.
COMMANDS = [
    (1, 0, "POST", "AAA"),
    (2, 2, "POST", "AAA"),
    (3, 2, "POST", "BBB"),
    (4, 5, "DELETE", "AAA"),
    (5, 6, "DELETE", "ZZZ"),
    (6, 7, "POST", ""),
    (7, 8, "OPTIONS", "BBB"),
    (8, 10, "POST", "AAA"),
    (8, 10, "POST", "AAA"),
]


def _commands(spark):
    return spark.createDataFrame([(c, at(t), m, s) for c, t, m, s in COMMANDS], schemas.WATCH_COMMANDS)


def test_state_and_intervals(spark):
    cmds = _commands(spark)
    state = {r["symbol"]: r["since"] for r in watchlist.watchlist_state(cmds).collect()}
    assert state == {"AAA": at(10), "BBB": at(2)}
    iv = sorted((r["symbol"], r["interval_no"], r["valid_from"], r["valid_to"]) for r in watchlist.watch_intervals(cmds).collect())
    assert iv == [("AAA", 1, at(0), at(5)), ("AAA", 2, at(10), None), ("BBB", 1, at(2), None)]
    rejected = {r["command_id"]: r["reason"] for r in watchlist.rejected_commands(cmds).collect()}
    assert rejected == {6: "empty_symbol", 7: "ignored_method"}


def test_gate(spark):
    t = ticks(spark, [("AAA", 1, 10), ("AAA", 4, 12), ("AAA", 7, 11), ("AAA", 12, 15), ("BBB", 2, 100), ("BBB", 3, 100), ("CCC", 10, 7)])
    kept = watchlist.gate(t, watchlist.watch_intervals(_commands(spark)))
    got = sorted((r["symbol"], r["ts"]) for r in kept.collect())
    assert got == [("AAA", at(1)), ("AAA", at(4)), ("AAA", at(12)), ("BBB", at(2)), ("BBB", at(3))]


def test_responses(spark):
    out = {r["command_id"]: (r["status"], None if r["results"] is None else sorted(r["results"])) for r in watchlist.responses(_commands(spark)).collect()}
    assert out == {
        1: (200, ["AAA"]), 2: (200, ["AAA"]), 3: (200, ["AAA", "BBB"]), 4: (200, ["BBB"]),
        5: (200, ["BBB"]), 6: (400, None), 8: (200, ["AAA", "BBB"]),
    }


def test_purge_and_tail(spark):
    cmds = _commands(spark)
    pts = spark.createDataFrame(
        [("AAA", "price", at(t), "stock-analyzer", 0, i, float(t)) for i, t in enumerate([1, 4, 12])]
        + [("BBB", "price", at(t), "stock-analyzer", 0, 10 + i, float(t)) for i, t in enumerate([2, 3])],
        "symbol string, metric string, ts timestamp, topic string, partition int, offset bigint, value double",
    )
    kept = series.purge(series.watched(pts, watchlist.watchlist_state(cmds)), watchlist.last_removals(cmds))
    assert sorted((r["symbol"], r["value"]) for r in kept.collect()) == [("AAA", 12.0), ("BBB", 2.0), ("BBB", 3.0)]
    long = spark.createDataFrame(
        [("S", "trend", dt.datetime(2026, 3, 2) + dt.timedelta(seconds=k), "t", 0, k, float(k)) for k in range(1, 106)],
        "symbol string, metric string, ts timestamp, topic string, partition int, offset bigint, value double",
    )
    tail = series.tail(long, 100).collect()
    assert sorted(r["value"] for r in tail) == [float(k) for k in range(6, 106)]
    assert {r["value"]: r["rank"] for r in tail}[105.0] == 1
