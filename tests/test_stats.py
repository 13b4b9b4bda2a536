"""Window statistics against brute-force NumPy on small tick sets."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest

from tests.helpers import at, plan, ticks
from tickwise import session
from tickwise.operators import stats
from tickwise.plans import ticks as tick_plans

FX = [("AAA", 1, 10), ("AAA", 4, 12), ("AAA", 7, 11), ("AAA", 12, 15), ("BBB", 2, 100), ("BBB", 3, 100), ("CCC", 10, 7)]


def _by_start(df, col):
    base = 1772409600  # 2026-03-02 00:00 UTC
    return {(r["symbol"], int(r["window_start"].timestamp()) - base): r[col] for r in df.collect()}


def test_tumbling(spark):
    out = stats.batch_stats(ticks(spark, FX), "5 seconds")
    got = {(r["symbol"], int(r["window_start"].timestamp()) % 86400): (r["n"], r["average"], r["variance"]) for r in out.collect()}
    assert got == {
        ("AAA", 0): (2, 11.0, 1.0), ("AAA", 5): (1, 11.0, 0.0), ("AAA", 10): (1, 15.0, 0.0),
        ("BBB", 0): (2, 100.0, 0.0), ("CCC", 10): (1, 7.0, 0.0),
    }


def test_sliding_with_trend(spark):
    out = stats.window_stats(ticks(spark, FX), "30 seconds", "10 seconds", with_trend=True)
    rows = {(r["symbol"], int(r["window_start"].timestamp()) - 1772409600): r for r in out.collect()}
    assert len(rows) == 10
    a = rows[("AAA", -20)]
    assert (a["n"], a["average"]) == (3, 11.0)
    assert math.isclose(a["variance"], 2 / 3) and math.isclose(a["trend"], 0.5)
    for s in (-10, 0):
        r = rows[("AAA", s)]
        assert (r["n"], r["average"], r["variance"]) == (4, 12.0, 3.5)
        assert math.isclose(r["trend"], 0.5)
    assert rows[("AAA", 10)]["trend"] == 0.0
    for s in (-20, -10, 0):
        assert math.isclose(rows[("BBB", s)]["trend"], 0.0025)
        assert rows[("CCC", s + 10)]["trend"] == 0.0


@pytest.mark.parametrize(
    "prices,trend",
    [([10, 20, 30], 0.1), ([30, 20, 10], -0.1), ([10, 20, 10], 0.0), ([100] * 10, 0.0225), ([0, 0], 0.0)],
)
def test_trend_cases(spark, prices, trend):
    pts = [("S", i, p) for i, p in enumerate(prices)]
    out = stats.window_trend(ticks(spark, pts), "30 seconds", "30 seconds").collect()
    assert len(out) == 1 and math.isclose(out[0]["trend"], trend, abs_tol=1e-12)


def test_matches_numpy_and_ignores_storage_order(spark):
    rng = np.random.default_rng(7)
    pts = [("S" + str(rng.integers(3)), float(rng.integers(0, 120)), float(rng.normal(100, 3))) for _ in range(400)]
    df = ticks(spark, pts)
    a = stats.window_stats(df, "30 seconds", "10 seconds", with_trend=True)
    b = stats.window_stats(df.repartition(7).orderBy("price"), "30 seconds", "10 seconds", with_trend=True)
    ra = {(r["symbol"], r["window_start"]): r for r in a.collect()}
    rb = {(r["symbol"], r["window_start"]): r for r in b.collect()}
    assert ra.keys() == rb.keys()
    for k, r in ra.items():
        assert math.isclose(r["trend"], rb[k]["trend"], rel_tol=1e-9, abs_tol=1e-12)
        start = (k[1].timestamp() - 1772409600)
        inside = [(t, i, p) for i, (s, t, p) in enumerate(pts) if s == k[0] and start <= t < start + 30]
        inside.sort()
        p = np.array([x[2] for x in inside])
        i = np.arange(len(p))
        assert r["n"] == len(p)
        assert math.isclose(r["average"], p.mean(), rel_tol=1e-12)
        assert math.isclose(r["variance"], p.var(), rel_tol=1e-9, abs_tol=1e-12)
        if len(p) > 1 and p.var() > 0:
            assert math.isclose(r["trend"], np.polyfit(p, i, 1)[0], rel_tol=1e-6)


def test_rolling_tick_stats_small_chunks(spark):
    rng = np.random.default_rng(3)
    pts = [("S", float(t), float(rng.normal(50, 2))) for t in range(200)]
    # chunk of 40 positions: frames cross chunk borders and must still see 30 ticks
    out = stats.rolling_tick_stats(ticks(spark, pts), 30, chunk=40).orderBy("ts").collect()
    assert len(out) == 200 - 29
    prices = np.array([p for _, _, p in pts])
    for k, r in enumerate(out):
        window = prices[k : k + 30]
        assert math.isclose(r["average"], window.mean(), rel_tol=1e-12)
        assert math.isclose(r["variance"], window.var(), rel_tol=1e-9)
        assert math.isclose(r["trend"], np.polyfit(window, np.arange(30), 1)[0], rel_tol=1e-6)


@pytest.mark.parametrize("size,slide", [(30, 10), (10, 10), (25, 10), (10, 30)])
def test_corrections_equal_a_plain_count(spark, size, slide):
    """Random ticks made up for the test, some of which arrive after their windows' ends."""
    rng = np.random.default_rng(7)
    points = [("AB"[rng.integers(2)], int(rng.integers(120)), int(rng.integers(1, 9))) for _ in range(60)]
    waits = [int(rng.choice([0, 0, 0, 12, 27, 500])) for _ in points]
    arrived = spark.createDataFrame([(i, at(t + w)) for i, ((_, t, _), w) in enumerate(zip(points, waits))], "offset long, arrived_at timestamp")
    found = stats.window_corrections(ticks(spark, points).join(arrived, "offset"), f"{size} seconds", f"{slide} seconds")
    want = {}
    for symbol in "AB":
        for start in range(-60, 121):
            if start % slide:
                continue
            inside = [(p, t + w) for (s, t, p), w in zip(points, waits) if s == symbol and start <= t < start + size]
            first = [p for p, came in inside if came < start + size]
            if len(first) < len(inside):
                want[symbol, at(start)] = (len(first), np.mean(first) if first else None, len(inside), np.mean([p for p, _ in inside]), at(max(c for _, c in inside)))
    got = {(r["symbol"], r["window_start"]): (r["first_n"], r["first_average"], r["n"], r["average"], r["corrected_at"]) for r in found.collect()}
    assert got.keys() == want.keys() and len(want) > 5
    for key, row in want.items():
        assert got[key][::2] == row[::2]
        assert got[key][1::2] == (row[1], pytest.approx(row[3])) if row[1] is None else got[key][1::2] == pytest.approx(row[1::2])


def test_corrections_send_no_table_to_the_driver(spark, sf001):
    found = stats.window_corrections(tick_plans.arrived_ticks(spark, sf001))
    assert "Broadcast" not in plan(found)


@pytest.mark.parametrize("query", [
    tick_plans.window_features,
    tick_plans.window_moments,
    tick_plans.window_price_slope,
    tick_plans.window_signals,
    tick_plans.window_trend,
], ids=lambda query: query.__name__)
def test_panes_are_not_joined_into_few_tasks(spark, sf001, query):
    """Partitions with a number of their own keep it, so a task's memory doesn't follow the table."""
    assert "REPARTITION_BY_NUM" in plan(query(spark, sf001))


def test_written_windows_are_not_joined_into_few_tasks(spark, sf001, monkeypatch):
    sent, write = [], tick_plans.sinks.write_messages
    monkeypatch.setattr(tick_plans.sinks, "write_messages", lambda df, *rest: (sent.append(plan(df)), write(df, *rest)))
    assert tick_plans.window_stats_sink(spark, sf001).count() > 0
    assert "REPARTITION_BY_NUM" in sent[0]


@pytest.mark.parametrize("query", [
    tick_plans.window_moments,
    tick_plans.window_price_slope,
    tick_plans.window_signals,
    tick_plans.window_trend,
], ids=lambda query: query.__name__)
def test_tasks_get_more_with_larger_files(spark, sf001, query, monkeypatch):
    """Ticks of larger files go to more tasks, not to larger ones."""
    monkeypatch.setattr(session, "TASK_INPUT", 10_000)
    assert _tasks_of_panes(plan(query(spark, sf001))) > 20


def _tasks_of_panes(text: str) -> int:
    return int(re.search(r"hashpartitioning\(symbol#\d+, pane#\d+L?, (\d+)\), REPARTITION_BY_NUM", text)[1])


def test_written_windows_get_more_tasks_with_larger_files(spark, sf001, monkeypatch):
    sent, write = [], tick_plans.sinks.write_messages
    monkeypatch.setattr(session, "TASK_INPUT", 10_000)
    monkeypatch.setattr(tick_plans.sinks, "write_messages", lambda df, *rest: (sent.append(plan(df)), write(df, *rest)))
    assert tick_plans.window_stats_sink(spark, sf001).count() > 0
    assert _tasks_of_panes(sent[0]) > 20


@pytest.mark.parametrize("query", [
    tick_plans.window_price_slope,
    tick_plans.window_signals,
    tick_plans.window_trend,
], ids=lambda query: query.__name__)
def test_merging_panes_gets_more_tasks_with_larger_files(spark, sf001, query, monkeypatch):
    monkeypatch.setattr(session, "TASK_INPUT", 10_000)
    assert _tasks_of_windows(plan(query(spark, sf001))) > 20


def _tasks_of_windows(text: str) -> int:
    return int(re.search(r"hashpartitioning\(symbol#\d+, _start#\d+L?, (\d+)\)", text)[1])


def test_merging_panes_of_written_windows_gets_more_tasks_with_larger_files(spark, sf001, monkeypatch):
    sent, write = [], tick_plans.sinks.write_messages
    monkeypatch.setattr(session, "TASK_INPUT", 10_000)
    monkeypatch.setattr(tick_plans.sinks, "write_messages", lambda df, *rest: (sent.append(plan(df)), write(df, *rest)))
    assert tick_plans.window_stats_sink(spark, sf001).count() > 0
    assert _tasks_of_windows(sent[0]) > 20
