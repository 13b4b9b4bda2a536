"""Trades, recovered ticks, feature drift and correlations, on small rows made up for the tests."""

from __future__ import annotations

import os
import shutil

import numpy as np
from pyspark.sql import functions as F

from tests.helpers import at, plan, ticks
from tickwise.operators import correlation, drift, trades
from tickwise.operators.sequence import neighbours
from tickwise.plans import monitoring, training


def test_neighbours_across_buckets(spark):
    rows = spark.createDataFrame([("a", i, None if i == 3 else i * 10) for i in range(9)] + [("b", 5, 1)], "k string, i int, v int")
    got = neighbours(rows, ["k"], ["i"], F.floor(F.col("i") / 3), F.col("v"), "before", "after", "place").collect()
    found = {(r["k"], r["i"]): (r["before"], r["after"], r["place"]) for r in got}
    assert found[("b", 5)] == (None, None, 0)
    value = lambda i: None if i in (-1, 3, 9) else i * 10
    assert all(found[("a", i)] == (value(i - 1), value(i + 1), i) for i in range(9))


def test_trades_follow_turns(spark):
    said = [("A", 1, 0), ("A", 2, 1), ("A", 3, 1), ("A", 7200, 0), ("A", 7300, 1), ("B", 1, 1), ("C", 9000, 1), ("A", 7400, None)]
    sent = spark.createDataFrame(
        [(0, i, s, at(t), p) for i, (s, t, p) in enumerate(said)],
        "partition int, offset long, symbol string, emitted_at timestamp, prediction int",
    )
    known = ticks(spark, [("A", 2, 10), ("A", 2, 99), ("A", 2.5, 11), ("A", 20000, 15), ("B", 1, 0), ("C", 1, 5)])
    got = {(r["symbol"], r["trade_no"]): r[2:] for r in trades.follow_predictions(sent, known).collect()}
    assert got == {
        ("A", 1): (at(2), 10.0, at(20000), 15.0, 0.5),
        ("A", 2): (at(20000), 15.0, None, None, None),
        ("B", 1): (at(1), 0.0, None, None, None),
    }


def test_distance_between_distributions(spark):
    rng = np.random.default_rng(3)
    learned, given = rng.normal(size=300).round(1), rng.normal(0.5, 2, size=200).round(1)
    counts = drift.value_counts(
        spark.createDataFrame([(float(x),) for x in learned], "x double"),
        spark.createDataFrame([(at(0), float(x)) for x in given] + [(at(90000), 0.5)], "window_start timestamp, x double"),
        {"x": "x"},
    ).persist()
    places = np.sort(np.concatenate([learned, given]))
    below = [np.searchsorted(np.sort(x), places[:-1], side="right") / len(x) for x in (learned, given)]
    want = float(np.sum(np.diff(places) * np.abs(below[0] - below[1])))
    for cells in (1, 7, 64):
        got = {r["day"].day: r["distance"] for r in drift.distances(counts, cells).collect()}
        assert abs(got[2] - want) < 1e-9 and abs(got[3] - np.abs(learned - 0.5).mean()) < 1e-9
    alone = drift.distances(counts.where("day is not null")).collect()
    assert len(alone) == 2 and all(r["distance"] is None and r["training_mean"] is None for r in alone)


def test_examples_and_cells_are_not_joined_into_few_tasks(spark, sf001):
    """Partitions with a number of their own keep it, so a task's memory doesn't follow the table."""
    assert "REPARTITION_BY_NUM" in plan(training.training_set(spark, sf001))
    examples = spark.createDataFrame([(0.5,), (1.5,)], "x double")
    windows = spark.createDataFrame([(at(0), 1.0), (at(1), 2.0)], "window_start timestamp, x double")
    assert "REPARTITION_BY_NUM" in plan(drift.distances(drift.value_counts(examples, windows, {"x": "x"}).persist()))


def test_correlations_in_blocks_equal_pairwise_ones(spark):
    rng = np.random.default_rng(5)
    series = {f"S{i}": {m: float(rng.normal()) for m in range(40) if rng.random() < 0.5} for i in range(12)}
    series["flat"] = {m: 0.25 for m in range(40)}
    series["once"] = {1: 0.5}
    rows = [(s, at(0).date(), f"{m:02}", c) for s, points in series.items() for m, c in points.items()]
    changes = spark.createDataFrame(rows, "symbol string, day date, minute string, change double").persist()
    want = {}
    for a in series:
        for b in series:
            both = sorted(series[a].keys() & series[b].keys())
            if a < b and both:
                x, y = ([series[s][m] for m in both] for s in (a, b))
                flat = min(np.ptp(x), np.ptp(y)) == 0
                want[a, b] = (len(both), None if flat else float(np.corrcoef(x, y)[0, 1]))
    for block in (3, 128):
        got = {(r[0], r[1]): (r[2], r[3]) for r in correlation.correlations(changes, block).collect()}
        assert got.keys() == want.keys()
        for pair, (n, r) in want.items():
            assert got[pair][0] == n and (got[pair][1] is None) == (r is None)
            assert r is None or abs(got[pair][1] - r) < 1e-9


def test_recovered_ticks_are_not_missing_again(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    for name in ("quote_responses", "watch_commands"):
        shutil.copy(os.path.join(base, f"{name}.parquet"), tmp_path)
    landed = spark.read.parquet(os.path.join(base, "tick_messages.parquet"))
    landed.write.parquet(str(tmp_path / "tick_messages.parquet"))
    first = monitoring.tick_recovery_job(spark, str(tmp_path))
    assert first.count() > 0
    sent = spark.read.parquet(os.path.dirname(first.inputFiles()[0]))
    sent = sent.select(
        "topic", F.lit(99).alias("partition"), F.col("seq").alias("offset"), "timestamp", "timestamp_type",
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
    )
    sent.write.mode("append").parquet(str(tmp_path / "tick_messages.parquet"))
    assert monitoring.tick_recovery_job(spark, str(tmp_path)).count() == 0
