"""Streams over several runs, with late and repeated rows, against their batch versions."""

from __future__ import annotations

import datetime as dt
import json
import random
from tests.helpers import EPOCH, at, messages, ticks

from tickwise import schemas
from tickwise.operators import bars, decode, stats, watchlist


def tick(symbol: str, price) -> str:
    return json.dumps([{"StockSymbol": symbol, "LastTradePrice": price, "LastTradeDateTime": "2026-03-02T00:00Z"}])


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_payload_shapes(spark):
    good = tick("A", 5)
    payloads = [good + " trailing", good.replace('"', "'"), good[:-1] + ", 5]", "[1]", "[]", '"text"', "7", "", tick("A", "Infinity"), tick("A", True), good[1:-1], good[1:-1] + ",{}"]
    found = decode.classify_ticks(messages(spark, payloads)).orderBy("offset").select("reason").collect()
    assert [r.reason for r in found] == [
        "not_json", "not_json", None, "no_symbol", "empty_array", "not_json", "not_json", "not_json", "bad_price", "bad_price", None, "not_json",
    ]


def test_newer_empty_response_clears_its_day(spark, tmp_path):
    day, path = dt.date(2026, 3, 2), f"{tmp_path}/bars"
    bar = json.dumps([{"date": "20260302", "minute": "09:30", "average": 2.0}])
    old, new = (1, "A", day, at(1), 200, bar), (2, "A", day, at(2), 200, "[]")
    for responses, left in (([old, (3, "B", day, at(1), 200, bar)], 2), ([old, new], 1), ([old], 1)):
        bars.refresh_bar_table(spark, spark.createDataFrame(responses, schemas.BAR_RESPONSES), path)
        assert bars.read_bar_table(spark, path).count() == left


def test_bars_without_a_minute_keep_it_null(spark, tmp_path):
    body = json.dumps([{"date": "20260302", "average": 2.0}, {"date": "20260302", "minute": "09:31", "average": 3.0}])
    responses = spark.createDataFrame([(1, "A", dt.date(2026, 3, 2), at(1), 200, body)], schemas.BAR_RESPONSES)
    for _ in range(2):
        bars.refresh_bar_table(spark, responses, f"{tmp_path}/bars")
        found = bars.read_bar_table(spark, f"{tmp_path}/bars").select("minute", "average").collect()
        assert {(r.minute, r.average) for r in found} == {(None, 2.0), ("09:31", 3.0)}


def test_commands_in_any_order(spark):
    """Random commands, in batches out of order; what is kept decides like the whole log."""
    rng = random.Random(2)
    log = [(i, at(rng.randrange(40)), rng.choice(["POST", "DELETE"]), rng.choice("ABCDEF")) for i in range(90)]
    schema = "command_id long, received_at timestamp, method string, symbol string"
    kept: list = []
    for end in (30, 60, 90):
        kept = watchlist.deciding_commands(spark.createDataFrame(kept + log[end - 30 : end], schema)).collect()
        known, short = spark.createDataFrame(log[:end], schema), spark.createDataFrame(kept, schema)
        assert rows(watchlist.watchlist_state(short)) == rows(watchlist.watchlist_state(known))
        assert rows(watchlist.last_removals(short)) == rows(watchlist.last_removals(known))
    assert len(kept) < 60


def test_bars_take_late_ticks(spark, tmp_path):
    path, all_ticks = f"{tmp_path}/bars", ticks(spark, [("A", 5, 2), ("A", 70, 3), ("A", 1, 7), ("B", 2, 1)])
    for part, n_rows in (("offset < 2", 2), ("offset < 2", 2), ("true", 3), ("true", 3)):
        bars.update_tick_bars(spark, all_ticks.where(part), path)
        assert spark.read.parquet(path).count() == n_rows
    found = bars.read_tick_bars(spark, path)
    assert rows(found) == rows(bars.tick_bars(all_ticks))
    assert ("A", EPOCH.date(), "00:00", 4.5, 7.0, 2.0, 7.0, 2.0, 2) in rows(found)


def test_slide_above_size(spark):
    found = stats.window_stats(ticks(spark, [("A", 1, 2), ("A", 12, 3), ("A", 21, 4)]), "10 seconds", "20 seconds")
    assert rows(found.select("window_start", "n")) == [(at(0), 1), (at(20), 1)]
