"""Decoding tick messages: accepted shapes, rejects and their reasons."""

from __future__ import annotations

import json

from tests.helpers import messages, plan
from tickwise.operators import decode

# Payloads made up for the test, covering the accepted and rejected shapes.
CASES = [
    ('[{"StockSymbol":"A","LastTradePrice":12,"LastTradeDateTime":"2019-04-30T09:30Z"}]', ("A", 12.0)),
    ('[{"StockSymbol":"A","LastTradePrice":"12.5"},{"StockSymbol":"B","LastTradePrice":1}]', ("A", 12.5)),
    ("[]", "empty_array"),
    ("oops", "not_json"),
    ("", "not_json"),
    ("null", "not_json"),
    ('[{"LastTradePrice":3}]', "no_symbol"),
    ('[{"StockSymbol":null,"LastTradePrice":3}]', "no_symbol"),
    ('[{"StockSymbol":"A","LastTradePrice":"1,234.5"}]', "bad_price"),
    ('[{"StockSymbol":"A","LastTradePrice":"N/A"}]', "bad_price"),
    ('[{"StockSymbol":"A","LastTradePrice":true}]', "bad_price"),
    ('[{"StockSymbol":"A","LastTradePrice":null}]', "bad_price"),
    ('[{"StockSymbol":"A"}]', "bad_price"),
    ('{"StockSymbol":"A","LastTradePrice":3}', ("A", 3.0)),
    ('[\n {\n  "StockSymbol": "\\u0042\\u0052",\n  "LastTradePrice": 9.81\n }\n]', ("BR", 9.81)),
    ('[{"StockSymbol":" a ","LastTradePrice":-0.5}]', (" a ", -0.5)),
    ('[{"StockSymbol":"A","LastTr', "not_json"),
    ('{"StockSymbol":"A","LastTradePrice":1}] trailing', "not_json"),
    ('{"StockSymbol":"A","LastTradePrice":1},{"StockSymbol":"B","LastTradePrice":1}', "not_json"),
    ('{"StockSymbol":"A","LastTradePrice":1} {}', "not_json"),
    ('[{"StockSymbol":"A","LastTradePrice":1,"LastTradePrice":2}]', ("A", 2.0)),
    ('[{"stocksymbol":"A","LastTradePrice":1}]', "no_symbol"),
    ("[5]", "no_symbol"),
    ("[[]]", "no_symbol"),
    (" [ ] ", "empty_array"),
    ("<html><body>Service Unavailable</body></html>", "not_json"),
]


def test_accepts_and_rejects(spark):
    msgs = messages(spark, [c[0] for c in CASES], copies=[0, 2])
    ok = {r["offset"]: (r["symbol"], r["price"]) for r in decode.decode_ticks(msgs).collect()}
    bad = {r["offset"]: r["reason"] for r in decode.tick_rejects(msgs).collect()}
    for i, (_, expected) in enumerate(CASES):
        if isinstance(expected, tuple):
            assert ok.get(i) == expected, (i, CASES[i][0])
            assert i not in bad
        else:
            assert bad.get(i) == expected, (i, CASES[i][0])
            assert i not in ok
    # copies count once, and every message lands on exactly one side
    assert len(ok) + len(bad) == len(CASES)
    assert decode.decode_ticks(msgs).count() == len(ok)


def test_old_producer_time_is_repaired(spark):
    import datetime as dt

    from tickwise import schemas

    # whole seconds written as milliseconds read as January 1970
    wrong = dt.datetime(1970, 1, 21, 12, 23, 53, 755000)
    rows = [("stock-analyzer", 0, 0, wrong, 0, None, b'[{"StockSymbol":"A","LastTradePrice":1}]')]
    msgs = spark.createDataFrame(rows, schemas.MESSAGES)
    ts = decode.decode_ticks(msgs).collect()[0]["ts"]
    # 1,772,633.755 "milliseconds" were 1,772,633,755 seconds
    assert ts == dt.datetime(2026, 3, 4, 14, 15, 55)
