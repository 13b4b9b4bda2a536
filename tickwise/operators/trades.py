"""Trades that follow published up/down predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.sequence import neighbours, next_known

MESSAGE_ORDER = ("emitted_at", "partition", "offset")


def follow_predictions(predictions: DataFrame, ticks: DataFrame) -> DataFrame:
    """Buy when a symbol's prediction turns to 1, sell when it turns back to 0.

    Both happen at the symbol's first tick at or after the message. A trade without such a
    tick to buy at is left out; one that can't be closed yet has no selling side. A gain on a
    price of 0 is null.
    predictions: partition, offset, symbol, emitted_at, prediction (0 or 1).
    ticks: partition, offset, symbol, ts, price.
    Columns: symbol, trade_no, bought_at, buy_price, sold_at, sell_price, gain.
    """
    day = F.to_date("emitted_at")
    said = predictions.where(F.col("prediction").isNotNull() & F.col("emitted_at").isNotNull())
    said = neighbours(said, ["symbol"], MESSAGE_ORDER, day, F.col("prediction"), before="_before")
    # Turns alternate, and the first one opens a trade.
    turns = said.where(F.col("prediction") != F.coalesce("_before", F.lit(0)))
    turns = neighbours(turns, ["symbol"], MESSAGE_ORDER, day, F.col("emitted_at"), after="_closed", position="_place")
    opened = turns.where(F.col("prediction") == 1).withColumn("trade_no", (F.floor(F.col("_place") / 2) + 1).cast("int"))
    sides = F.array(
        F.struct(F.lit("buy").alias("_side"), F.col("emitted_at").alias("ts")),
        F.struct(F.lit("sell").alias("_side"), F.col("_closed").alias("ts")),
    )
    asked = opened.select("symbol", "trade_no", F.inline(sides)).where(F.col("ts").isNotNull())
    # At equal times an order comes before the tick, so that it gets that tick.
    asked = asked.withColumn("_kind", F.lit(0))
    traded = ticks.select("symbol", "ts", F.lit(1).alias("_kind"), "partition", "offset", F.struct("ts", "price").alias("_tick"))
    events = traded.unionByName(asked, allowMissingColumns=True)
    met = next_known(
        events, ["symbol"], ("ts", "_kind", "partition", "offset"), F.date_trunc("hour", "ts"), "_tick", "_met"
    ).where(F.col("_kind") == 0)

    def side(name: str):
        return F.max(F.when(F.col("_side") == name, F.col("_met")))

    done = met.groupBy("symbol", "trade_no").agg(side("buy").alias("_buy"), side("sell").alias("_sell"))
    return done.where(F.col("_buy").isNotNull()).select(
        "symbol", "trade_no",
        F.col("_buy.ts").alias("bought_at"), F.col("_buy.price").alias("buy_price"),
        F.col("_sell.ts").alias("sold_at"), F.col("_sell.price").alias("sell_price"),
        (F.try_divide("_sell.price", "_buy.price") - 1).alias("gain"),
    )
