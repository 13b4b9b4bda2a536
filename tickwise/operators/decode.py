"""Decode landed messages into typed rows.

Messages are parsed once (the parse sits behind a generator so that later filters
on decoded fields cannot be pushed below it and re-run the JSON parser). Copies of
a message share (topic, partition, offset); they decode identically, so
deduplication runs on the narrow decoded rows rather than on the raw payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.functions import decode as D
from tickwise.session import allow_repeated_names, deal_out

MESSAGE_KEY = ["topic", "partition", "offset"]


def _parse_once(messages: DataFrame, parsed, *keep: str) -> DataFrame:
    """Attach column ``_parsed`` computed by exactly one evaluation of ``parsed``."""
    allow_repeated_names(messages.sparkSession)
    return messages.select(*keep, F.explode(F.array(parsed)).alias("_parsed"))


def classify_ticks(messages: DataFrame) -> DataFrame:
    """Every tick message with its decoded fields and reject reason (null if accepted).

    Columns: topic, partition, offset, ts, symbol, price, reason, value.
    """
    parsed = _parse_once(
        messages,
        D.parse_tick_value(F.col("value")),
        "topic", "partition", "offset", "timestamp", "value",
    )
    parsed = _parse_once(parsed, D.tick_message(F.col("_parsed")), "topic", "partition", "offset", "timestamp", "value")
    fields = D.tick_fields(F.col("_parsed"), F.col("value"))
    return parsed.select(
        "topic", "partition", "offset",
        D.repaired_time(F.col("timestamp")).alias("ts"),
        fields["symbol"].alias("symbol"),
        fields["price"].alias("price"),
        fields["reason"].alias("reason"),
        "value",
    )


def decode_ticks(messages: DataFrame, distinct: bool = True) -> DataFrame:
    """Typed ticks (partition, offset, symbol, ts, price) of the accepted messages.

    With ``distinct`` each (topic, partition, offset) counts once. Operators that
    shuffle ticks anyway (window statistics) take ``distinct=False`` input and drop
    copies inside their own shuffle instead.
    """
    ticks = classify_ticks(messages).where(F.col("reason").isNull()).select(
        "topic", "partition", "offset", "symbol", "ts", "price"
    )
    if distinct:
        # Copies decode to identical rows, so grouping on every (narrow) column is
        # the same as grouping on the message key, and plans as a hash aggregate
        # with map-side partial deduplication.
        ticks = ticks.dropDuplicates()
    return ticks


def tick_rejects(messages: DataFrame) -> DataFrame:
    """The quarantine of ``decode_ticks``: one row per distinct rejected message,
    with the payload as UTF-8 text and the reason."""
    rejects = (
        classify_ticks(messages)
        .where(F.col("reason").isNotNull())
        .select("topic", "partition", "offset", "reason", "value")
        .dropDuplicates(MESSAGE_KEY)
    )
    return rejects.select(
        "topic", "partition", "offset",
        D.utf8_text(F.col("value")).alias("value"),
        "reason",
    )


def route_messages(merged: DataFrame, distinct: bool = True) -> DataFrame:
    """Decode a merged topic stream, each topic with its own schema.

    stock-analyzer rows decode as ticks (price set, emitted_at = tick time);
    average-stock-price rows give average and variance; window-stock-price rows add
    trend and prediction. Rows of other topics, unparsable values and messages
    without a symbol give nothing. With ``distinct`` each (topic, partition,
    offset) counts once (stream consumers that keep bounded state deduplicate in
    that state instead). Columns: topic, partition, offset, symbol, emitted_at, price, average,
    variance, trend, prediction.
    """
    ticks = decode_ticks(
        merged.where(F.col("topic") == schemas.TICK_TOPIC), distinct=False
    ).select(
        "topic", "partition", "offset", "symbol",
        F.col("ts").alias("emitted_at"),
        "price",
        F.lit(None).cast("double").alias("average"),
        F.lit(None).cast("double").alias("variance"),
        F.lit(None).cast("double").alias("trend"),
        F.lit(None).cast("int").alias("prediction"),
    )
    stats = merged.where(F.col("topic").isin(schemas.BATCH_TOPIC, schemas.WINDOW_TOPIC))
    stats = _parse_once(
        stats,
        F.from_json(F.col("value").cast("string"), schemas.WINDOW_STATS_VALUE),
        "topic", "partition", "offset",
    ).where(F.col("_parsed.symbol").isNotNull())
    is_window = F.col("topic") == schemas.WINDOW_TOPIC
    prediction = F.col("_parsed.prediction")
    stats = stats.select(
        "topic", "partition", "offset",
        F.col("_parsed.symbol").alias("symbol"),
        F.timestamp_micros(
            F.round(F.col("_parsed.timestamp") * F.lit(1_000_000)).cast("long")
        ).alias("emitted_at"),
        F.lit(None).cast("double").alias("price"),
        F.col("_parsed.average").alias("average"),
        F.col("_parsed.variance").alias("variance"),
        F.when(is_window, F.col("_parsed.trend")).alias("trend"),
        F.when(is_window & prediction.isin("0", "1"), prediction.cast("int")).alias("prediction"),
    )
    routed = ticks.unionByName(stats)
    return deal_out(routed, *MESSAGE_KEY).dropDuplicates(MESSAGE_KEY) if distinct else routed
