"""Jobs over the tick topic: reading, decoding and per-symbol window statistics."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.functions import encode
from tickwise.operators import decode, features, stats, svm
from tickwise.session import run_dir, prepare_session
from tickwise.sources import messages, sinks, tables

# Copies of a landed message share these columns.
MESSAGE_KEY = ("topic", "partition", "offset")
TICK_COLUMNS = ["partition", "offset", "symbol", "ts", "price"]


def tick_messages(spark: SparkSession, base_dir: str, topic: str = schemas.TICK_TOPIC) -> DataFrame:
    """Landed messages of the tick topic, copies kept, nothing parsed."""
    prepare_session(spark)
    return messages.select_topic(tables.read_table(spark, base_dir, "tick_messages"), topic)


def tick_source(spark: SparkSession, base_dir: str, topic: str = schemas.TICK_TOPIC) -> DataFrame:
    """The tick topic as stored: key, value, topic, partition, offset, timestamp,
    timestamp_type; the declared schema, no parsing, no repair."""
    return tick_messages(spark, base_dir, topic)


def ticks(spark: SparkSession, base_dir: str, distinct: bool = True) -> DataFrame:
    """Decoded ticks with the message key (topic, partition, offset, symbol, ts, price)."""
    return decode.decode_ticks(tick_messages(spark, base_dir), distinct=distinct)


def tick_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed ticks, each message once: partition, offset, symbol, ts, price."""
    return ticks(spark, base_dir).select(*TICK_COLUMNS)


def tick_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tick messages that cannot be decoded: partition, offset, value, reason."""
    rejects = decode.tick_rejects(tick_messages(spark, base_dir))
    return rejects.select("partition", "offset", "value", "reason")


def batch_stats(spark: SparkSession, base_dir: str, size: str = "5 seconds") -> DataFrame:
    """Mean and population variance per symbol and tumbling window of ``size``."""
    raw = ticks(spark, base_dir, distinct=False)
    return stats.batch_stats(raw, size, distinct_by=MESSAGE_KEY)


def window_stats(
    spark: SparkSession, base_dir: str, size: str = "30 seconds", slide: str = "10 seconds"
) -> DataFrame:
    """Mean and population variance per symbol and sliding window."""
    raw = ticks(spark, base_dir, distinct=False)
    return stats.window_stats(raw, size, slide, distinct_by=MESSAGE_KEY)


def window_moments(
    spark: SparkSession, base_dir: str, size: str = "30 seconds", slide: str = "10 seconds"
) -> DataFrame:
    """Mean, population variance and trend per symbol and sliding window, in one pass."""
    raw = ticks(spark, base_dir, distinct=False)
    return stats.window_stats(raw, size, slide, distinct_by=MESSAGE_KEY, with_trend=True)


def window_trend(
    spark: SparkSession, base_dir: str, size: str = "30 seconds", slide: str = "10 seconds"
) -> DataFrame:
    """Trend (ticks per price unit) per symbol and sliding window."""
    raw = ticks(spark, base_dir, distinct=False)
    return stats.window_trend(raw, size, slide, distinct_by=MESSAGE_KEY)


def window_price_slope(
    spark: SparkSession, base_dir: str, size: str = "30 seconds", slide: str = "10 seconds"
) -> DataFrame:
    """Slope of price on tick position per symbol and sliding window."""
    raw = ticks(spark, base_dir, distinct=False)
    return stats.window_price_slope(raw, size, slide, distinct_by=MESSAGE_KEY)


def tick_rolling_stats(spark: SparkSession, base_dir: str, lookback: int = 30) -> DataFrame:
    """Per tick: mean, variance and trend of the symbol's last ``lookback`` ticks."""
    return stats.rolling_tick_stats(ticks(spark, base_dir), lookback)


def arrived_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct ticks with ``arrived_at``, the time the broker appended them; ticks whose
    arrival isn't known are left out.

    Both sides have a row for each message, however small their compressed files are, so they
    are merged by key and neither is sent whole to every executor."""
    arrivals = tables.read_table(spark, base_dir, "tick_arrivals").dropDuplicates([*MESSAGE_KEY])
    return ticks(spark, base_dir, distinct=False).dropDuplicates([*MESSAGE_KEY]).join(arrivals.hint("merge"), [*MESSAGE_KEY])


def arrival_batch_stats(spark: SparkSession, base_dir: str, size: str = "5 seconds") -> DataFrame:
    """Mean and variance per symbol over arrival-time micro-batches of ``size``."""
    return stats.arrival_batch_stats(arrived_ticks(spark, base_dir), size)


def late_ticks(
    spark: SparkSession, base_dir: str, size: str = "5 seconds", delay: str = "10 minutes"
) -> DataFrame:
    """Per symbol and window: the ticks that a stream with a watermark of ``delay`` misses,
    as they arrived that long after the window's end. Columns: symbol, window_start,
    window_end, late, late_min_ts, late_max_ts."""
    late = stats.late_windows(arrived_ticks(spark, base_dir), size, delay=delay)
    return late.select("symbol", "window_start", "window_end", "late", "late_min_ts", "late_max_ts")


def window_features(
    spark: SparkSession, base_dir: str, size: str = "30 seconds", slide: str = "10 seconds"
) -> DataFrame:
    """Each window's (average, variance, trend) scaled to unit length."""
    w = window_moments(spark, base_dir, size, slide)
    return features.l2_normalize(w).select(
        "symbol", "window_start", "n_average", "n_variance", "n_trend"
    )


def load_stored_model(
    spark: SparkSession, base_dir: str, model_name: str, models: str | None = None
) -> svm.SigmoidModel:
    """A model of the tables in ``base_dir``, or one that the trainer saved in the folder ``models``."""
    if models:
        return svm.read_model(spark, os.path.join(models, model_name), model_name)
    return svm.load_model(
        tables.read_table(spark, base_dir, "svm_models"),
        tables.read_table(spark, base_dir, "svm_vectors"),
        model_name,
    )


def window_signals(
    spark: SparkSession,
    base_dir: str,
    model_name: str = "trend-svm-01",
    size: str = "30 seconds",
    slide: str = "10 seconds",
) -> DataFrame:
    """Window mean, variance and trend with the stored model's decision and prediction."""
    model = load_stored_model(spark, base_dir, model_name)
    w = window_moments(spark, base_dir, size, slide)
    return svm.predict(w, model)


def _written(spark: SparkSession, df: DataFrame, name: str, topic: str) -> DataFrame:
    """Write messages (with their identifying columns) to a fresh topic folder and
    return what was written."""
    path = os.path.join(run_dir(spark, name), topic)
    sinks.write_messages(df, topic, "parquet", path)
    return spark.read.parquet(path)


def tick_sink(spark: SparkSession, base_dir: str, truncate: bool = True) -> DataFrame:
    """Ticks encoded as tick-topic messages (key = symbol, JSON value), written to a
    topic folder. Columns: partition, offset, key, value."""
    t = ticks(spark, base_dir)
    msgs = t.select(
        "partition", "offset",
        F.encode(F.col("symbol"), "UTF-8").alias("key"),
        F.encode(encode.tick_value(F.col("symbol"), F.col("price"), F.col("ts"), truncate), "UTF-8").alias("value"),
    )
    out = _written(spark, msgs, "tick_sink", schemas.TICK_TOPIC)
    return out.select("partition", "offset", "key", "value")


def batch_stats_sink(spark: SparkSession, base_dir: str, size: str = "5 seconds") -> DataFrame:
    """Batch statistics encoded as four-field messages and written to the batch topic
    folder. Columns: symbol, window_start, value."""
    b = batch_stats(spark, base_dir, size)
    msgs = b.select(
        "symbol", "window_start",
        encode.batch_stats_value(F.col("symbol"), F.col("window_end"), F.col("average"), F.col("variance")).alias("value"),
    )
    out = _written(spark, msgs, "batch_stats_sink", schemas.BATCH_TOPIC)
    return out.select("symbol", "window_start", "value")


def window_stats_sink(
    spark: SparkSession, base_dir: str, model_name: str = "trend-svm-01",
    size: str = "30 seconds", slide: str = "10 seconds",
) -> DataFrame:
    """Window signals encoded as six-field messages and written to the window topic
    folder. Columns: symbol, window_start, value."""
    s = window_signals(spark, base_dir, model_name, size, slide)
    msgs = s.select(
        "symbol", "window_start",
        encode.window_stats_value(
            F.col("symbol"), F.col("window_end"), F.col("variance"), F.col("average"),
            F.col("trend"), F.col("prediction"),
        ).alias("value"),
    )
    out = _written(spark, msgs, "window_stats_sink", schemas.WINDOW_TOPIC)
    return out.select("symbol", "window_start", "value")
