"""Declared schemas of the landed tables and of the messages they carry.

Schemas are always declared, never inferred: a reader that infers would change
types when a batch happens to hold only integer prices or only nulls.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Landed messages of a topic (the columns of a Kafka record).
MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

QUOTE_RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

BAR_RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

WATCH_COMMANDS = T.StructType(
    [
        T.StructField("command_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("method", T.StringType()),
        T.StructField("symbol", T.StringType()),
    ]
)

SVM_MODELS = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("kernel", T.StringType()),
        T.StructField("gamma", T.DoubleType()),
        T.StructField("coef0", T.DoubleType()),
        T.StructField("c", T.DoubleType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("trained_at", T.TimestampType()),
        T.StructField("lookback", T.IntegerType()),
        T.StructField("horizon", T.IntegerType()),
        T.StructField("features", T.ArrayType(T.StringType())),
    ]
)

SVM_VECTORS = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("vector_id", T.IntegerType()),
        T.StructField("dual_coef", T.DoubleType()),
        T.StructField("average", T.DoubleType()),
        T.StructField("variance", T.DoubleType()),
        T.StructField("trend", T.DoubleType()),
    ]
)

# When the broker appended each message of the tick topic.
TICK_ARRIVALS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

TABLES = {
    "tick_messages": MESSAGES,
    "tick_arrivals": TICK_ARRIVALS,
    "stat_messages": MESSAGES,
    "quote_responses": QUOTE_RESPONSES,
    "bar_responses": BAR_RESPONSES,
    "watch_commands": WATCH_COMMANDS,
    "svm_models": SVM_MODELS,
    "svm_vectors": SVM_VECTORS,
}

BATCH_STATS_VALUE = "struct<symbol:string,timestamp:double,average:double,variance:double>"
WINDOW_STATS_VALUE = (
    "struct<symbol:string,timestamp:double,variance:double,average:double,"
    "trend:double,prediction:string>"
)
BAR_BODY = (
    "array<struct<date:string,minute:string,label:string,high:double,low:double,"
    "average:double,volume:bigint,notional:double,numberOfTrades:bigint>>"
)

# Canonical decoded tick: one row per accepted message.
TICKS = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
    ]
)

# Topic names used by the producer, the stream job and the dashboard.
TICK_TOPIC = "stock-analyzer"
BATCH_TOPIC = "average-stock-price"
WINDOW_TOPIC = "window-stock-price"
