"""Message topics as DataFrames with the Kafka record columns.

A topic is read either from Kafka (``format="kafka"``) or from landed Parquet
files holding the same columns. Values are never parsed here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import schemas

ENVELOPE = ["key", "value", "topic", "partition", "offset", "timestamp", "timestamp_type"]


def select_topic(messages: DataFrame, topic: str) -> DataFrame:
    """Rows of one topic, copies kept, columns unchanged."""
    return messages.where(F.col("topic") == F.lit(topic)).select(*ENVELOPE)


def read_topic(
    spark: SparkSession,
    topic: str,
    fmt: str = "parquet",
    path: str | None = None,
    options: dict[str, str] | None = None,
    streaming: bool = False,
) -> DataFrame:
    """Read one topic as a batch or streaming source.

    ``fmt="kafka"`` subscribes to ``topic`` with the given options (brokers etc.);
    any file format reads landed records from ``path`` with the declared envelope
    schema and keeps the rows of ``topic``.
    """
    options = dict(options or {})
    reader = spark.readStream if streaming else spark.read
    if fmt == "kafka":
        options.setdefault("subscribe", topic)
        if not streaming:
            options.setdefault("startingOffsets", "earliest")
        df = reader.format("kafka").options(**options).load()
        return df.select(
            "key", "value", "topic", "partition", "offset", "timestamp",
            F.col("timestampType").alias("timestamp_type"),
        )
    df = reader.format(fmt).schema(schemas.MESSAGES).options(**options).load(path)
    return select_topic(df, topic)


def union_topics(*frames: DataFrame) -> DataFrame:
    """Merge topic frames into one topic-tagged stream, keeping duplicates."""
    cols = ["topic", "partition", "offset", "timestamp", "value"]
    out = frames[0].select(*cols)
    for f in frames[1:]:
        out = out.unionByName(f.select(*cols))
    return out
