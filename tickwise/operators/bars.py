"""Stored daily chart responses: minute bars per symbol and day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise import schemas
from tickwise.session import path_exists, run_dir

BAR_ORDER = ("symbol", "day", "pos")


def _parsed_responses(responses: DataFrame) -> DataFrame:
    """Successful responses with a parseable array body, the parsed bars in column ``bars``."""
    r = responses.where(
        (F.col("status") == 200) & F.ltrim(F.col("body")).startswith("[")
    )
    parsed = r.select(
        "request_id", "symbol", "day", "fetched_at",
        F.explode(F.array(F.from_json(F.col("body"), schemas.BAR_BODY))).alias("bars"),
    )
    return parsed.where(F.col("bars").isNotNull())


def latest_responses(responses: DataFrame) -> DataFrame:
    """Per (symbol, day), the newest successful response (latest fetched_at, then
    larger request_id). Planned as a group limit of one: each map task forwards
    only its own newest response per day, so bodies that lose never shuffle."""
    parsed = _parsed_responses(responses)
    w = Window.partitionBy("symbol", "day").orderBy(F.col("fetched_at").desc(), F.col("request_id").desc())
    return parsed.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def bar_rows(latest: DataFrame) -> DataFrame:
    """Every element of each chosen response, with its 0-based array position.

    Columns: symbol, day, pos, request_id, fetched_at, minute, average, high, low, volume.
    """
    return latest.select(
        "symbol", "day", "request_id", "fetched_at", F.posexplode("bars").alias("pos", "bar")
    ).select(
        "symbol", "day", F.col("pos").cast("int").alias("pos"), "request_id", "fetched_at",
        F.col("bar.minute").alias("minute"),
        F.col("bar.average").alias("average"),
        F.col("bar.high").alias("high"),
        F.col("bar.low").alias("low"),
        F.col("bar.volume").alias("volume"),
    )


def load_bars(
    responses: DataFrame, end_day: str | dt.date = "2026-03-08", days: int = 30
) -> DataFrame:
    """Minute bars of the ``days`` days ending at ``end_day``: one row per bar with
    a price. Columns: symbol, day, pos, minute, average; history order (day, pos).
    """
    end = F.lit(str(end_day)).cast("date")
    in_range = responses.where(F.col("day").between(F.date_sub(end, days - 1), end))
    bars = bar_rows(latest_responses(in_range))
    return bars.where(F.col("average").isNotNull()).select("symbol", "day", "pos", "minute", "average")


BAR_TABLE = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("minute", T.StringType()),
        T.StructField("average", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        # True on the one row that remembers the response of a day without bars.
        T.StructField("empty", T.BooleanType()),
        T.StructField("day", T.DateType()),
    ]
)
BAR_TABLE_COLUMNS = [
    "symbol", "day", "minute", "average", "high", "low", "volume", "request_id", "fetched_at", "empty",
]


def _read(spark, path: str) -> DataFrame:
    return spark.read.schema(BAR_TABLE).parquet(path).select(*BAR_TABLE_COLUMNS)


def read_bar_table(spark, path: str) -> DataFrame:
    """The minute-bar table: symbol, day, minute, average, high, low, volume, request_id."""
    return _read(spark, path).where(~F.col("empty")).select(
        "symbol", "day", "minute", "average", "high", "low", "volume", "request_id"
    )


def refresh_bar_table(spark, responses: DataFrame, path: str) -> None:
    """Upsert the newest successful response of each (symbol, day) into the bar table
    at ``path`` (Parquet, partitioned by day).

    A day partition is rewritten only when a response for it is newer (fetched_at,
    then request_id) than the one its rows came from; rewritten days are staged in
    the shared folder first, so the table is never read and overwritten in one
    plan. A newer response without bars clears its day. Rerunning with the same input
    changes nothing.
    """
    latest = latest_responses(responses)
    empty = latest.where(F.size("bars") == 0).select("symbol", "day", "request_id", "fetched_at", F.lit(True).alias("empty"))
    bars = bar_rows(latest).withColumn("empty", F.lit(False)).select(*BAR_TABLE_COLUMNS)
    incoming = bars.unionByName(empty, allowMissingColumns=True)
    if not path_exists(spark, path):
        incoming.write.mode("overwrite").partitionBy("day").parquet(path)
        return
    current = _read(spark, path)
    newest_new = incoming.groupBy("symbol", "day").agg(
        F.max(F.struct("fetched_at", "request_id")).alias("_new")
    )
    newest_old = current.groupBy("symbol", "day").agg(
        F.max(F.struct("fetched_at", "request_id")).alias("_old")
    )
    changed = newest_new.join(newest_old, ["symbol", "day"], "left").where(
        F.col("_old").isNull() | (F.col("_new") > F.col("_old"))
    ).select("symbol", "day")
    days = changed.select("day").distinct()
    merged = (
        current.join(days, "day", "left_semi")
        .join(changed, ["symbol", "day"], "left_anti")
        .unionByName(incoming.join(changed, ["symbol", "day"], "left_semi"))
    )
    _replace_days(merged, path)


def _replace_days(rows: DataFrame, path: str) -> None:
    """Put ``rows`` in place of the days that they belong to in the table at ``path``.

    They may come from that table, so they are staged in the shared folder first.
    """
    spark, stage = rows.sparkSession, run_dir(rows.sparkSession, "changed-days")
    rows.write.partitionBy("day").parquet(stage)
    staged = spark.read.schema(rows.schema).parquet(stage)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


TICK_BARS = (
    "symbol string, minute string, average double, high double, low double, open double, "
    "close double, ticks bigint, day date"
)
TICK_BAR_KEY = ["symbol", "day", "minute"]
TICK_BAR_VALUES = ["average", "high", "low", "open", "close", "ticks"]


def tick_bars(ticks: DataFrame) -> DataFrame:
    """One bar per symbol and UTC minute with a tick; ``ticks`` are distinct.

    Open and close are the first and last price in (ts, partition, offset) order.
    Columns: symbol, day, minute, average, high, low, open, close, ticks.
    """
    order = F.struct("ts", "partition", "offset")
    bars = ticks.groupBy("symbol", F.date_trunc("minute", "ts").alias("_minute")).agg(
        F.avg("price").alias("average"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.min_by("price", order).alias("open"),
        F.max_by("price", order).alias("close"),
        F.count(F.lit(1)).alias("ticks"),
    )
    return bars.select(
        "symbol", F.to_date("_minute").alias("day"), F.date_format("_minute", "HH:mm").alias("minute"), *TICK_BAR_VALUES
    )


def read_tick_bars(spark, path: str) -> DataFrame:
    """The bars at ``path``: symbol, day, minute, average, high, low, open, close, ticks."""
    return spark.read.schema(TICK_BARS).parquet(path).select(*TICK_BAR_KEY, *TICK_BAR_VALUES)


def update_tick_bars(spark, ticks: DataFrame, path: str) -> None:
    """Bring the table at ``path`` up to date with ``ticks``.

    Only days with a new or changed bar are rewritten; ticks only ever join a bar, so a
    changed one has another number of them. Bars of minutes without ``ticks`` stay.
    """
    bars = tick_bars(ticks)
    if not path_exists(spark, path):
        bars.repartitionByRange("day", "symbol").write.partitionBy("day").parquet(path)
        return
    stored = read_tick_bars(spark, path)
    days = bars.join(stored, [*TICK_BAR_KEY, "ticks"], "left_anti").select("day").distinct()
    others = stored.join(bars, TICK_BAR_KEY, "left_anti")
    _replace_days(bars.unionByName(others).join(days, "day", "left_semi"), path)
