"""Chart series: decoded messages reshaped into per-symbol metric series.

A series point is (symbol, metric, ts, topic, partition, offset, value); the
message key plus the metric identifies it, and (ts, topic, partition, offset)
orders a series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.functions.encode import epoch_seconds

#: Each metric, and the topic whose messages carry it.
METRICS = {
    "price": schemas.TICK_TOPIC,
    "average": schemas.BATCH_TOPIC,
    "variance": schemas.BATCH_TOPIC,
    "window_average": schemas.WINDOW_TOPIC,
    "window_variance": schemas.WINDOW_TOPIC,
    "trend": schemas.WINDOW_TOPIC,
}
POINT_COLUMNS = ["symbol", "metric", "ts", "topic", "partition", "offset", "value"]
POINT_ORDER = ("ts", "topic", "partition", "offset")


def metric_series(routed: DataFrame) -> DataFrame:
    """Six series per symbol from routed messages (see ``decode.route_messages``).

    A tick gives price; a batch statistics message gives average and variance; a
    window message gives window_average, window_variance and trend. Null values
    are dropped; NaN is kept.
    """
    topic = F.col("topic")

    def point(metric: str, value, when) -> F.Column:
        return F.struct(F.lit(metric).alias("metric"), F.when(when, value).alias("value"))

    points = F.array(
        point("price", F.col("price"), topic == schemas.TICK_TOPIC),
        point("average", F.col("average"), topic == schemas.BATCH_TOPIC),
        point("variance", F.col("variance"), topic == schemas.BATCH_TOPIC),
        point("window_average", F.col("average"), topic == schemas.WINDOW_TOPIC),
        point("window_variance", F.col("variance"), topic == schemas.WINDOW_TOPIC),
        point("trend", F.col("trend"), topic == schemas.WINDOW_TOPIC),
    )
    exploded = routed.select(
        "symbol", F.col("emitted_at").alias("ts"), "topic", "partition", "offset",
        F.inline(points),
    )
    return exploded.where(F.col("value").isNotNull()).select(*POINT_COLUMNS)


def select_metric(series: DataFrame, metric: str = "window_average") -> DataFrame:
    """Points of one metric for all symbols, with a UTC clock label HH:mm:ss."""
    return series.where(F.col("metric") == F.lit(metric)).select(
        "symbol", "ts", F.date_format("ts", "HH:mm:ss").alias("label"),
        "topic", "partition", "offset", "value",
    )


def watched(series: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Points whose symbol is on the watchlist (exact match)."""
    return series.join(watchlist.select("symbol").distinct(), "symbol", "left_semi")


def purge(series: DataFrame, removals: DataFrame) -> DataFrame:
    """Drop each symbol's points from before its last removal (``removed_at``)."""
    r = removals.select(F.col("symbol").alias("_rs"), "removed_at")
    cond = (F.col("symbol") == F.col("_rs")) & (F.col("ts") < F.col("removed_at"))
    return series.join(r, cond, "left_anti")


def tail(series: DataFrame, n: int = 100) -> DataFrame:
    """The newest ``n`` points of each (symbol, metric); rank 1 is the newest.

    Planned as a window group limit: every map task keeps only its own newest n
    per series before the shuffle, so a long series never travels whole.
    """
    w = Window.partitionBy("symbol", "metric").orderBy(*[F.col(c).desc() for c in POINT_ORDER])
    ranked = series.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= F.lit(n)).withColumn("rank", F.col("rank").cast("int"))


def distinct_tail(series: DataFrame, n: int = 100) -> DataFrame:
    """``tail`` of points that may be repeated, each counted once.

    Copies of a point have the same rank, and each map task forwards only its own points
    of the ``n`` newest ranks."""
    w = Window.partitionBy("symbol", "metric").orderBy(*[F.col(c).desc() for c in POINT_ORDER])
    ranked = series.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= F.lit(n))
    return ranked.dropDuplicates(["symbol", "metric", *POINT_ORDER]).withColumn("rank", F.col("rank").cast("int"))


def nested(points: DataFrame) -> DataFrame:
    """Per (metric, symbol): points as an array of (x, y), oldest first; x is the
    time in epoch seconds. Input series must already be bounded (see ``tail``)."""
    p = F.struct(
        *[F.col(c) for c in POINT_ORDER],
        epoch_seconds(F.col("ts")).alias("x"),
        F.col("value").alias("y"),
    )
    grouped = points.groupBy("metric", "symbol").agg(F.sort_array(F.collect_list(p)).alias("_p"))
    return grouped.select(
        "metric", "symbol",
        F.transform("_p", lambda e: F.struct(e["x"].alias("x"), e["y"].alias("y"))).alias("points"),
    )
