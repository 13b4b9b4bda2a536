"""Checks of the feed: published statistics against ticks, and gaps between ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.functions.durations import micros

#: How much time before its emission a message of each topic covers.
SPANS = {schemas.BATCH_TOPIC: "5 seconds", schemas.WINDOW_TOPIC: "30 seconds"}


def audit_stats(messages: DataFrame, ticks: DataFrame, limit: float = 0.01) -> DataFrame:
    """Each published statistics message beside the same statistics of its ticks.

    A message covers the ticks of its symbol in the span before ``emitted_at``. It agrees
    if its average differs by at most ``limit`` of the true one. Ticks and spans meet on
    (symbol, five seconds), so a hot symbol is spread over time.
    Columns: topic, partition, offset, symbol, emitted_at, published_average,
    published_variance, n, average, variance, status (agrees, differs or no_ticks).
    """
    step = min(map(micros, SPANS.values()))
    span = F.create_map(*[F.lit(x) for topic, length in SPANS.items() for x in (topic, micros(length))])[F.col("topic")]
    sent = messages.where(F.col("topic").isin(*SPANS)).withColumn("_span", span)
    end = F.unix_micros("emitted_at")
    buckets = F.sequence(F.floor((end - F.col("_span")) / step), F.floor((end - 1) / step))
    asked = sent.where(F.col("emitted_at").isNotNull()).select("symbol", "emitted_at", "_span").distinct()
    asked = asked.select("*", F.explode(buckets).alias("_bucket"))
    at = F.unix_micros("ts")
    priced = ticks.select("symbol", at.alias("_at"), "price", F.floor(at / step).alias("_bucket"))
    inside = (F.col("_at") >= end - F.col("_span")) & (F.col("_at") < end)
    found = asked.join(priced, ["symbol", "_bucket"]).where(inside).groupBy("symbol", "emitted_at", "_span").agg(
        F.count(F.lit(1)).alias("n"), F.avg("price").alias("_average"), F.var_pop("price").alias("_variance")
    )
    off = F.abs(F.col("average") - F.col("_average"))
    status = (
        F.when(F.col("n").isNull(), "no_ticks")
        .when(off <= F.lit(limit) * F.abs("_average"), "agrees")
        .otherwise("differs")
    )
    return sent.join(found, ["symbol", "emitted_at", "_span"], "left").select(
        "topic", "partition", "offset", "symbol", "emitted_at",
        F.col("average").alias("published_average"), F.col("variance").alias("published_variance"),
        F.coalesce("n", F.lit(0)).alias("n"), F.col("_average").alias("average"), F.col("_variance").alias("variance"),
        status.alias("status"),
    )


def _days(start: str, end: str):
    return F.explode(F.sequence(F.to_date(F.timestamp_micros(start)), F.to_date(F.timestamp_micros(end)))).alias("_day")


def feed_gaps(intervals: DataFrame, ticks: DataFrame, polls: DataFrame, min_gap: str = "30 seconds") -> DataFrame:
    """Stretches longer than ``min_gap`` in which a watched symbol got no tick.

    ``intervals`` are those of ``watchlist.watch_intervals``; an open one ends with the
    newest tick of all symbols. ``polls`` have symbol, requested_at and failed. Ticks are
    compared within their minute, and only minutes along an interval, so no task holds all
    ticks of a symbol.
    Columns: symbol, interval_no, gap_start, gap_end, seconds, polls, failed.
    """
    newest = ticks.agg(F.max(F.unix_micros("ts"))).first()[0]
    spans = intervals.select(
        "symbol", "interval_no", F.unix_micros("valid_from").alias("_from"),
        F.coalesce(F.unix_micros("valid_to"), F.lit(newest).cast("long")).alias("_to"),
        F.col("valid_to").isNull().alias("_open"),
    ).where("_to > _from")
    at = ticks.select("symbol", F.unix_micros("ts").alias("_at"), F.to_date("ts").alias("_day"))
    watched = spans.select("*", _days("_from", "_to")).join(at, ["symbol", "_day"])
    watched = watched.where("_at >= _from and (_open or _at < _to)")
    minute = ["symbol", "interval_no", "_minute"]
    watched = watched.select("symbol", "interval_no", F.floor(F.col("_at") / 60_000_000).alias("_minute"), "_at")
    before = F.lag("_at").over(Window.partitionBy(*minute).orderBy("_at"))
    within = watched.select("symbol", "interval_no", before.alias("_start"), F.col("_at").alias("_end"))
    runs = watched.groupBy(*minute).agg(F.min("_at").alias("_low"), F.max("_at").alias("_high")).drop("_minute")
    for mark in ("_from", "_to"):
        runs = runs.unionByName(spans.select("symbol", "interval_no", F.col(mark).alias("_low"), F.col(mark).alias("_high")))
    before = F.lag("_high").over(Window.partitionBy("symbol", "interval_no").orderBy("_low", "_high"))
    between = runs.select("symbol", "interval_no", before.alias("_start"), F.col("_low").alias("_end"))
    gaps = within.unionByName(between).where(F.col("_end") - F.col("_start") > micros(min_gap))

    key = ["symbol", "interval_no", "_start", "_end"]
    asked = polls.select("symbol", F.unix_micros("requested_at").alias("_at"), F.to_date("requested_at").alias("_day"), "failed")
    made = gaps.select("*", _days("_start", "_end")).join(asked, ["symbol", "_day"]).where("_at >= _start and _at < _end")
    made = made.groupBy(*key).agg(F.count(F.lit(1)).alias("polls"), F.count_if("failed").alias("failed"))
    return gaps.join(made, key, "left").select(
        "symbol", "interval_no", F.timestamp_micros("_start").alias("gap_start"), F.timestamp_micros("_end").alias("gap_end"),
        ((F.col("_end") - F.col("_start")) / 1e6).alias("seconds"),
        F.coalesce("polls", F.lit(0)).alias("polls"), F.coalesce("failed", F.lit(0)).alias("failed"),
    )


def missing_ticks(expected: DataFrame, ticks: DataFrame, within: str = "1500 milliseconds") -> DataFrame:
    """Rows of ``expected`` (seq, symbol, ts, price) without a tick of their symbol less than
    ``within`` before or after them.

    Rows and ticks meet on (symbol, a bucket of that length); a row asks for its own bucket
    and both beside it, so a hot symbol is spread over time.
    """
    step = micros(within)
    at = F.unix_micros("ts")
    bucket = F.floor(at / step)
    asked = expected.select("seq", "symbol", at.alias("_asked"), F.explode(F.sequence(bucket - 1, bucket + 1)).alias("_bucket"))
    there = ticks.select("symbol", at.alias("_at"), bucket.alias("_bucket"))
    near = F.abs(F.col("_at") - F.col("_asked")) < step
    found = asked.join(there, ["symbol", "_bucket"]).where(near).select("seq").distinct()
    return expected.join(found, "seq", "left_anti").select("seq", "symbol", "ts", "price")
