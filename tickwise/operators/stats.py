"""Per-symbol statistics of prices over event-time windows.

Windows are half-open [start, start + size) with start a multiple of the slide
since the Unix epoch; a tick falls in every window containing its ts.

Plan: ticks are cut into panes whose length is gcd(size, slide), so that every
window is a whole number of panes. Ticks shuffle once, by (symbol, pane); inside
a pane they are deduplicated (optional), numbered in tick order and summarised
(see ``functions.moments``). Pane summaries are tiny and merge in order into
windows. Compared with expanding every tick into size/slide windows, the raw
rows shuffle once instead of size/slide times, and no task ever holds more than
one pane of one symbol: a hot symbol is spread over all of its panes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions import moments as M
from tickwise.functions.durations import micros
from tickwise.session import deal_out

TICK_ORDER = ("ts", "partition", "offset")


def _floor_to(us: Column, step: int) -> Column:
    return us - F.pmod(us, F.lit(step))


def pane_summaries(
    ticks: DataFrame,
    pane: int | str,
    ordered: bool = True,
    distinct_by: tuple[str, ...] | None = None,
    order: tuple[str, ...] = TICK_ORDER,
    also: dict[str, Column] | None = None,
) -> DataFrame:
    """One summary row per (symbol, pane) holding at least one tick.

    Columns: symbol, pane (start, epoch micros), n, s, mean, m2, c, lo, hi.
    ``ordered`` numbers ticks by ``order`` to compute the position co-moment c
    (otherwise c is null and no sort is needed). ``distinct_by`` names message key
    columns: copies of a message share symbol and ts, hence pane, so they are
    dropped inside the same shuffle. ``also`` names further aggregates of a pane's ticks.
    """
    pane_us = micros(pane)
    t = ticks.withColumn("pane", _floor_to(F.unix_micros(F.col("ts")), pane_us))
    if distinct_by or ordered:
        t = deal_out(t, "symbol", "pane")
    if distinct_by:
        t = t.dropDuplicates(["symbol", "pane", *distinct_by])
    if ordered:
        w = Window.partitionBy("symbol", "pane").orderBy(*order)
        t = t.withColumn("_i", F.row_number().over(w) - F.lit(1))
        c = F.covar_pop(F.col("_i").cast("double"), F.col("price")) * F.count(F.lit(1))
    else:
        c = F.lit(None).cast("double")
    n = F.count(F.lit(1))
    return t.groupBy("symbol", "pane").agg(
        n.alias("n"),
        F.sum("price").alias("s"),
        F.avg("price").alias("mean"),
        (F.var_pop("price") * n).alias("m2"),
        c.alias("c"),
        F.min("price").alias("lo"),
        F.max("price").alias("hi"),
        *[column.alias(name) for name, column in (also or {}).items()],
    )


def window_summaries(
    ticks: DataFrame,
    size: int | str,
    slide: int | str | None = None,
    ordered: bool = True,
    distinct_by: tuple[str, ...] | None = None,
) -> DataFrame:
    """One merged summary per (symbol, window) holding at least one tick.

    Columns: symbol, window_start, window_end (timestamps), n, s, mean, m2, c, lo, hi.
    """
    size_us = micros(size)
    slide_us = micros(slide) if slide is not None else size_us
    return merge_panes(pane_summaries(ticks, math.gcd(size_us, slide_us), ordered=ordered, distinct_by=distinct_by), size_us, slide_us)


def _first_window(pane: Column, pane_us: int, size_us: int, slide_us: int) -> Column:
    """Start of the first window that a pane lies in."""
    lo = pane + F.lit(pane_us - size_us)
    return lo + F.pmod(-lo, F.lit(slide_us))


def merge_panes(panes: DataFrame, size_us: int, slide_us: int, also: dict[str, Column] | None = None) -> DataFrame:
    """Window summaries from the summaries of panes as long as gcd(size, slide).

    There can be as many panes as ticks, so they are dealt out to as many tasks.
    ``also`` names further aggregates of a window, over other columns of its panes and the
    window's start in ``_start`` (epoch micros).
    """
    also = also or {}
    pane_us = math.gcd(size_us, slide_us)
    if pane_us == size_us and slide_us == size_us and not also:
        merged = panes.withColumnRenamed("pane", "_start")
    else:
        # A pane [p, p + pane) lies in the windows starting at the multiples of the
        # slide in [p + pane - size, p].
        first = _first_window(F.col("pane"), pane_us, size_us, slide_us)
        last = _floor_to(F.col("pane"), slide_us)
        others = [c for c in panes.columns if also and c not in ("symbol", "pane", *M.SUMMARY_FIELDS)]
        fields = [F.col(f) for f in M.SUMMARY_FIELDS]
        expanded = panes.select(
            "symbol",
            # With a slide above the size, some panes lie in no window.
            F.explode(F.when(first <= last, F.sequence(first, last, F.lit(slide_us)))).alias("_start"),
            F.struct(F.col("pane"), *fields).alias("_p"),
            *others,
        )
        merged = (
            deal_out(expanded, "symbol", "_start").groupBy("symbol", "_start")
            .agg(F.sort_array(F.collect_list("_p")).alias("_ps"), *[column.alias(name) for name, column in also.items()])
            .select("symbol", "_start", M.merge_ordered("_ps").alias("_m"), *also)
            .select("symbol", "_start", *[F.col(f"_m.{f}").alias(f) for f in M.SUMMARY_FIELDS], *also)
        )
    return merged.select(
        "symbol",
        F.timestamp_micros(F.col("_start")).alias("window_start"),
        F.timestamp_micros(F.col("_start") + F.lit(size_us)).alias("window_end"),
        *M.SUMMARY_FIELDS,
        *also,
    )


def stats_columns(with_trend: bool) -> list[Column]:
    cols = [
        "symbol", "window_start", "window_end", "n",
        (F.col("s") / F.col("n")).alias("average"),
        M.variance(F.col("m2"), F.col("n")).alias("variance"),
    ]
    if with_trend:
        cols.append(
            M.trend(F.col("n"), F.col("m2"), F.col("c"), F.col("lo"), F.col("hi")).alias("trend")
        )
    return cols


def batch_stats(
    ticks: DataFrame, size: int | str = "5 seconds", distinct_by: tuple[str, ...] | None = None
) -> DataFrame:
    """Mean and population variance of price per symbol and tumbling window.

    Columns: symbol, window_start, window_end, n, average, variance.
    """
    s = window_summaries(ticks, size, None, ordered=False, distinct_by=distinct_by)
    return s.select(*stats_columns(False))


def window_stats(
    ticks: DataFrame,
    size: int | str = "30 seconds",
    slide: int | str = "10 seconds",
    distinct_by: tuple[str, ...] | None = None,
    with_trend: bool = False,
) -> DataFrame:
    """Mean and population variance (and optionally trend) per symbol and sliding window.

    Columns: symbol, window_start, window_end, n, average, variance[, trend].
    """
    s = window_summaries(ticks, size, slide, ordered=with_trend, distinct_by=distinct_by)
    return s.select(*stats_columns(with_trend))


def window_trend(
    ticks: DataFrame,
    size: int | str = "30 seconds",
    slide: int | str = "10 seconds",
    distinct_by: tuple[str, ...] | None = None,
) -> DataFrame:
    """Trend per symbol and sliding window: cov(i, p) / var(p) in tick order.

    Columns: symbol, window_start, n, trend.
    """
    s = window_summaries(ticks, size, slide, ordered=True, distinct_by=distinct_by)
    return s.select(
        "symbol", "window_start", "n",
        M.trend(F.col("n"), F.col("m2"), F.col("c"), F.col("lo"), F.col("hi")).alias("trend"),
    )


def window_price_slope(
    ticks: DataFrame,
    size: int | str = "30 seconds",
    slide: int | str = "10 seconds",
    distinct_by: tuple[str, ...] | None = None,
) -> DataFrame:
    """Conventional slope of price on tick position per symbol and sliding window.

    Columns: symbol, window_start, n, slope.
    """
    s = window_summaries(ticks, size, slide, ordered=True, distinct_by=distinct_by)
    return s.select("symbol", "window_start", "n", M.slope(F.col("n"), F.col("c")).alias("slope"))


def rolling_tick_stats(
    ticks: DataFrame,
    lookback: int = 30,
    bucket: str = "1 minute",
    chunk: int = 1_000_000,
) -> DataFrame:
    """Per tick: mean, population variance and trend of the symbol's last
    ``lookback`` ticks (in tick order), for ticks with lookback - 1 earlier ticks.

    Ticks are numbered per symbol (``sequence.number_within``), then cut into
    chunks of ``chunk`` positions; the last lookback - 1 ticks of each chunk are
    copied into the next one, so every frame lies inside one chunk and no task
    holds more than ``chunk + lookback`` ticks of a symbol.
    Columns: partition, offset, symbol, ts, average, variance, trend.
    """
    from tickwise.operators.sequence import number_within

    unit = bucket.split()[-1].rstrip("s").lower()
    halo = lookback - 1
    ranked = number_within(ticks, ["symbol"], TICK_ORDER, [F.date_trunc(unit, F.col("ts"))], "_pos")
    own = F.floor(F.col("_pos") / F.lit(chunk)).cast("long")
    copies = F.when(
        F.pmod(F.col("_pos"), F.lit(chunk)) >= F.lit(chunk - halo), F.array(own, own + F.lit(1))
    ).otherwise(F.array(own))
    parts = ranked.select("*", own.alias("_own"), F.explode(copies).alias("_chunk"))
    w = Window.partitionBy("symbol", "_chunk").orderBy("_pos")
    frame = w.rowsBetween(-halo, 0)
    local = (F.col("_pos") - F.col("_chunk") * F.lit(chunk)).cast("double")
    n = F.count("price").over(frame)
    var = F.var_pop("price").over(frame)
    cov = F.covar_pop(local, F.col("price")).over(frame)
    lo, hi = F.min("price").over(frame), F.max("price").over(frame)
    out = parts.select(
        "partition", "offset", "symbol", "ts", "_pos", "_own", "_chunk",
        n.alias("_n"),
        F.avg("price").over(frame).alias("average"),
        var.alias("variance"),
        M.trend(n, var * n, cov * n, lo, hi).alias("trend"),
    )
    return out.where(
        (F.col("_chunk") == F.col("_own")) & (F.col("_pos") >= F.lit(halo))
    ).select("partition", "offset", "symbol", "ts", "average", "variance", "trend")


def arrival_batch_stats(ticks: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Mean and population variance per symbol and arrival batch of ``size``.

    ``ticks`` have their arrival time in ``arrived_at``. Batches are aligned to the epoch,
    as micro-batches of a fixed trigger are.
    Columns: symbol, batch_start, batch_end, n, average, variance.
    """
    size_us = micros(size)
    out = ticks.groupBy("symbol", _floor_to(F.unix_micros("arrived_at"), size_us).alias("_b")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("price").alias("average"),
        F.var_pop("price").alias("variance"),
    )
    return out.select(
        "symbol",
        F.timestamp_micros(F.col("_b")).alias("batch_start"),
        F.timestamp_micros(F.col("_b") + F.lit(size_us)).alias("batch_end"),
        "n", "average", "variance",
    )


def late_windows(
    ticks: DataFrame, size: int | str, slide: int | str | None = None, delay: int | str = 0
) -> DataFrame:
    """Per symbol and window: its ticks that arrived ``delay`` after its end, or later.

    ``ticks`` have their arrival time in ``arrived_at``. Only late ticks are shuffled.
    Columns: symbol, window_start, window_end, late, late_min_ts,
    late_max_ts, last_arrival.
    """
    size_us = micros(size)
    slide_us = micros(slide) if slide is not None else size_us
    us = F.unix_micros("ts")
    earliest = us - F.lit(size_us - 1)
    first, last = earliest + F.pmod(-earliest, F.lit(slide_us)), _floor_to(us, slide_us)
    starts = F.when(first <= last, F.sequence(first, last, F.lit(slide_us)))
    late = ticks.select("symbol", "ts", "price", "arrived_at", F.explode(starts).alias("_start")).where(
        F.unix_micros("arrived_at") >= F.col("_start") + F.lit(size_us + micros(delay))
    )
    return late.groupBy("symbol", "_start").agg(
        F.count(F.lit(1)).alias("late"),
        F.min("ts").alias("late_min_ts"),
        F.max("ts").alias("late_max_ts"),
        F.max("arrived_at").alias("last_arrival"),
    ).select(
        "symbol",
        F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_start") + F.lit(size_us)).alias("window_end"),
        "late", "late_min_ts", "late_max_ts", "last_arrival",
    )


def window_corrections(ticks: DataFrame, size: int | str = "30 seconds", slide: int | str = "10 seconds") -> DataFrame:
    """Windows that got ticks after their end: what was known then, and what is right now.

    ``ticks`` are distinct and have their arrival time in ``arrived_at``. They are read and
    shuffled once: each pane also sums the ticks that all of its windows had in time, and
    lists the others, so that every window can add up those that it had by its end. Late
    prices are never taken off a total, which would lose what is small beside them.
    Columns: symbol, window_start, window_end, first_n, first_average (null if nothing had
    arrived by the window's end), n, average, variance, trend, corrected_at.
    """
    size_us, slide_us = micros(size), micros(slide)
    pane_us = math.gcd(size_us, slide_us)
    ended = F.unix_micros("arrived_at") - F.lit(size_us)
    # The first window that still had the tick in time, and the first that its pane is in.
    in_time = _floor_to(ended, slide_us) + F.lit(slide_us)
    first = _first_window(_floor_to(F.unix_micros("ts"), pane_us), pane_us, size_us, slide_us)
    late = F.coalesce(in_time > first, F.lit(False))
    known = {
        "_punctual": F.count_if(~late),
        "_sum": F.sum(F.when(~late, F.col("price"))),
        "_late": F.collect_list(F.when(late, F.struct(in_time.alias("start"), F.col("price").alias("price")))),
        "_newest": F.max("arrived_at"),
    }
    panes = pane_summaries(ticks, pane_us, also=known)
    had = F.filter("_late", lambda tick: tick["start"] <= F.col("_start"))
    first_sum = F.aggregate(had, F.coalesce("_sum", F.lit(0.0)), lambda total, tick: total + tick["price"])
    merged = merge_panes(panes, size_us, slide_us, also={
        "first_n": F.sum(F.col("_punctual") + F.size(had)),
        # In the order of panes, so that the sum doesn't depend on how they are dealt out.
        "_first_sum": F.aggregate(F.sort_array(F.collect_list(F.struct("_p.pane", first_sum.alias("s")))), F.lit(0.0), lambda total, pane: total + pane["s"]),
        "corrected_at": F.max("_newest"),
    })
    return merged.where(F.col("first_n") < F.col("n")).select(
        "symbol", "window_start", "window_end", "first_n",
        F.when(F.col("first_n") > 0, F.col("_first_sum") / F.col("first_n")).alias("first_average"),
        *stats_columns(True)[3:],
        "corrected_at",
    )


def streaming_panes(ticks: DataFrame, pane: int | str, delay: int | str) -> DataFrame:
    """Pane summaries of a tick stream, from one stateful aggregation.

    The watermark (``delay`` behind the newest tick time) bounds the state and decides which
    late ticks are dropped. Streams cannot number rows, so a pane's ticks are held as a
    set, each once and copies of a message not again, and sorted into tick order.
    Columns as ``pane_summaries``, and newest: the pane's newest tick time, in epoch micros.
    """
    t = ticks.withWatermark("ts", f"{micros(delay)} microseconds").withColumn("w", F.window("ts", f"{micros(pane)} microseconds"))
    tick = F.struct(F.unix_micros("ts").alias("ts"), "partition", "offset", "price")
    g = t.groupBy("w", "symbol").agg(F.sort_array(F.collect_set(tick)).alias("ticks"))
    g = g.select("symbol", F.unix_micros("w.start").alias("pane"), F.col("ticks.price").alias("p"), F.get("ticks", F.size("ticks") - 1)["ts"].alias("newest"))
    g = g.withColumns({"n": F.size("p").cast("long"), "s": F.aggregate("p", F.lit(0.0), lambda a, b: a + b)}).withColumn("mean", F.col("s") / F.col("n"))
    off = F.transform("p", lambda x, i: F.struct((x - F.col("mean")).alias("d"), (i - (F.col("n") - 1) / F.lit(2.0)).alias("i")))
    m2 = F.aggregate("off", F.lit(0.0), lambda a, x: a + x["d"] * x["d"])
    c = F.aggregate("off", F.lit(0.0), lambda a, x: a + x["d"] * x["i"])
    return g.withColumn("off", off).select(
        "symbol", "pane", "n", "s", "mean", m2.alias("m2"), c.alias("c"), F.array_min("p").alias("lo"), F.array_max("p").alias("hi"), "newest"
    )
