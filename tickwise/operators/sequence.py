"""Positions of rows within a key, without putting a whole key in one task.

A per-symbol ``row_number()`` over all ticks sends every tick of a symbol to one
task; a hot symbol then holds a large share of all rows in a single task. Here rows
are cut into buckets that follow the order (for ticks, a time bucket): buckets
are counted, the counts are summed over earlier buckets per key (a small table:
one row per bucket), and rows are numbered inside their own bucket only. No task
holds more than one bucket of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_count(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column],
    bucket: Sequence[Column],
    weight: Column | None = None,
    name: str = "run",
) -> DataFrame:
    """Add ``name``: the total ``weight`` (default 1) of the rows of the same key
    at or before each row in ``order``.

    ``bucket`` must be non-decreasing along ``order`` within a key (for example the
    time bucket of ``ts`` when ``ts`` leads the order). With weight 1 the value
    minus one is the row's 0-based position; rows of weight 0 (probes) get the
    number of weighted rows at or before them.
    """
    key = list(key)
    bcols = [f"_b{i}" for i in range(len(bucket))]
    w = weight if weight is not None else F.lit(1)
    b = df.select("*", *[c.alias(n) for c, n in zip(bucket, bcols)], w.cast("long").alias("_w"))
    counts = b.groupBy(*key, *bcols).agg(F.sum("_w").alias("_cnt"))
    before = Window.partitionBy(*key).orderBy(*bcols).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        *key, *bcols, F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_start")
    )
    joined = b.join(starts, [*key, *bcols])
    within = Window.partitionBy(*key, *bcols).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = joined.withColumn(name, F.col("_start") + F.sum("_w").over(within))
    return out.drop(*bcols, "_w", "_start")


def number_within(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column],
    bucket: Sequence[Column],
    name: str = "pos",
) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its key in ``order``."""
    out = running_count(df, key, order, bucket, None, "_run")
    return out.withColumn(name, F.col("_run") - F.lit(1)).drop("_run")


def neighbours(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    value: Column,
    before: str | None = None,
    after: str | None = None,
    position: str | None = None,
) -> DataFrame:
    """Add what each row's neighbours in ``order`` hold, and the row's 0-based position.

    ``before`` and ``after`` name columns for the ``value`` of the row before and after it
    within its key (null at the ends). Each bucket is summed up by its count and its first
    and last value; the summaries are combined along the key, and rows only meet the rows and
    the summary of their own bucket. ``bucket`` must be non-decreasing along ``order``.
    """
    rows = df.select("*", bucket.alias("_bucket"), F.struct(value.alias("v")).alias("_value"))
    place = F.struct(*order)
    ends = rows.groupBy(*key, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), F.min_by("_value", place).alias("_first"), F.max_by("_value", place).alias("_last")
    )
    along = Window.partitionBy(*key).orderBy("_bucket")
    earlier = F.sum("_n").over(along.rowsBetween(Window.unboundedPreceding, -1))
    ends = ends.select(
        *key, "_bucket", F.coalesce(earlier, F.lit(0)).alias("_start"),
        F.lag("_last").over(along).alias("_came"), F.lead("_first").over(along).alias("_comes"),
    )
    within = Window.partitionBy(*key, "_bucket").orderBy(*order)
    added = {
        before: F.coalesce(F.lag("_value").over(within), F.col("_came"))["v"],
        after: F.coalesce(F.lead("_value").over(within), F.col("_comes"))["v"],
        position: F.col("_start") + F.row_number().over(within) - 1,
    }
    found = rows.join(ends, [*key, "_bucket"])
    return found.select(*df.columns, *[column.alias(name) for name, column in added.items() if name])


def next_known(
    df: DataFrame, key: Sequence[str], order: Sequence[str], bucket: Column, value: str, name: str
) -> DataFrame:
    """Add ``name``: the first ``value`` that isn't null at or after each row of its key.

    Buckets as in ``neighbours``: each passes only its first known value to earlier ones.
    """
    rows = df.select("*", bucket.alias("_bucket"))
    firsts = rows.groupBy(*key, "_bucket").agg(
        F.min_by(value, F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_first")
    )
    later = Window.partitionBy(*key).orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    firsts = firsts.select(*key, "_bucket", F.last("_first", ignorenulls=True).over(later).alias("_later"))
    # Read backwards, the nearest following value is the last one seen.
    back = Window.partitionBy(*key, "_bucket").orderBy(*[F.desc(c) for c in order])
    seen = F.last(value, ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.join(firsts, [*key, "_bucket"]).select(*df.columns, F.coalesce(seen, F.col("_later")).alias(name))
