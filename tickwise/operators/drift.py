"""How far the features of a day's windows are from those a classifier learned from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import deal_out


def value_counts(examples: DataFrame, windows: DataFrame, features: dict[str, str]) -> DataFrame:
    """How often each value occurs: feature, day (null for examples), value, n.

    ``features`` maps a feature's name to its column; ``windows`` have ``window_start``.
    """
    each = F.inline(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(c).alias("value")) for n, c in features.items()]))
    learned = examples.select(F.lit(None).cast("date").alias("day"), each)
    given = windows.select(F.to_date("window_start").alias("day"), each)
    return learned.unionByName(given).groupBy("feature", "day", "value").agg(F.count(F.lit(1)).alias("n"))


def distances(counts: DataFrame, cells: int = 64) -> DataFrame:
    """Per day and feature, the area between the distribution of the day's windows and that
    of the examples (the first Wasserstein distance).

    ``counts`` are those of ``value_counts``, stored, as they are read several times. The
    values of a feature are cut at quantiles into ``cells``. A cell needs only the counts
    below it and its own values, so no task holds a whole day. The driver gets the cuts of
    each feature and the list of days.
    Columns: day, feature, windows, training_mean, window_mean, distance. Without examples the
    mean and the distance are null.
    """
    total = F.sum("n")
    sums = counts.groupBy("feature", "day").agg(total.alias("_all"), (F.sum(F.col("value") * F.col("n")) / total).alias("_mean"))
    sums = sums.collect()
    learned = {r["feature"]: r for r in sums if r["day"] is None}
    days = [r for r in sums if r["day"] is not None]
    spark = counts.sparkSession
    known = spark.createDataFrame(
        [(r["day"], r["feature"], r["_all"], getattr(learned.get(r["feature"]), "_mean", None), r["_mean"]) for r in days],
        "day date, feature string, windows long, training_mean double, window_mean double",
    )
    if not days or not learned:
        return known.withColumn("distance", F.lit(None).cast("double"))

    shares = [i / cells for i in range(cells)]
    cuts = {
        r["feature"]: sorted(set(r["_cuts"]))
        for r in counts.groupBy("feature").agg(F.percentile_approx("value", shares).alias("_cuts")).collect()
    }
    day_list = F.array(*[F.lit(d) for d in sorted({r["day"] for r in days})])
    parts = [_areas(counts, name, cuts[name], day_list, learned[name]["_all"]) for name in learned]
    areas = parts[0]
    for part in parts[1:]:
        areas = areas.unionByName(part)
    areas = areas.groupBy("day", "feature").agg(F.sum("_area").alias("distance"))
    return known.join(areas, ["day", "feature"])


def _areas(counts: DataFrame, feature: str, cuts: Sequence[float], days, examples: int) -> DataFrame:
    """The pieces of the area between two neighbouring values: day, feature, _area."""
    edges = F.array(*[F.lit(float(c)) for c in cuts])
    cell = F.size(F.filter(edges, lambda cut: cut <= F.col("value"))).alias("_cell")
    here = counts.where(F.col("feature") == feature).select("day", "value", "n", cell)
    none = F.lit(0).cast("long")
    learned = here.where(F.col("day").isNull()).select(F.explode(days).alias("day"), "value", F.col("n").alias("_learned"), none.alias("_given"), "_cell")
    given = here.where(F.col("day").isNotNull()).select("day", "value", none.alias("_learned"), F.col("n").alias("_given"), "_cell")
    # A row at each cut gives every cell a value to start from.
    starts = counts.sparkSession.range(1).select(F.explode(days).alias("day")).select(
        "day", F.explode(edges).alias("value"), none.alias("_learned"), none.alias("_given")
    ).select("*", cell)
    rows = learned.unionByName(given).unionByName(starts)
    below = Window.partitionBy("day").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("day", "_cell").agg(F.sum("_learned").alias("_l"), F.sum("_given").alias("_g"))
    sums = sums.select(
        "day", "_cell", F.coalesce(F.sum("_l").over(below), none).alias("_l"), F.coalesce(F.sum("_g").over(below), none).alias("_g"),
        F.sum("_g").over(Window.partitionBy("day")).alias("_all"),
    )
    inside = Window.partitionBy("day", "_cell").orderBy("value")
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upper = F.coalesce(F.lead("value").over(inside), F.get(edges, F.col("_cell")), F.col("value"))
    gap = (F.col("_l") + F.sum("_learned").over(running)) / F.lit(examples) - (F.col("_g") + F.sum("_given").over(running)) / F.col("_all")
    return deal_out(rows, "day", "_cell").join(sums, ["day", "_cell"]).select(
        "day", F.lit(feature).alias("feature"), ((upper - F.col("value")) * F.abs(gap)).alias("_area")
    )
