"""Which symbols move together: correlations of their changes from minute to minute."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIRS = "symbol_a string, symbol_b string, minutes long, correlation double"


def minute_changes(bars: DataFrame) -> DataFrame:
    """Each bar's price change since the symbol's preceding bar of the day, as a share.

    Bars without a minute are left out; of bars of the same minute the last counts. There is
    no change for a day's first bar or after a price of 0.
    Columns: symbol, day, minute, change.
    """
    last = bars.where(F.col("minute").isNotNull()).groupBy("symbol", "day", "minute").agg(
        F.max(F.struct("pos", "average")).alias("_bar")
    )
    before = F.lag("_bar.average").over(Window.partitionBy("symbol", "day").orderBy("_bar.pos"))
    change = F.try_divide("_bar.average", before) - 1
    return last.select("symbol", "day", "minute", change.alias("change")).where(F.col("change").isNotNull())


def _matrices(rows: pd.DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Changes by symbol and minute (each symbol's mean taken off, 0 where unknown), and where they are known."""
    values, known = np.zeros((len(rows), length)), np.zeros((len(rows), length))
    for i, (places, changes) in enumerate(zip(rows["places"], rows["changes"])):
        values[i, places] = changes - np.mean(changes)
        known[i, places] = 1.0
    return values, known


def _exact(a: np.ndarray, b: np.ndarray) -> float:
    """The correlation of two series, or NaN if either is constant apart from rounding."""
    if min(np.ptp(a), np.ptp(b)) <= 1e-14:
        return np.nan
    a, b = a - a.mean(), b - b.mean()
    return float(a @ b / np.sqrt((a @ a) * (b @ b)))


def block_correlations(left: pd.DataFrame, right: pd.DataFrame, length: int, same: bool) -> pd.DataFrame:
    """Correlations of the symbols of two blocks by matrix products; of one block if ``same``."""
    (x, m), (y, k) = _matrices(left, length), _matrices(right, length)
    n = m @ k.T
    first, second = left["symbol"].to_numpy(), right["symbol"].to_numpy()
    at = np.argwhere(np.triu(n, 1) > 0 if same else n > 0)
    i, j = at[:, 0], at[:, 1]
    with np.errstate(divide="ignore", invalid="ignore"):
        sx, sy, xx, yy = x @ k.T, m @ y.T, (x * x) @ k.T, m @ (y * y).T
        vx, vy = xx - sx * sx / n, yy - sy * sy / n
        found = ((x @ y.T - sx * sy / n) / np.sqrt(vx * vy))[i, j]
        # Where nearly all of a sum cancels, only the series themselves tell.
        unsure = ~((vx > 1e-4 * xx) & (vy > 1e-4 * yy) & (vx > 1e-18) & (vy > 1e-18))[i, j]
    for at in np.flatnonzero(unsure):
        both = (m[i[at]] * k[j[at]]) > 0
        found[at] = _exact(x[i[at], both], y[j[at], both])
    pairs = [(a, b) if a < b else (b, a) for a, b in zip(first[i], second[j])]
    return pd.DataFrame({
        "symbol_a": pd.Series([a for a, _ in pairs], dtype=object), "symbol_b": pd.Series([b for _, b in pairs], dtype=object),
        "minutes": n[i, j].astype("int64"),
        "correlation": pd.Series(np.clip(found, -1, 1)).astype(object).where(np.isfinite(found), None),
    })


def correlations(changes: DataFrame, block: int = 128) -> DataFrame:
    """The Pearson correlation of every two symbols over the minutes in which both changed price.

    A symbol's changes become one row, bounded by the minutes of the period. Symbols are dealt
    into blocks of about ``block``, and each two blocks meet in one task as matrices, so minutes
    are never joined. The correlation is null for one common minute or constant changes.
    ``changes`` are those of ``minute_changes``, stored, as they are read several times.
    Columns: symbol_a, symbol_b (after symbol_a), minutes, correlation.
    """
    minutes = changes.select("day", "minute").distinct()
    places = minutes.withColumn("_place", F.row_number().over(Window.orderBy("day", "minute")) - 1)
    length = minutes.count()
    blocks = -(-changes.select("symbol").distinct().count() // block) or 1
    point = F.sort_array(F.collect_list(F.struct("_place", "change")))
    series = changes.join(places, ["day", "minute"]).groupBy("symbol").agg(point.alias("_points"))
    own = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    series = series.select("symbol", F.col("_points._place").alias("places"), F.col("_points.change").alias("changes"), own.alias("own"))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_other")
    dealt = series.select("*", other).withColumns({"low": F.least("own", "_other"), "high": F.greatest("own", "_other")})

    def correlate(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        low, high = key
        return block_correlations(rows[rows["own"] == low], rows[rows["own"] == high], length, low == high)

    return dealt.drop("_other").groupBy("low", "high").applyInPandas(correlate, PAIRS)
