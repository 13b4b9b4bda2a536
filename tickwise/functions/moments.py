"""Mergeable summaries of an ordered run of prices.

A summary of prices p_0..p_{n-1} (in tick order, positions i = 0..n-1) holds
  n, s = sum p, mean, m2 = sum (p - mean)^2, c = sum (i - mean_i)(p - mean),
  lo = min p, hi = max p.
Two summaries A (earlier) and B (later) merge exactly: with d = B.mean - A.mean,
  m2 = A.m2 + B.m2 + d^2 A.n B.n / n
  c  = A.c + B.c + d A.n B.n / 2
(the position means of A and B differ by n/2 once B's positions are shifted
by A.n). The merge is numerically stable: no large sums are subtracted.

From a summary:
  variance = m2 / n                      (population)
  trend    = c / m2  = cov(i, p) / var(p): ticks per price unit, the project's
             trend; for equal prices (n - 1) / (4 p), and 0 when p = 0
  slope    = 12 c / (n (n^2 - 1)) = cov(i, p) / var(i): price per tick; 0 for n = 1
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUMMARY_FIELDS = ("n", "s", "mean", "m2", "c", "lo", "hi")

_MERGE = """
named_struct(
  'pane', b.pane,
  'n', a.n + b.n,
  's', a.s + b.s,
  'mean', a.mean + (b.mean - a.mean) * (b.n / (a.n + b.n)),
  'm2', a.m2 + b.m2 + (b.mean - a.mean) * (b.mean - a.mean) * (a.n * b.n / (a.n + b.n)),
  'c', a.c + b.c + (b.mean - a.mean) * (a.n * b.n / 2.0D),
  'lo', least(a.lo, b.lo),
  'hi', greatest(a.hi, b.hi))
"""


def merge_ordered(summaries: str) -> Column:
    """Merge an array column of summaries, sorted in tick order, into one.

    Elements are structs of ``pane`` (their sort key) and the summary fields.
    """
    return F.expr(
        f"aggregate(slice({summaries}, 2, greatest(size({summaries}) - 1, 0)), "
        f"{summaries}[0], (a, b) -> {_MERGE})"
    )


def variance(m2: Column, n: Column) -> Column:
    return m2 / n


def trend(n: Column, m2: Column, c: Column, lo: Column, hi: Column) -> Column:
    """cov(i, p) / var(p); equal prices give (n - 1) / (4 p), or 0 when p = 0."""
    flat = (n - F.lit(1)) / (F.lit(4.0) * lo)
    return (
        F.when(lo == hi, F.when(lo == F.lit(0.0), F.lit(0.0)).otherwise(flat))
        .otherwise(c / m2)
    )


def slope(n: Column, c: Column) -> Column:
    """cov(i, p) / var(i), the conventional slope of price on position."""
    return F.when(n <= F.lit(1), F.lit(0.0)).otherwise(
        F.lit(12.0) * c / (n * (n * n - F.lit(1)))
    )
