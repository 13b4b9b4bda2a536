"""Quality rules: counts that flag bad text, and isolation forests over them.

Fixed limits reject texts that are too short or repeat themselves. For the rest, isolation
forests look at each of the rules' statistics and at all of them together: random splits
separate an unusual document from labelled ones after few steps, so a short path means an
anomaly. Each forest has a limit of its own, calibrated on labelled rows, so that a rare
kind of bad text isn't averaged away by statistics in which it is usual.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import tables

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]+")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Labelled rows that the forest is fitted and calibrated on, at most.
LABELLED_ROWS = 8_000
TREES, SAMPLE, DEPTH = 200, 256, 8
#: Share of bad rows among those that the trees see: anomalies must be few to stand out.
BAD_SHARE = 0.03
#: Share of good labelled rows that calibration may reject at most.
GOOD_LOSS = 0.002
#: Share of bad labelled rows that must stand out in a statistic before it rejects rows that others explain.
EVIDENCE = 0.05
#: The chance of each statistic to be split on, by forest.
VIEWS = np.vstack([np.eye(4), np.ones(4)])


def count_text(text: str | None) -> tuple[int, int, int, int, int]:
    """The counts of one text, in the order of COUNTS; a null text has none.

    Words are runs of characters other than U+0020 and U+0009 to U+000D. n_dup_lines
    counts lines with a word that equal an earlier line, n_repeat_words the words inside
    windows of three words that occur twice or more.
    """
    words = WORD.findall(text) if text else []
    if not words:  # symbols are part of words
        return 0, 0, 0, 0, 0
    lines = text.split("\n")
    duplicates = 0
    if len(lines) > 1:
        seen = set()
        for line in lines:
            if line in seen:
                duplicates += WORD.search(line) is not None
            else:
                seen.add(line)
    repeated = 0
    if len(words) > 3:
        places: dict[str, int] = {}
        ids = np.fromiter((places.setdefault(w, len(places)) for w in words), np.int64, len(words))
        pairs = pd.factorize(ids[:-1] * len(places) + ids[1:])[0]
        windows = pd.factorize(pairs[:-1] * len(places) + ids[2:])[0]
        twice = np.bincount(windows)[windows] > 1
        covered = np.zeros(len(words), bool)
        for k in range(3):
            covered[k : k + len(twice)] |= twice
        repeated = int(covered.sum())
    return len(words), sum(map(len, words)), sum(map(len, SYMBOL.findall(text))), duplicates, repeated


def fails_base(counts: np.ndarray) -> np.ndarray:
    """Whether the fixed limits reject rows of counts."""
    return (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEAT_PERCENT * counts[:, 0])


def features(counts: np.ndarray) -> np.ndarray:
    """What the forest sees, independent of a text's length."""
    words = np.maximum(counts[:, 0], 1)
    chars = np.maximum(counts[:, 1], 1)
    return np.stack([counts[:, 1] / words, counts[:, 2] / chars, counts[:, 3] / words, counts[:, 4] / words], axis=1)


class IsolationForest:
    """Random trees as arrays; ``limit`` is the mean path length below which rows are anomalies.

    ``weights`` holds each statistic's chance to be split on.
    """

    def __init__(self, rows: np.ndarray, weights: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        size = 2 ** (DEPTH + 1) - 1
        self.feature = np.zeros((TREES, size), np.int8)
        self.split = np.full((TREES, size), np.inf)
        self.depth = np.zeros((TREES, size), np.float32)
        self.limit = -np.inf
        for t in range(TREES):
            part = rows[rng.choice(len(rows), min(SAMPLE, len(rows)), replace=False)]
            todo = [(0, 0, part)]
            while todo:
                node, level, part = todo.pop()
                low, high = part.min(axis=0), part.max(axis=0)
                chance = weights * (high > low)
                if level == DEPTH or not chance.any():
                    self._settle(t, node, level + self.unresolved(len(part)))
                    continue
                f = rng.choice(len(weights), p=chance / chance.sum())
                at = rng.uniform(low[f], high[f])
                self.feature[t, node], self.split[t, node] = f, at
                right = part[:, f] > at
                todo += [(2 * node + 1, level + 1, part[~right]), (2 * node + 2, level + 1, part[right])]

    def _settle(self, tree: int, node: int, depth: float) -> None:
        """Give a leaf's path length to all places below it, which rows pass on to the left."""
        while node < self.depth.shape[1]:
            self.depth[tree, node] = depth
            node = 2 * node + 1

    @staticmethod
    def unresolved(n: int) -> float:
        """Mean length of the path that a random tree over ``n`` more rows would add."""
        return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n

    def path_length(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of each row."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for t in range(TREES):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, self.feature[t, node]] > self.split[t, node])
            total += self.depth[t, node]
        return total / TREES


def limits(good: np.ndarray, bad: np.ndarray, loss: float, least: float = 0) -> np.ndarray:
    """The limit of each forest, from the path lengths of labelled rows by forest.

    It lies between the shortest paths of good rows, without a share of ``loss``, and the
    longest path of bad rows below them. A forest that finds no bad row there, or fewer
    than ``least``, rejects nothing.
    """
    allowed = np.sort(good, axis=0)[int(loss * len(good))]
    below = np.where(bad < allowed, bad, -np.inf).max(axis=0, initial=-np.inf)
    return np.where((bad < allowed).sum(axis=0) >= least, (allowed + below) / 2, -np.inf)


def fit(counts: np.ndarray, good: np.ndarray) -> list[IsolationForest] | None:
    """Fit on labelled rows that pass the fixed limits; None without good rows.

    The limits reject no good row, unless bad rows are left that way: for those, all
    forests together may reject GOOD_LOSS of the good ones.
    """
    passed = ~fails_base(counts)
    counts, good = counts[passed], good[passed]
    if not good.any():
        return None
    rows = features(counts)
    bad = rows[~good]
    some_bad = bad[: max(1, int(BAD_SHARE * good.sum()))] if len(bad) else bad
    forests = [IsolationForest(np.concatenate([rows[good], some_bad]), view) for view in VIEWS]
    of_good, of_bad = path_lengths(forests, rows[good]), path_lengths(forests, bad)
    strict = limits(of_good, of_bad, 0, EVIDENCE * len(bad))
    left = of_bad[(of_bad >= strict).all(axis=1)]
    for forest, limit in zip(forests, np.maximum(strict, limits(of_good, left, GOOD_LOSS / len(VIEWS))), strict=True):
        forest.limit = limit
    return forests


def path_lengths(forests: list[IsolationForest], rows: np.ndarray) -> np.ndarray:
    """Mean path length of each row in each forest: rows by forests."""
    return np.stack([f.path_length(rows) for f in forests], axis=1)


def labelled_counts(docs: DataFrame, labels: DataFrame, key: str, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Counts and quality of at most LABELLED_ROWS labelled documents, chosen by a hash of the key."""
    chosen = (
        labels.select(F.col("doc_id").alias("label_key"), "quality").where("quality is not null")
        .orderBy(F.xxhash64("label_key"), "label_key").limit(LABELLED_ROWS)
    )
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).join(F.broadcast(chosen), F.expr("key = label_key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([count_text(t) for t in batch.column(2).to_pylist()], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, counts.T)], names=["key", "quality", *COUNTS])

    kind = docs.schema[key].dataType.simpleString()
    found = rows.select("key", F.col("quality").cast("long"), "text").mapInArrow(run, f"key {kind}, quality long, " + ", ".join(f"{c} long" for c in COUNTS))
    # A key repeated in the documents could exceed the bound, hence the second limit.
    table = sorted(map(tuple, found.limit(2 * LABELLED_ROWS).collect()), key=lambda r: hash_order(r[0]))
    values = np.array([r[2:] for r in table], np.int64).reshape(-1, len(COUNTS))
    return values, np.array([r[1] == 1 for r in table], bool)


def hash_order(key) -> tuple[int, str]:
    """An order of keys that doesn't follow their values."""
    return int.from_bytes(str(key).encode()[::-1], "little") * 0x9E3779B97F4A7C15 % (1 << 64), str(key)


def _judged(texts: list[str | None], forests: list[IsolationForest] | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    counts = np.array([count_text(t) for t in texts], np.int64).reshape(-1, len(COUNTS))
    failed = fails_base(counts)
    if forests is None:
        return counts, failed, ~failed, np.zeros(len(counts))
    lengths = path_lengths(forests, features(counts))
    return counts, failed, ~failed & (lengths >= [f.limit for f in forests]).all(axis=1), lengths.min(axis=1)


def judge(docs: DataFrame, forests: list[IsolationForest] | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, COUNTS, base_failed, kept and path_length, the shortest of all forests.

    A null or empty text has no words and fails. Repeated rows are judged alike; other
    columns are left out. Without forests, only the fixed limits count.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, failed, kept, length = _judged(batch.column(1).to_pylist(), forests)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, chain(counts.T, (failed, kept, length)))], names=["key", *COUNTS, "base_failed", "kept", "path_length"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = f"key {kind}, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean, path_length double"
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def keep_good(docs: DataFrame, forests: list[IsolationForest] | None, text: str = "text") -> DataFrame:
    """The rows that the rules keep, with all their columns."""
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_judged(batch.column(at).to_pylist(), forests)[2]))

    return docs.mapInArrow(run, docs.schema)


def fitted(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> list[IsolationForest] | None:
    """The forests for these documents and quality labels (columns doc_id and quality, 1 for good)."""
    return fit(*labelled_counts(docs, labels, key, text))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The rules' counts and verdict for every document."""
    docs = tables.read(spark, folder, "documents")
    return judge(docs, fitted(docs, tables.read(spark, folder, "labels")))
