"""Packing documents into as few training sequences as possible.

Only the number of pieces of each length matters for how full sequences get, and there
are no more lengths than tokens in a sequence. So the pieces are counted, the driver
plans on the counts, and each piece looks up its place by its number among the pieces of
its length. The plan fills gaps exactly first: for the longest pieces left, an index of
sums finds one, two or three shorter lengths that make up the whole gap, and takes them as
often as the counts allow. What has no such complement is packed by best fit.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickwise.llm import bpe, tables
from tickwise.llm.packing import END_ID, default_tokenizer
from tickwise.session import run_dir

SEQUENCE_TOKENS = 2048
#: Tokens of short pieces, in sequences, that the plans to choose from hold back for best fit.
HELD_SEQUENCES = (0, 4, 8, 16, 32)
#: Bits for the number of a piece among those of its length.
RANK_BITS = 44


class SumIndex:
    """Which sums two of the lengths in stock have; lengths leave it when they run out."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self._here = counts > 0
        self._pairs = np.convolve(self._here.astype(np.int64), self._here.astype(np.int64))[: len(counts)]

    def take(self, lengths: Counter, times: int) -> None:
        for x, n in lengths.items():
            self.counts[x] -= n * times
            if self.counts[x] == 0 and self._here[x]:
                partners = np.flatnonzero(self._here[: len(self.counts) - x])
                self._pairs[partners + x] -= np.where(partners == x, 1, 2)
                self._here[x] = False

    def _pair(self, total: int, left: np.ndarray) -> tuple[int, int] | None:
        """Two lengths with that sum, the longer one as long as possible."""
        low = np.arange(1, total // 2 + 1)
        found = (left[low] > 0) & (left[total - low] > 0)
        if total % 2 == 0 and total and left[total // 2] < 2:
            found[-1] = False
        at = np.flatnonzero(found)
        return (total - int(low[at[0]]), int(low[at[0]])) if len(at) else None

    def complement(self, length: int) -> tuple[int, ...] | None:
        """One, two or three lengths in stock that fill the gap beside a piece of ``length``."""
        gap = len(self.counts) - 1 - length
        left = self.counts.copy()
        left[length] -= 1
        if gap == 0 or left[gap] > 0:
            return (gap,) if gap else ()
        if self._pairs[gap] and (pair := self._pair(gap, left)):
            return pair
        first = np.arange(gap - 2, 0, -1)
        for a in first[(left[first] > 0) & (self._pairs[gap - first] > 0)].tolist():
            left[a] -= 1
            if pair := self._pair(gap - a, left):
                return (a, *pair)
            left[a] += 1
        return None


def _best_fit(counts: np.ndarray) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Best fit, longest pieces first: how many sequences, and the (length, copies) in each of them."""
    most = len(counts) - 1
    open_: list[list[tuple[int, list[tuple[int, int]]]]] = [[] for _ in range(most + 1)]
    for length in range(most, 0, -1):
        left = int(counts[length])
        gap = length
        while left:
            while gap <= most and not open_[gap]:
                gap += 1
            new = gap > most
            room = most if new else gap
            times, inside = (left, []) if new else open_[gap].pop()
            copies = min(room // length, left)
            used = min(times, left // copies)
            if used < times and not new:
                open_[gap].append((times - used, inside))
            open_[room - copies * length].append((used, [*inside, (length, copies)]))
            left -= used * copies
    for group in open_:
        yield from group


class Plan(NamedTuple):
    """Slots, by length and by the number of the first piece that each takes."""

    keys: np.ndarray
    times: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def places(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and numbers."""
        key = (lengths << RANK_BITS) + ranks
        slot = np.searchsorted(self.keys, key, side="right") - 1
        copy, nth = np.divmod(key - self.keys[slot], self.times[slot])
        return self.sequence[slot] + nth, self.offset[slot] + copy * lengths


def _patterns(counts: np.ndarray, held: np.ndarray) -> list[tuple[int, list[tuple[int, int]]]]:
    """Sequences as in ``_best_fit``: exact ones first, from all pieces but those held back for the rest."""
    stock, rest = SumIndex(counts - held), held.copy()
    patterns: list[tuple[int, list[tuple[int, int]]]] = []
    for length in range(len(counts) - 1, 0, -1):
        while stock.counts[length]:
            others = stock.complement(length)
            if others is None:
                left = int(stock.counts[length])
                rest[length] += left
                stock.take(Counter([length]), left)
                break
            need = Counter([length, *others])
            times = int(min(stock.counts[x] // n for x, n in need.items()))
            patterns.append((times, list(need.items())))
            stock.take(need, times)
    return patterns + list(_best_fit(rest))


def plan(counts: np.ndarray) -> Plan:
    """Where to put the pieces, given how many there are of each length (the last is a whole sequence).

    Best fit needs short pieces to top up what has no exact complement, so plans that hold
    back the shortest pieces, of a few sequences' tokens in all, compete with one that
    doesn't; the one with the fewest sequences wins.
    """
    counts = counts.astype(np.int64)
    shorter = np.cumsum(counts * np.arange(len(counts)))
    tried = [_patterns(counts, np.where(shorter <= n * (len(counts) - 1), counts, 0)) for n in HELD_SEQUENCES]
    patterns = min(tried, key=lambda found: sum(times for times, _ in found))
    given = np.zeros(len(counts), np.int64)
    slots, sequence = [], 0
    for times, inside in patterns:
        offset = 0
        for length, copies in inside:
            slots.append(((length << RANK_BITS) + int(given[length]), times, sequence, offset))
            given[length] += times * copies
            offset += length * copies
        sequence += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)
    return Plan(*table.T.copy())


def cut_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", most: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece: key, piece, start, length and tokens (little-endian unsigned 32-bit ids).

    Each document ends with ``end_id``; a null or empty text is that id alone. Only a
    document of more than ``most`` tokens is cut: its first piece takes what is over, all
    others are ``most`` long. Repeated rows are cut one by one, an empty table gives no
    rows, and other columns are left out.
    """
    kind = docs.schema[key].dataType

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = bpe.load(tokenizer)
        for batch in batches:
            ids, counts = vocabulary.encode(batch.column(1).to_pylist())
            whole = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            sizes = counts + 1
            pieces = -(-sizes // most)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            over = (sizes - (pieces - 1) * most)[row]
            start = np.where(piece == 0, 0, over + (piece - 1) * most)
            length = np.where(piece == 0, over, most)
            ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * 4
            tokens = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(whole)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), tokens],
                names=["key", "piece", "start", "length", "tokens"],
            )

    pieces = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(
        cut, f"key {kind.simpleString()}, piece int, start long, length long, tokens binary"
    )
    return pieces.withColumnRenamed("key", key)


def place(pieces: DataFrame, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the sequence_id and offset at which each lies.

    ``pieces`` has a column ``length`` (long, 1 to ``most``; others are an error) and any
    others, which are kept. Pieces are told apart by where they stand, so repeated rows
    get a place each. The driver sees one count for each length, and the plan that it
    sends to the tasks has at most a few slots for each of them.
    """
    spark = pieces.sparkSession
    part, nth, before = (tables.free_name(pieces, x) for x in ("part", "nth", "before"))
    at = pieces.columns.index("length")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(most + 1, np.int64)
        task = TaskContext.get().partitionId()
        for batch in batches:
            lengths = batch.column(at).to_numpy(zero_copy_only=False)
            if len(lengths) and not (1 <= lengths.min() and lengths.max() <= most):
                raise ValueError(f"a piece must have 1 to {most} tokens")
            order = np.argsort(lengths, kind="stable")
            some = np.bincount(lengths, minlength=most + 1)
            rank = np.empty(len(lengths), np.int64)
            rank[order] = np.arange(len(lengths)) - (np.cumsum(some) - some)[lengths[order]] + seen[lengths[order]]
            seen += some
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(lengths), task), pa.int64()), pa.array(rank, pa.int64())], names=[*batch.schema.names, part, nth]
            )

    path = f"{run_dir(spark, 'pieces')}/numbered"
    schema = StructType([*pieces.schema.fields, StructField(part, LongType()), StructField(nth, LongType())])
    pieces.mapInArrow(number, schema).write.parquet(path)
    numbered = spark.read.schema(schema).parquet(path)

    counts = numbered.groupBy("length", part).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", part, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(before))
    stock = np.zeros(most + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():
        stock[length] = n
    slots = plan(stock)
    names = [*pieces.columns, "sequence_id", "offset"]

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, rank = (batch.column(i).to_numpy(zero_copy_only=False) for i in (at, len(names) - 2))
            found = slots.places(lengths, rank)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *(pa.array(x, pa.int64()) for x in found)], names=names)

    out = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    ranked = numbered.join(starts, ["length", part]).select(*pieces.columns, (F.col(nth) + F.col(before)).alias(nth))
    return ranked.mapInArrow(settle, out)


def sequences(placed: DataFrame) -> DataFrame:
    """The token sequences themselves: sequence_id, n_tokens and tokens, from placed pieces with tokens."""
    inside = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    joined = F.aggregate(inside, F.lit(b"").cast("binary"), lambda done, p: F.concat(done, p["tokens"]))
    return placed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("tokens"))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    pieces = cut_documents(tables.read(spark, folder, "documents"), tokenizer or default_tokenizer())
    return place(pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32")))
