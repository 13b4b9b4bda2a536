"""Near duplicates among embeddings: an exact range join in a metric space.

Unit vectors whose cosine is at least c lie within a distance r of each other. Each
vector belongs to the cell of its nearest pivot. By the triangle inequality, a vector x
can only have a partner in the cell of pivot q if d(x, q) <= d(x, p) + 2r for its own
pivot p, and d(x, q) <= R + r for the farthest member R of that cell; there, x is
replicated. Every cell then finds its members' links alone. A large cell is cut into
blocks, and partners stream past a block, so no task holds a whole cell.

Links are counted and merged where they are found: equal vectors are one node with a
weight, and a task returns a spanning forest, never the pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import tables
from tickwise.llm.components import connected_components
from tickwise.session import run_dir

COSINE = 0.95
#: Members of a block: what a task holds while partners stream past.
BLOCK_VECTORS = 8_192
#: Pivots for each dimension; with more vectors than blocks of the most, cells grow and are cut into more blocks.
LEAST_PIVOTS, MOST_PIVOTS = 8, 512


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each usable vector as the bytes of a unit vector of doubles."""
    for batch in batches:
        rows, units = [], []
        for i, values in enumerate(batch.column(1).to_pylist()):
            if not values or None in values:
                continue
            v = np.array(values, np.float64)
            top = np.abs(v).max()
            if np.isfinite(top) and top > 0:
                v = v / top
                rows.append(i)
                units.append((v / np.sqrt(v @ v) + 0.0).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int32())), pa.array(units, pa.binary())], names=["key", "unit"])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of a[i] and b[i]; ``label`` names each place's set by its smallest place."""
    while len(a):
        x, y = label[a], label[b]
        on = x != y
        a, b, x, y = a[on], b[on], x[on], y[on]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]


class _Block:
    """The members of one block, and the links found for them so far."""

    def __init__(self) -> None:
        self.keys: list[pa.Array] = []
        self.parts: list[np.ndarray] = []
        self.ready = False

    def add(self, keys: pa.Array, units: np.ndarray) -> None:
        self.keys.append(keys)
        self.parts.append(units)

    def match(self, keys: pa.Array, units: np.ndarray, copies: np.ndarray, cosine: float) -> pa.RecordBatch | None:
        """Count the links to these partners; returns an edge for each partner with a link."""
        if not self.ready:
            self.ready, self.units, self.names = True, np.concatenate(self.parts), pa.concat_arrays(self.keys)
            self.short = self.units.astype(np.float32)
            self.links, self.label = np.zeros(len(self.units), np.int64), np.arange(len(self.units))
        slack = units.shape[1] * 2.0**-22  # above the rounding error of single precision
        near = units.astype(np.float32) @ self.short.T
        partner, member = np.nonzero(near >= cosine - slack)
        unsure = np.flatnonzero(near[partner, member] < cosine + slack)
        sure = np.ones(len(partner), bool)
        for i in range(0, len(unsure), 100_000):
            part = unsure[i : i + 100_000]
            sure[part] = np.einsum("ij,ij->i", units[partner[part]], self.units[member[part]]) >= cosine
        partner, member = partner[sure], member[sure]
        if not len(partner):
            return None
        self.links += np.bincount(member, copies[partner], len(self.links)).astype(np.int64)
        new = np.append(True, partner[1:] != partner[:-1])
        first = member[new][np.cumsum(new) - 1]
        _merge(self.label, first, member)
        return _edges(keys.take(pa.array(partner[new])), self.names.take(pa.array(member[new])), np.zeros(int(new.sum()), np.int64))

    def result(self) -> pa.RecordBatch:
        return _edges(self.names, self.names.take(pa.array(self.label)), self.links)


def _edges(a: pa.Array, b: pa.Array, links: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([a, b, pa.array(links)], names=["a", "b", "links"])


def near_vectors(vectors: DataFrame, cosine: float = COSINE, key: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """One row per vector: key, n_links, component_id and kept.

    Vectors are linked if their cosine, in double precision, is at least ``cosine``
    (above 0); ``component_id`` is the smallest key that links reach, and a vector is
    kept if it is its own. Vectors that are null, empty, zero or hold null or non-finite
    components are linked with nothing, nor are vectors of different lengths. Repeated
    rows are linked copies of one key. Rows without a key are kept, with no links and a
    null component. Other columns are left out; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "near-vectors")
    kind = vectors.schema[key].dataType.simpleString()

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    rows = vectors.select(F.col(key).alias("key"), F.col(embedding).cast("array<double>").alias("embedding"))
    units = rows.where("key is not null").mapInArrow(_units, f"key {kind}, unit binary").withColumn("mark", F.sha2("unit", 256))
    units = stored(units, "units")
    nodes = stored(units.groupBy("mark").agg(F.min("key").alias("node"), F.count("*").alias("copies"), F.first("unit").alias("unit")), "nodes")

    sizes = {r.bytes: r.n for r in nodes.groupBy(F.length("unit").alias("bytes")).agg(F.count("*").alias("n")).collect()}
    pivots = {}
    for size, n in sizes.items():
        chosen = nodes.where(F.length("unit") == size).orderBy("mark").limit(min(MOST_PIVOTS, max(LEAST_PIVOTS, -(-n // BLOCK_VECTORS)))).select("unit").collect()
        pivots[size] = np.stack([np.frombuffer(r.unit, np.float64) for r in chosen])
    reach = float(np.sqrt(2 - 2 * cosine)) + 1e-9

    def distances(unit: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * unit @ pivots[unit.shape[1] * 8].T, 0))

    def by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        lengths = np.array([len(u) for u in batch.column("unit").to_pylist()])
        for size in np.unique(lengths):
            yield batch.take(pa.array(np.flatnonzero(lengths == size)))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cell of each node and its distance from the pivot."""
        for batch in batches:
            for part in by_size(batch):
                away = distances(_matrix(part.column("unit")))
                cell = away.argmin(axis=1)
                size = np.full(len(cell), len(part.column("unit")[0].as_py()))
                yield pa.RecordBatch.from_arrays([pa.array(size), pa.array(cell), pa.array(away.min(axis=1))], names=["size", "cell", "away"])

    cells = {
        (r["size"], r["cell"]): (r["far"], -(-r["n"] // BLOCK_VECTORS))
        for r in nodes.select("unit").mapInArrow(members, "size long, cell long, away double").groupBy("size", "cell").agg(F.max("away").alias("far"), F.count("*").alias("n")).collect()
    }

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each node as a member of one block, and as a partner in all blocks within reach."""
        for batch in batches:
            for part in by_size(batch):
                size = len(part.column("unit")[0].as_py())
                away = distances(_matrix(part.column("unit")))
                own, least = away.argmin(axis=1), away.min(axis=1)
                mark = np.array([int(m[:12], 16) for m in part.column("mark").to_pylist()])
                for cell in range(away.shape[1]):
                    far, blocks = cells.get((size, cell), (0.0, 0))
                    near = np.flatnonzero((away[:, cell] <= far + reach) & (away[:, cell] <= least + 2 * reach))
                    home = np.flatnonzero(own == cell)
                    for block in range(blocks):
                        for role, chosen in ((0, home[mark[home] % blocks == block]), (1, near)):
                            if len(chosen):
                                some = part.take(pa.array(chosen))
                                slot = np.full(len(chosen), (size << 32 | cell) << 16 | block)
                                yield pa.RecordBatch.from_arrays(
                                    [pa.array(slot), pa.array(np.full(len(chosen), role)), some.column("node"), some.column("copies"), some.column("unit")],
                                    names=["slot", "role", "node", "copies", "unit"],
                                )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks one after the other, members before partners."""
        block, at = _Block(), None
        for batch in batches:
            slots, roles = batch.column("slot").to_numpy(), batch.column("role").to_numpy()
            turn = np.flatnonzero(np.diff(slots) | np.diff(roles)) + 1
            for start, end in zip([0, *turn], [*turn, len(slots)], strict=True):
                part = batch.slice(start, end - start)
                if slots[start] != at:
                    if block.ready:
                        yield block.result()
                    block, at = _Block(), slots[start]
                units = _matrix(part.column("unit"))
                if roles[start] == 0:
                    block.add(part.column("node"), units)
                elif block.parts and (found := block.match(part.column("node"), units, part.column("copies").to_numpy(), cosine)):
                    yield found
        if block.ready:
            yield block.result()

    dealt = nodes.select("node", "copies", "unit", "mark").mapInArrow(deal, f"slot long, role long, node {kind}, copies long, unit binary")
    tasks = max(1, sum(blocks for _, blocks in cells.values()))
    found = dealt.repartition(tasks, "slot").sortWithinPartitions("slot", "role").mapInArrow(join, f"a {kind}, b {kind}, links long")
    found = stored(found, "links")
    groups = connected_components(found.select("a", "b"))
    # A node's links count itself once for each copy.
    links = found.where("links > 0").groupBy(F.col("a").alias("node")).agg((F.sum("links") - 1).alias("n_links"))
    named = (
        nodes.select("mark", "node").join(links, "node", "left").join(groups, "node", "left")
        .select("mark", "n_links", F.coalesce("component", "node").alias("component_id"))
    )
    known = units.select("key", "mark").join(named, "mark").select("key", "n_links", "component_id")
    # Copies of a key count as rows of their own, so each key is looked up once.
    known = known.groupBy("key").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    out = rows.select("key").join(known, "key", "left")
    return out.select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "key").alias("component_id"), F.coalesce(F.col("key") == F.coalesce("component_id", "key"), F.lit(True)).alias("kept"),
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all embeddings."""
    return near_vectors(tables.read(spark, folder, "embeddings"))
