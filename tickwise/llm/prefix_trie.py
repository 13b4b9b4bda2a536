"""The trie of conversations that begin with the same turns.

Every turn gets an id, a hash of its place, role and text, so conversations become the rows
of a padded matrix of ids. Sorted rows that share a prefix are neighbours: a node of the
trie starts where a row differs from the one before in any column up to the node's depth,
and sums over the rows up to the next start give what the node holds.

The rows are dealt into shards by range, so a prefix that very many conversations share is
spread over shards; each shard sees the last row before it and the first one after it, and
nodes that cross such a boundary are put together from their parts. Long conversations
are cut into blocks of turns, each a row of its own below the prefix that leads to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.sequence import number_within
from tickwise.session import run_dir

#: Turns of one row of the matrix; longer conversations take several rows.
BLOCK_TURNS = 32
#: Rows of one shard.
SHARD_ROWS = 20_000
#: Turn numbers in one bucket while turns are numbered.
BUCKET_TURNS = 256
#: In place of the ids beyond a row's last turn; it sorts first.
PAD = np.iinfo(np.int64).min
PREFIX = ["block", "before0", "before1"]
#: What later blocks of a conversation add to the nodes above them.
LATER = ["later_size", "later_own", "later_leaves", "later_start"]
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_bytes"]


class Shard:
    """The sorted matrix of one shard, and where nodes start in it.

    Column 0 stands for the prefix before the block, column j for the j-th turn in it.
    """

    def __init__(self, table: pa.Table):
        ids = table.column("ids").combine_chunks()
        sizes = np.diff(ids.offsets.to_numpy())
        width = int(sizes.max(initial=0))
        matrix = np.full((len(sizes), width), PAD, np.int64)
        matrix[np.arange(width) < sizes[:, None]] = ids.flatten().to_numpy()
        head = [table.column(x).to_numpy() for x in ("side", *PREFIX)]
        order = np.lexsort((table.column("more").to_numpy(), *matrix.T[::-1], *head[::-1]))
        side = head[0][order]
        matrix, groups = matrix[order], np.stack(head[1:], axis=1)[order]
        here = np.flatnonzero(side == 0)
        changed = np.ones((len(order) + 1, width // 2 + 1), bool)
        changed[1:-1, 0] = (groups[1:] != groups[:-1]).any(axis=1)
        changed[1:-1, 1:] = (matrix[1:, ::2] != matrix[:-1, ::2]) | (matrix[1:, 1::2] != matrix[:-1, 1::2])
        changed = np.logical_or.accumulate(changed, axis=1)

        self.rows = table.take(pa.array(order[here]))
        self.n, self.width = len(here), width // 2 + 1
        self.starts, self.ends = changed[here], changed[here + 1]
        self.turns = sizes[order][here] // 2
        self.more = self.rows.column("more").to_numpy().astype(bool)
        self.inside = np.arange(self.width) <= self.turns[:, None]
        self.sizes = np.zeros((self.n, self.width), np.int64)
        self.sizes[:, 1:][self.inside[:, 1:]] = self.rows.column("sizes").combine_chunks().flatten().to_numpy()
        self.own = self.starts & self.inside
        #: Whether a row is the last to end at a node without children.
        self.leaf = ~self.more & self.ends[np.arange(self.n), self.turns]
        steps = np.where(matrix[here] == PAD, 0, matrix[here])
        self.keys = [np.bitwise_xor.accumulate(np.column_stack([groups[here, 1 + i], steps[:, i::2]]), axis=1) for i in range(2)]

    def column(self, name: str) -> np.ndarray:
        return self.rows.column(name).to_numpy()


def _owned(table: pa.Table) -> pa.Table:
    """What each row is the first to hold: bytes of texts, a leaf, and the first turn of its block."""
    shard = Shard(table)
    first = shard.own[:, 1] if shard.width > 1 else np.zeros(shard.n, bool)
    found = {"own": (shard.own * shard.sizes).sum(axis=1), "leaves": shard.leaf.astype(np.int64), "start": first.astype(np.int64), "size": shard.sizes.sum(axis=1)}
    return pa.table({"conv_id": shard.rows.column("conv_id"), "block": shard.rows.column("block"), **found})


def _nodes(table: pa.Table) -> pa.Table:
    """The nodes of one shard, and for each conversation that ends here the node at which it does.

    Nodes that may have other parts or children elsewhere carry a key, and what hangs on
    such a node names it by its key.
    """
    shard = Shard(table)
    conv, block = shard.column("conv_id"), shard.column("block")
    later_size, later_own, later_leaves, later_start = (shard.column(x) for x in LATER)
    saved = np.cumsum((shard.sizes - shard.own * shard.sizes)[:, ::-1], axis=1)[:, ::-1] + (later_size - later_own)[:, None]
    leaves = shard.leaf + later_leaves
    out: list[dict[str, np.ndarray]] = []
    above: tuple[np.ndarray, ...] | None = None
    for j in range(shard.width):
        here = shard.inside[:, j] & ((j > 0) | (block == 0))
        start = np.flatnonzero(here & (shard.starts[:, j] | (np.arange(shard.n) == 0)))
        if not len(start):
            above = None
            continue

        def total(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(np.where(here, values, 0), start)

        children = shard.own[:, j + 1].astype(np.int64) if j + 1 < shard.width else np.zeros(shard.n, np.int64)
        on = shard.more & (shard.turns == j)
        children = np.where(on, later_start, children)
        least = np.minimum.reduceat(np.where(here, conv, np.iinfo(np.int64).max), start)
        keyed = total(on) > 0
        keyed[0] |= start[0] == 0 and not shard.starts[0, j]
        keyed[-1] |= here[-1] and not shard.ends[-1, j]

        def held(rows: np.ndarray, level: int, nodes: tuple[np.ndarray, ...] | None) -> dict[str, np.ndarray]:
            """The nodes of that level which hold these rows: by smallest member, or by key."""
            found, by_key = np.zeros(len(rows), np.int64), np.ones(len(rows), bool)
            if nodes is not None:
                at = np.searchsorted(nodes[0], rows, side="right") - 1
                inner = (at >= 0) & ((level > 0) | (block[rows] == 0))
                found[inner], by_key[inner] = nodes[1][at[inner]], nodes[2][at[inner]]
            return {"up": np.where(by_key, 0, found), "by_key": by_key, "up0": shard.keys[0][rows, level], "up1": shard.keys[1][rows, level]}

        parents = held(start, j - 1, above) if j else {x: np.zeros(len(start), bool if x == "by_key" else np.int64) for x in ("up", "by_key", "up0", "up1")}
        out.append({
            "member": np.zeros(len(start), bool), "conv_id": least, "depth": block[start] + j, "keyed": keyed,
            "key0": shard.keys[0][start, j], "key1": shard.keys[1][start, j], **parents,
            "n_convs": total(here), "n_children": total(children), "n_leaves": total(leaves), "saved_bytes": total(saved[:, j]),
        })
        above = start, least, keyed
        done = np.flatnonzero(~shard.more & (shard.turns == j))
        none = np.zeros(len(done), np.int64)
        out.append({
            "member": np.ones(len(done), bool), "conv_id": conv[done], "depth": block[done] + j + 1, "keyed": none > 0,
            "key0": none, "key1": none, **held(done, j, above), **{x: none for x in COUNTS},
        })
    return pa.table({name: np.concatenate([x[name] for x in out]) for name in out[0]})


NODE_SCHEMA = (
    "member boolean, conv_id long, depth long, keyed boolean, key0 long, key1 long, up long, by_key boolean, up0 long, up1 long, "
    + ", ".join(f"{x} long" for x in COUNTS)
)


def _blocks(turns: DataFrame, conversations: DataFrame, block_turns: int) -> DataFrame:
    """One row per block of each conversation, named by the depth above it: ids and sizes of its turns, and hashes of all before it."""
    bucket = F.coalesce(F.floor(F.col("turn") / BUCKET_TURNS), F.lit(-(1 << 62)))
    told = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in ("role", "text")),
    )
    # The texts stay behind: equal turns have equal hashes, also in order.
    slim = told.select("conv_id", "turn", "role", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "role", "text").alias("b"), F.octet_length("text").cast("long").alias("size"))
    placed = number_within(slim, ["conv_id"], ["turn", "role", "a", "b"], [bucket], "place")
    ids = placed.select("conv_id", "place", F.xxhash64("place", "a", "b").alias("a"), F.xxhash64("b", "a", "place").alias("b"), "size")
    rows = ids.groupBy("conv_id", (F.floor(F.col("place") / block_turns) * block_turns).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", "a", "b", "size"))).alias("turns"), F.bit_xor("a").alias("all0"), F.bit_xor("b").alias("all1")
    )
    rows = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct().join(rows, "conv_id", "left")
    rows = rows.select(
        "conv_id", F.coalesce("block", F.lit(0)).alias("block"), F.coalesce(F.flatten(F.transform("turns", lambda t: F.array(t["a"], t["b"]))), F.array().cast("array<long>")).alias("ids"),
        F.coalesce(F.col("turns.size"), F.array().cast("array<long>")).alias("sizes"), "all0", "all1",
    )
    order = Window.partitionBy("conv_id").orderBy("block")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    return rows.select(
        "conv_id", "block", *(F.coalesce(F.bit_xor(f"all{i}").over(earlier), F.lit(0)).alias(f"before{i}") for i in range(2)),
        "ids", F.lead("block").over(order).isNotNull().cast("int").alias("more"), "sizes",
    )


def _with_neighbours(shards: DataFrame) -> DataFrame:
    """The rows of each shard with the last row before and the first row after it, marked by ``side``."""
    key = F.struct(*PREFIX, "ids", "more")
    around = Window.orderBy("shard")
    ends = shards.groupBy("shard").agg(F.min(key).alias("low"), F.max(key).alias("high"))
    ends = ends.select("shard", F.lag("high").over(around).alias("previous"), F.lead("low").over(around).alias("next"))
    near = [ends.where(f"{x} is not null").select("shard", F.lit(side).alias("side"), f"{x}.*") for x, side in (("previous", -1), ("next", 1))]
    return shards.withColumn("side", F.lit(0)).unionByName(near[0].unionByName(near[1]), allowMissingColumns=True)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    ``turns`` has conv_id (a whole number), turn, role and text. Turns are taken in the
    order of their numbers (null first), those of one number in the order of a hash;
    repeated rows are repeated turns, null roles and texts count as empty, and rows
    without a conv_id belong to no conversation. ``conversations``, if given, names all
    conversations in a column conv_id, those without turns too; they end at the root.
    Other columns are left out, and without conversations both results are empty.

    A node is named by depth and conv_id, the smallest conversation that begins with its
    turns. It has parent_conv_id (null for the root), n_convs, n_children, n_leaves
    (childless nodes below it, or itself) and saved_bytes: what storing every text of its
    subtree, its own included, once instead of once per conversation saves. The second
    result has conv_id, depth and node_conv_id.
    """
    spark = turns.sparkSession
    folder = run_dir(spark, "trie")
    _blocks(turns, turns if conversations is None else conversations, block_turns).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), blocks.count() // SHARD_ROWS)
    blocks.repartitionByRange(parts, *PREFIX, "ids", "more", "conv_id").withColumn("shard", F.spark_partition_id()).write.parquet(f"{folder}/shards")
    shards = spark.read.parquet(f"{folder}/shards")

    owned = _with_neighbours(shards).groupBy("shard").applyInArrow(_owned, "conv_id long, block long, own long, leaves long, start long, size long")
    owned = owned.join(blocks.where("block > 0").select("conv_id").distinct(), "conv_id", "left_semi")
    order = Window.partitionBy("conv_id").orderBy(F.desc("block"))
    after = order.rowsBetween(Window.unboundedPreceding, -1)
    later = owned.select("conv_id", "block", *(F.sum(x).over(after).alias(y) for x, y in zip(("size", "own", "leaves"), LATER)), F.lag("start").over(order).alias(LATER[3]))
    shards = shards.join(later, ["conv_id", "block"], "left").withColumns({x: F.coalesce(x, F.lit(0)) for x in LATER})
    _with_neighbours(shards).groupBy("shard").applyInArrow(_nodes, NODE_SCHEMA).write.parquet(f"{folder}/nodes")
    found = spark.read.parquet(f"{folder}/nodes")

    joined = found.where("keyed").groupBy("depth", "key0", "key1").agg(
        F.min("conv_id").alias("conv_id"), *(F.max(x).alias(x) for x in ("up", "by_key", "up0", "up1")), *(F.sum(x).alias(x) for x in COUNTS)
    )
    named = joined.select((F.col("depth") + 1).alias("depth"), F.col("key0").alias("up0"), F.col("key1").alias("up1"), F.lit(True).alias("by_key"), F.col("conv_id").alias("found"))
    every = found.where("not keyed").drop("keyed", "key0", "key1").unionByName(joined.withColumn("member", F.lit(False)).drop("key0", "key1"))
    every = every.join(named, ["depth", "up0", "up1", "by_key"], "left").withColumn("up", F.coalesce("found", "up"))
    nodes = every.where("not member").select("conv_id", "depth", F.when(F.col("depth") > 0, F.col("up")).alias("parent_conv_id"), *COUNTS)
    return nodes, every.where("member").select("conv_id", (F.col("depth") - 1).alias("depth"), F.col("up").alias("node_conv_id"))
