"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import run_dir


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the edges of one partition: each node with the smallest of its set."""
    parent: dict = {}
    schema = None

    def root(x):
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = up
        return x

    for batch in batches:
        schema = batch.schema
        for a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    if schema is not None:
        nodes = [x for x in parent if root(x) != x]
        for i in range(0, len(nodes), 100_000):
            part = nodes[i : i + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part, schema.types[0]), pa.array([root(x) for x in part], schema.types[1])], schema=schema)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest one."""
    both = edges.unionByName(edges.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    least = both.groupBy("node").agg(F.min("parent").alias("least"))
    return (
        both.where("parent > node")
        .join(least, "node")
        .select(F.col("parent").alias("node"), F.least("node", "least").alias("parent"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("parent").alias("least"))
    moved = edges.join(least, "node").where("parent > least").select(F.col("parent").alias("node"), F.col("least").alias("parent"))
    return moved.unionByName(least.withColumnRenamed("least", "parent")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) of every linked node.

    ``edges`` has two columns of one ordered type; their names, the direction, repeated
    edges and loops don't matter, and edges with a null are left out. Nodes that are
    their own component's smallest are included. Union-find shrinks the edges of every
    partition to a forest, then rounds of star contraction join the forests; each round
    is written to the shared work folder, so no round is computed again.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "components")
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    schema = f"node {edges.schema[0].dataType.simpleString()}, parent {edges.schema[0].dataType.simpleString()}"
    stars = pairs.mapInArrow(_forest, schema)
    done, turn = False, 0
    while not done:
        path = f"{folder}/{turn}"
        stars.write.parquet(path)
        now = spark.read.schema(schema).parquet(path)
        # Stars: no node has two parents, and no parent has a parent.
        twice = now.groupBy("node").agg(F.count_distinct("parent").alias("n")).where("n > 1")
        chained = now.join(now.select(F.col("node").alias("parent")), "parent", "left_semi")
        done = now.isEmpty() or twice.select("node").unionByName(chained.select("node")).isEmpty()
        stars = _small_star(_large_star(now))
        turn += 1
    members = now.distinct().withColumnRenamed("parent", "component")
    roots = members.select(F.col("component").alias("node"), "component").distinct()
    return members.unionByName(roots)
