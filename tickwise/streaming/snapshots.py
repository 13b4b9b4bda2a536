"""A table that a stream keeps current: one whole version for each batch.

For tables whose size is bounded by their keys, not by the length of the stream. A batch reads
the version before its own and its new rows. If it is tried again, it starts from the same version
and writes the same again.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickwise.session import newest_part, path_exists, remove
from tickwise.streaming.runner import BATCH_COL, write_batch


class SnapshotTable:
    """The table in the folder ``path``; ``merge`` makes a version from all rows of the last one and new ones."""

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.merge = spark, path, schema, merge
        self._made: list[int] = []

    def _version(self, batch_id: int) -> str:
        return os.path.join(self.path, f"{BATCH_COL}={batch_id}")

    def _read(self, batch_id: int | None) -> DataFrame:
        if batch_id is None or not path_exists(self.spark, self._version(batch_id)):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._version(batch_id))

    def update(self, new: DataFrame, batch_id: int) -> None:
        """Take in a batch's new rows. Two versions are kept, of those that this object made."""
        rows = self._read(batch_id - 1).unionByName(new)
        write_batch(self.merge(rows).coalesce(8), self.path, batch_id)
        self._made.append(batch_id)
        if len(self._made) > 2:
            remove(self.spark, self._version(self._made.pop(0)))

    def read(self) -> DataFrame:
        """The newest version."""
        return self._read(newest_part(self.spark, self.path, BATCH_COL))
