"""Checksums of joined texts that are too long to hold."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def joined_sha256(rows: DataFrame, key: str, order: list[str], text: str, separator: str, name: str) -> DataFrame:
    """``key`` and ``name``: the SHA-256, in lower-case hex, of the key's texts joined in ``order``.

    The texts of a key are read in order and only the state of the checksum is kept, so
    a key may have any number of them. Nulls count as empty texts.
    """
    between = separator.encode()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, now, state = None, None, None
        for batch in batches:
            kind = batch.schema.types[0]
            keys, sums = [], []
            for k, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if state is None or k != now:
                    if state is not None:
                        keys.append(now)
                        sums.append(state.hexdigest())
                    now, state = k, hashlib.sha256()
                else:
                    state.update(between)
                state.update((value or "").encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(sums, pa.string())], names=["key", "sum"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([now], kind), pa.array([state.hexdigest()], pa.string())], names=["key", "sum"])

    held = rows.repartition(key).sortWithinPartitions(key, *order).select(key, text)
    found = held.mapInArrow(digest, f"key {rows.schema[key].dataType.simpleString()}, sum string")
    return found.withColumnsRenamed({"key": key, "sum": name})
