"""Packing documents into training sequences of power-of-two lengths.

A document of n tokens is cut by the binary form of n: whole sequences of the largest
length, then one piece for each power of two in the rest. Every piece is a sequence of
its own, so no sequence crosses documents and none is padded; sequences of one length
go to one bucket, from which a trainer draws batches of equal shape.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import bpe, tables
from tickwise.session import run_dir

SEQUENCE_TOKENS = 1024
END_ID = 0


def piece_lengths(n: int, most: int = SEQUENCE_TOKENS) -> list[int]:
    """Powers of two up to ``most`` that add up to ``n``, largest first."""
    rest = n % most
    return [most] * (n // most) + [1 << k for k in range(most.bit_length() - 2, -1, -1) if rest >> k & 1]


def pack(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", most: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per sequence: key, start, length, doc_tokens, tokens, sequence_id, offset.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers. Each document
    ends with ``end_id``; a null or empty text is that id alone. ``most`` is a power of
    two. Rows are packed one by one: repeated rows give repeated sequences, each with
    its own ``sequence_id``, and an empty table gives none. Other columns are left out.
    """
    if most < 1 or most & (most - 1):
        raise ValueError("the longest sequence must be a power of two")
    kind = docs.schema[key].dataType

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = bpe.load(tokenizer)
        for batch in batches:
            ids, counts = vocabulary.encode(batch.column(1).to_pylist())
            ends = np.cumsum(counts)
            whole = np.insert(ids, ends, end_id).astype("<u4")
            rows, starts, lengths = [], [], []
            for row, n in enumerate((counts + 1).tolist()):
                at = 0
                for size in piece_lengths(n, most):
                    rows.append(row)
                    starts.append(at)
                    lengths.append(size)
                    at += size
            cuts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32) * 4
            tokens = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(cuts), pa.py_buffer(whole)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int32())), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array((counts + 1)[rows] if rows else [], pa.int64()), tokens],
                names=["key", "start", "length", "doc_tokens", "tokens"],
            )

    pieces = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(
        cut, f"key {kind.simpleString()}, start long, length long, doc_tokens long, tokens binary"
    )
    return pieces.select(
        F.col("key").alias(key), "start", "length", "doc_tokens", "tokens",
        F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
    )


def bucketed(sequences: DataFrame, path: str) -> DataFrame:
    """Write the sequences with one folder for each length, and read them back.

    A trainer that reads one folder gets batches of equal shape.
    """
    kept = sequences.columns
    sequences.write.partitionBy("length").parquet(path)
    schema = sequences.schema
    return sequences.sparkSession.read.schema(schema).parquet(path).select(*(F.col(c).cast(schema[c].dataType).alias(c) for c in kept))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    docs = tables.read(spark, folder, "documents")
    sequences = bucketed(pack(docs, tokenizer or default_tokenizer()), f"{run_dir(spark, 'packing')}/sequences")
    return sequences.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
