"""Reading tables and shared files for the text jobs."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.session import prepare_session

#: Size of a sieve, and so the bound of what is broadcast for it: 131,072 rows of two numbers.
SIEVE_BITS = 1 << 23
#: Rows that a Python worker takes at once: a few MB of usual texts.
BATCH_ROWS = 1000


def prepare(spark: SparkSession) -> None:
    """Session settings of the text jobs: UTC, a shared work folder, small Arrow batches."""
    prepare_session(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` in ``folder``."""
    prepare(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path that the driver and all executors share, and the path there."""
    if re.match(r"file:/+", uri):
        uri = "/" + re.sub(r"^file:/+", "", uri)
    if uri.startswith("/"):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def sieve(df: DataFrame, key: str, keys: DataFrame, flag: str = "maybe") -> DataFrame:
    """``df`` with a boolean column that is false only if the row's key isn't in ``keys``.

    The keys (one column of the same type) set bits in a map of fixed size, which is
    broadcast; so most rows of a wide table needn't be shuffled for a semi or anti join.
    """
    bit = F.xxhash64(keys.columns[0]).bitwiseAND(SIEVE_BITS - 1)
    words = keys.select(F.shiftright(bit, 6).alias("sieve_word"), F.expr("shiftleft(1L, cast(xxhash64(`%s`) & 63 as int))" % keys.columns[0]).alias("sieve_bit"))
    words = words.groupBy("sieve_word").agg(F.bit_or("sieve_bit").alias("sieve_bits"))
    place = F.shiftright(F.xxhash64(key).bitwiseAND(SIEVE_BITS - 1), 6)
    found = df.join(F.broadcast(words), place == F.col("sieve_word"), "left")
    hit = F.expr(f"(shiftright(sieve_bits, cast(xxhash64(`{key}`) & 63 as int)) & 1) = 1")
    return found.withColumn(flag, F.coalesce(hit, F.lit(False))).drop("sieve_word", "sieve_bits")
