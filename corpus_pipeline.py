"""From raw documents to packed training sequences.

Quality rules, language identification and near-duplicate removal each drop documents;
packing cuts the rest into token sequences. Every stage is written as Parquet and read
again, so a lost executor never sets back an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.llm import language, minhash, packing, quality, tables
from tickwise.session import run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed limits or that an isolation forest finds unusual."""
    tables.prepare(spark)
    return quality.keep_good(docs, quality.fitted(docs, tables.read(spark, sf_dir, "labels")))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the documents' own labels teach."""
    tables.prepare(spark)
    return language.keep_known(docs, language.train(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    tables.prepare(spark)
    return minhash.keep_distinct(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths, each within one document."""
    tables.prepare(spark)
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("language", known_language),
    ("near duplicates", distinct_texts),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs, folder = tables.read(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
