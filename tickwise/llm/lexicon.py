"""BPE encoding through a compiled lexicon of frequent words.

The most frequent words of the corpus, with their token ids, are compiled into a
minimal acyclic transducer: words share prefixes and suffixes, and the numbers on the
arcs of a word's path add up to its place in the table of ids. The file lies in the
shared work folder; Python workers map it into memory. Words that it lacks are merged
by the BPE rules, so the ids don't depend on which words it holds.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import arrays, bpe, tables
from tickwise.llm.packing import default_tokenizer
from tickwise.session import run_dir

#: Words in the lexicon; bounds its file and the time to compile it, not what is encoded.
LEXICON_WORDS = 50_000


class Lexicon:
    """A minimal acyclic transducer from words to lists of ids, as flat arrays."""

    NAMES = ("arcs", "targets", "skips", "final", "starts", "ids")

    def __init__(self, parts: dict[str, np.ndarray], root: int):
        self.root = root
        self.arcs, self.targets, self.skips, self.final, self.starts, self.ids = (parts[k] for k in self.NAMES)

    @classmethod
    def compile(cls, entries: dict[str, list[int]]) -> Lexicon:
        """Build it from words and their ids."""
        words = sorted(w for w in entries if w)
        known: dict[tuple, int] = {}
        states: list[tuple] = []

        def settle(node: list) -> int:
            """Number of the state that equals ``node``, whose arcs are settled."""
            form = (node[0], tuple(node[1].items()))
            if form not in known:
                known[form] = len(states)
                states.append(form)
            return known[form]

        path: list[list] = [[False, {}]]
        last = ""

        def shorten(size: int) -> None:
            while len(path) > size + 1:
                node = path.pop()
                path[-1][1][last[len(path) - 1]] = settle(node)

        for word in words:
            same = next((i for i, (a, b) in enumerate(zip(last, word, strict=False)) if a != b), min(len(last), len(word)))
            shorten(same)
            path += [[False, {}] for _ in word[same:]]
            path[-1][0] = True
            last = word
        shorten(0)
        root = settle(path[0])
        below = [0] * len(states)  # words that end at or below each state
        arcs, targets, skips = [], [], []
        for state, (final, out) in enumerate(states):  # a state's targets come before it
            passed = int(final)
            for label, to in out:
                arcs.append((state << 21) | ord(label))
                targets.append(to)
                skips.append(passed)
                passed += below[to]
            below[state] = passed
        ids = [entries[w] for w in words]
        return cls(
            {
                "arcs": np.array(arcs, np.int64), "targets": np.array(targets, np.int64), "skips": np.array(skips, np.int64),
                "final": np.array([f for f, _ in states], np.int64),
                "starts": np.cumsum([0, *map(len, ids)], dtype=np.int64), "ids": np.fromiter(chain.from_iterable(ids), np.int64),
            },
            root,
        )

    def save(self, uri: str) -> None:
        """Write one file: a line that names the arrays, then the arrays."""
        parts = {k: getattr(self, k) for k in self.NAMES}
        head = json.dumps({"root": self.root, "sizes": {k: len(v) for k, v in parts.items()}}).encode()
        head += b" " * (-(len(head) + 1) % 8) + b"\n"
        system, path = tables.located(uri)
        system.create_dir(path.rpartition("/")[0])
        with system.open_output_stream(path) as out:
            out.write(head + b"".join(v.astype("<i8").tobytes() for v in parts.values()))

    @classmethod
    def open(cls, path: str) -> Lexicon:
        """Map a saved lexicon into memory."""
        with open(path, "rb") as f:
            head = f.readline()
        info, at, parts = json.loads(head), len(head), {}
        for name, size in info["sizes"].items():
            parts[name] = np.memmap(path, "<i8", "r", at, (size,)) if size else np.zeros(0, np.int64)
            at += 8 * size
        return cls(parts, info["root"])

    def places(self, chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Place of each word in the table of ids, -1 for words that aren't in the lexicon."""
        out = np.full(len(starts), -1, np.int64)
        if not len(self.arcs):
            return out
        left = np.arange(len(starts))
        state, place, at = np.full(len(left), self.root), np.zeros(len(left), np.int64), starts.copy()
        while len(left):
            ended = at == ends[left]
            found = ended & (self.final[state] == 1)
            out[left[found]] = place[found]
            on = ~ended
            left, state, place, at = left[on], state[on], place[on], at[on]
            arc = (state << 21) | chars[at]
            i = np.minimum(np.searchsorted(self.arcs, arc), len(self.arcs) - 1)
            on = self.arcs[i] == arc
            left, i = left[on], i[on]
            state, place, at = self.targets[i], place[on] + self.skips[i], at[on] + 1
        return out

    def encode(self, chars, starts, ends, hashes, merge) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words in a row and each word's count; ``merge`` serves unknown words."""
        place = self.places(chars, starts, ends)
        new, old = place < 0, place >= 0
        merged, merged_sizes = merge(hashes[new], chars, starts[new], ends[new])
        sizes, at = np.empty(len(place), np.int64), np.empty(len(place), np.int64)
        sizes[old] = self.starts[place[old] + 1] - self.starts[place[old]]
        at[old] = self.starts[place[old]]
        sizes[new] = merged_sizes
        at[new] = len(self.ids) + np.cumsum(merged_sizes) - merged_sizes
        return np.concatenate([self.ids, merged]).astype(np.uint32)[arrays.spread(at, sizes)], sizes


@lru_cache(maxsize=2)
def _mapped(name: str) -> Lexicon:
    return Lexicon.open(SparkFiles.get(name))


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each word of byte-level BPE occurs in all texts: columns word and n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, total, words = bpe.WordTable(), np.zeros(1 << 16, np.int64), []

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(total[: len(words)])], names=["word", "n"])

        for batch in batches:
            for chars, text_starts in arrays.passes(batch.column(0).to_pylist()):
                starts = bpe.word_starts(chars, text_starts)
                ends = np.append(starts[1:], len(chars))
                places, distinct = pd.factorize(arrays.word_hashes(chars, starts, ends))
                at = table.find(distinct)
                new = np.flatnonzero(at < 0)
                if len(new):
                    seen = np.empty(len(distinct), np.int64)
                    seen[places[::-1]] = np.arange(len(places))[::-1]
                    whole = chars.tobytes().decode("utf-32-le")
                    words += [whole[s:e] for s, e in zip(starts[seen[new]].tolist(), ends[seen[new]].tolist(), strict=True)]
                    at[new] = table.add(distinct[new], [[]] * len(new))
                    if len(words) > len(total):
                        total = np.concatenate([total, np.zeros(len(words), np.int64)])
                total[at] += np.bincount(places, minlength=len(distinct))
                if len(words) > bpe.REMEMBERED_WORDS:
                    yield counted()
                    table, total, words = bpe.WordTable(), np.zeros(1 << 16, np.int64), []
        if words:
            yield counted()

    return docs.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_lexicon(docs: DataFrame, tokenizer: str, text: str = "text", size: int = LEXICON_WORDS) -> str:
    """Compile the ``size`` most frequent words of all texts; returns the name by which workers find the file."""
    spark = docs.sparkSession
    folder = run_dir(spark, "lexicon")
    word_counts(docs, text).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    # The power of two that enough words reach leaves little to sort; the driver gets the top words alone.
    power, seen, least = F.floor(F.log2("n")).alias("power"), 0, 0
    for row in counts.groupBy(power).count().orderBy(F.desc("power")).collect():
        seen, least = seen + row["count"], row["power"]
        if seen >= size:
            break
    counts.where(F.col("n") >= 2**least).orderBy(F.desc("n"), "word").limit(size).write.parquet(f"{folder}/top")
    top = spark.read.parquet(f"{folder}/top").collect()
    vocabulary = bpe.load(tokenizer)
    name = f"{folder.rpartition('/')[2]}.bin"
    Lexicon.compile({r.word: vocabulary.merge(r.word) for r in top}).save(f"{folder}/{name}")
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


def encode(docs: DataFrame, tokenizer: str, lexicon: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns key and ids (little-endian unsigned 32-bit integers) of every row.

    A null text counts as an empty one and has no ids; repeated rows stay; other columns
    are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, words = bpe.load(tokenizer), _mapped(lexicon)
        for batch in batches:
            ids, counts = vocabulary.encode(batch.column(1).to_pylist(), words)
            cuts = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32) * 4
            packed = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(cuts), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays([batch.column(0), packed], names=["key", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, f"key {kind}, ids binary").withColumnRenamed("key", key)


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """The rows of ``encode`` with the column text: what the ids stand for.

    Bytes that aren't UTF-8 become U+FFFD.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = bpe.load(tokenizer)
        for batch in batches:
            texts = [vocabulary.decode(np.frombuffer(x or b"", "<u4")).decode("utf-8", "replace") for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{schema}, text string")


def encoded_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of ids and text."""
    docs = tables.read(spark, folder, "documents")
    tokenizer = tokenizer or default_tokenizer()
    both = decode(encode(docs, tokenizer, build_lexicon(docs, tokenizer)), tokenizer)
    return both.select(
        "doc_id", F.floor(F.length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
