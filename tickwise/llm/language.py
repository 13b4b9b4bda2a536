"""Language of a text by prediction by partial matching over bytes.

Each language has a context tree: how often each byte followed each context of up to
three bytes. A byte that a context hasn't seen costs an escape and is coded one context
shorter. The statistics are frozen after training, so the cost of a byte depends only
on the three bytes before it, and the exact code length of a whole text is a sum of
table entries. The language that codes the text shortest wins, unless even that one needs
far more bits a byte than labelled texts do: then the text is in no learned language.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm import tables

#: Training texts of each language, at most.
TEXTS_PER_LANGUAGE = 300
UNDETERMINED = "und"
#: Share of labelled texts that may need more bits a byte than the upper end of known texts.
OUTLIERS = 0.01
#: Bits that a text may need beyond the limit, as for one key or number that no language predicts.
FREE_BITS = 256
#: Memory for the table of frequent contexts; others are computed when they occur.
TABLE_BYTES = 96 << 20
#: Bytes of text that one pass works on.
PASS_BYTES = 1 << 20


def _fold(contexts: np.ndarray, following: np.ndarray) -> dict[str, np.ndarray]:
    """Counts of (context, byte) and, for each context, its total and distinct bytes."""
    grams, counts = np.unique((contexts.astype(np.int64) << 8) | following, return_counts=True)
    owner, first = np.unique(grams >> 8, return_index=True)
    return {
        "grams": grams, "counts": counts, "contexts": owner,
        "totals": np.add.reduceat(counts, first) if len(first) else counts,
        "distinct": np.diff(np.append(first, len(grams))),
    }


def _at(keys: np.ndarray, sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each key, 0 for keys that aren't there."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64)
    i = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[i] == keys, values[i], 0)


class ContextTrees:
    """The trees of all languages. Immutable after training; small enough to send to every task.

    ``limit`` is the bits a byte above which a text is in none of the languages.
    """

    def __init__(self, samples: dict[str, list[bytes]]):
        self.languages = sorted(samples)
        self.limit = np.inf
        self.orders: list[list[dict[str, np.ndarray]]] = []
        pairs = np.zeros(1 << 16, np.int64)
        for language in self.languages:
            grams = [np.frombuffer(b"\0\0\0" + t, np.uint8).astype(np.int64) for t in samples[language] if t]
            four = np.concatenate([(g[:-3] << 24) | (g[1:-2] << 16) | (g[2:-1] << 8) | g[3:] for g in grams] or [np.zeros(0, np.int64)])
            last = four & 0xFF
            self.orders.append([_fold(four >> 8 & ((1 << 8 * k) - 1), last) for k in range(4)])
            pairs += np.bincount(four & 0xFFFF, minlength=1 << 16)
        side = int((TABLE_BYTES / 4 / max(1, len(self.languages))) ** 0.5)
        frequent = np.argsort(-pairs, kind="stable")[: min(side, int((pairs > 0).sum()))]
        self.pairs = np.sort(frequent)

    def cost(self, grams: np.ndarray) -> np.ndarray:
        """Bits for the last byte of each four-byte gram after the others: languages by grams."""
        out = np.empty((len(self.languages), len(grams)), np.float32)
        byte = grams & 0xFF
        for row, orders in zip(out, self.orders, strict=True):
            chance = np.full(len(grams), 1 / 256)
            for k, tree in enumerate(orders):
                context = grams >> 8 & ((1 << 8 * k) - 1)
                total = _at(context, tree["contexts"], tree["totals"])
                distinct = _at(context, tree["contexts"], tree["distinct"])
                count = _at((context << 8) | byte, tree["grams"], tree["counts"])
                seen = np.maximum(total + distinct, 1)
                # An unseen context passes on at no cost; an unseen byte costs the escape.
                chance = np.where(count > 0, count / seen, np.where(total > 0, distinct / seen, 1) * chance)
            row[:] = -np.log2(chance)
        return out

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """Number of each byte pair (-1: rare), and the costs by numbers of two pairs."""
        number = np.full(1 << 16, -1, np.int32)
        number[self.pairs] = np.arange(len(self.pairs))
        side = len(self.pairs)
        costs = np.empty((len(self.languages), side, side), np.float32)
        for i in range(0, side, 64):
            grams = (self.pairs[i : i + 64, None] << 16) | self.pairs[None, :]
            costs[:, i : i + 64] = self.cost(grams.reshape(-1)).reshape(len(self.languages), -1, side)
        return number, costs.reshape(len(self.languages), side * side)

    def code_lengths(self, texts: list[bytes], number: np.ndarray, costs: np.ndarray) -> np.ndarray:
        """Bits that each language's tree needs for each whole text: texts by languages."""
        out = np.zeros((len(texts), len(self.languages)))
        group: list[tuple[int, bytes]] = []
        size = 0
        for i, text in enumerate([*texts, None]):
            if group and (text is None or size + len(text) > PASS_BYTES):
                self._pass(group, number, costs, out)
                group, size = [], 0
            for at in range(0, len(text or b""), PASS_BYTES):  # each part starts with the three bytes before it
                group.append((i, (b"\0\0\0" if at == 0 else text[at - 3 : at]) + text[at : at + PASS_BYTES]))
                size += len(group[-1][1])
                if size > 2 * PASS_BYTES:
                    self._pass(group, number, costs, out)
                    group, size = [], 0
        return out

    def _pass(self, group: list[tuple[int, bytes]], number: np.ndarray, costs: np.ndarray, out: np.ndarray) -> None:
        data = np.frombuffer(b"".join(t for _, t in group), np.uint8)
        sizes = np.array([len(t) for _, t in group])
        starts = np.cumsum(sizes) - sizes
        pair = data[:-1].astype(np.int32) << 8
        pair |= data[1:]
        place = number[pair]
        before, after = place[:-2], place[2:]
        key = before * np.int32(len(self.pairs)) + after
        rare = np.flatnonzero((before < 0) | (after < 0))
        key[rare] = 0
        first = starts[1:, None] - 3 + np.arange(3)  # grams that reach over two texts
        inside = np.ones(len(key), bool)
        inside[first.reshape(-1)] = False
        rare = rare[inside[rare]]
        found, at = np.unique((pair[rare].astype(np.int64) << 16) | pair[rare + 2], return_inverse=True)
        extra = self.cost(found)
        rows = [i for i, _ in group]
        for k in range(len(self.languages)):
            bits = costs[k][key] if costs.shape[1] else np.zeros(len(key), np.float32)
            bits[~inside] = 0
            bits[rare] = extra[k][at]
            np.add.at(out[:, k], rows, np.add.reduceat(bits, starts, dtype=np.float64))


def calibrated_limit(samples: dict[str, list[bytes]]) -> float:
    """Bits a byte that tell texts in a learned language from others.

    Trees of every other text code the texts between them. A text's own language shows what
    known texts need, the best of the other languages what a text needs whose language was
    not learned. The limit lies halfway from the upper end of the first to the median of the
    second, which is 8, a plain byte, if there is one language only.
    """
    texts = {k: sorted({t for t in v if t}) for k, v in samples.items()}
    trees = ContextTrees({k: v[::2] for k, v in texts.items()})
    no_table = np.full(1 << 16, -1, np.int32), np.empty((len(texts), 0), np.float32)
    known, foreign = [], []
    for k, language in enumerate(trees.languages):
        if rest := texts[language][1::2]:
            rates = trees.code_lengths(rest, *no_table) / np.array([[len(t)] for t in rest])
            known += rates[:, k].tolist()
            foreign += np.delete(rates, k, axis=1).min(axis=1, initial=np.inf if len(texts) > 1 else 8).tolist()
    if not known:
        return np.inf
    upper = float(np.quantile(known, 1 - OUTLIERS))
    return upper + max(0.0, float(np.median(foreign)) - upper) / 2


_tables: dict[int, tuple] = {}


def _loaded(trees: ContextTrees) -> tuple[np.ndarray, np.ndarray]:
    """The cost table of these trees, built once in each Python worker."""
    mark = zlib.crc32(b"".join(o[3]["grams"].tobytes() + o[3]["counts"].tobytes() for o in trees.orders))
    if mark not in _tables:
        _tables.clear()
        _tables[mark] = trees.table()
    return _tables[mark]


def predict(texts: list[str | None], trees: ContextTrees) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language and score of each text, and whether it reads like a text in that language.

    The score is the chance of the language if each is as likely at first. A null text and
    one without a letter are undetermined, with score 0; ties go to the first name. A text
    in a language that wasn't learned gets the nearest one, but doesn't read like it.
    """
    data = [(t or "").encode() for t in texts]
    lengths = trees.code_lengths(data, *_loaded(trees))
    if not trees.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
    best = lengths.argmin(axis=1)
    with np.errstate(under="ignore"):
        score = 1 / np.exp2(np.maximum(lengths.min(axis=1)[:, None] - lengths, -1000)).sum(axis=1)
    letters = np.array([bool(t) and any(map(str.isalpha, t)) for t in texts], bool)
    near = letters & (lengths.min(axis=1) <= FREE_BITS + trees.limit * np.array([max(1, len(t)) for t in data]))
    return [trees.languages[b] if k else UNDETERMINED for b, k in zip(best, letters, strict=True)], np.where(letters, score, 0.0), near


def train(docs: DataFrame, language: str = "lang", text: str = "text") -> ContextTrees:
    """Trees from up to TEXTS_PER_LANGUAGE whole texts of each language, chosen by a hash."""
    rows = docs.select(F.col(language).alias("language"), F.col(text).alias("text")).where("language is not null and text is not null")
    rows = rows.select("language", F.col("text").cast("binary").alias("bytes"), F.xxhash64("text").alias("order"))
    # The hashes alone tell how far to read, so few texts move.
    ranked = rows.select("language", "order").withColumn("place", F.row_number().over(Window.partitionBy("language").orderBy("order")))
    last = ranked.where(F.col("place") <= TEXTS_PER_LANGUAGE).groupBy("language").agg(F.max("order").alias("last"))
    # One row for each language, whose texts all come to the driver below.
    rows = rows.join(F.broadcast(last), "language").where(F.col("order") <= F.col("last"))
    place = F.row_number().over(Window.partitionBy("language").orderBy("order", "bytes"))
    samples: dict[str, list[bytes]] = {}
    for row in rows.withColumn("place", place).where(F.col("place") <= TEXTS_PER_LANGUAGE).collect():
        samples.setdefault(row.language, []).append(bytes(row.bytes))
    trees = ContextTrees({k: sorted(v) for k, v in samples.items()})
    trees.limit = calibrated_limit(samples)
    return trees


def identify(docs: DataFrame, trees: ContextTrees, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns key, lang_pred and score of every row; other columns are left out."""
    sent = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, _ = predict(batch.column(1).to_pylist(), sent.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)], names=["key", "lang_pred", "score"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)


def keep_known(docs: DataFrame, trees: ContextTrees, least: float = 0.5, text: str = "text") -> DataFrame:
    """The rows that read like a learned language, with a score of at least ``least``, and all their columns."""
    at, sent = docs.columns.index(text), docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, scores, near = predict(batch.column(at).to_pylist(), sent.value)
            yield batch.filter(pa.array(near & (scores >= least)))

    return docs.mapInArrow(run, docs.schema)


def held_out(key: str = "doc_id") -> Column:
    """Whether a document is left out of training: a fifth of all, by a checksum of the key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, trained on the documents that aren't held out."""
    docs = tables.read(spark, folder, "documents")
    found = identify(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
