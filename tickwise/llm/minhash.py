"""Near duplicates among texts: SuperMinHash, banding, exact checks and grouping.

Every text becomes the set of its word shingles. The ranks that one random permutation
per shingle gives are spread over the places of a signature (SuperMinHash), and a text
is done as soon as no later rank can lower its signature. Texts that agree in a band of
the signature are compared on their full sets; links form groups.

Copies and groups of any size are safe: texts with equal sets are one node, a bucket's
texts are first compared with a few centres only, and later only pairs that no link
joins yet and whose signatures are close.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm import arrays, tables
from tickwise.llm.components import connected_components
from tickwise.session import run_dir

SIMILARITY_PERCENT = 80
SHINGLE_WORDS = 5
#: A pair of similarity 0.8 shares no band with a probability of 3 in a million.
BANDS, BAND_ROWS = 24, 4
#: Texts of a bucket that all others there are compared with first.
CENTRES = 8
#: Places of a signature, of which a text has several. The bands are cut from the first; two
#: bits of every place serve to weed out pairs of a band that are not similar.
PLACES, SIGNATURES, PLACE_BITS = 256, 3, 2
ALL_PLACES = SIGNATURES * PLACES
#: Shingles that are ranked at once, each with a permutation of its own.
RANKED_SHINGLES = 1 << 18
#: Texts of a bucket that a task compares others with at once.
BUCKET_TEXTS = 1024


def shingles(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of all texts in a row, and how many each text has.

    Words are runs of characters other than U+0020 and U+0009 to U+000D, with A to Z
    lower-cased. A text with fewer words than a shingle is one shingle as a whole; one
    without words has none.
    """
    counts = np.zeros(len(texts), np.int64)
    filled = [i for i, t in enumerate(texts) if t]
    out, at = [], 0
    for chars, text_starts in arrays.passes(texts):
        rows = np.array(filled[at : at + len(text_starts)])
        at += len(text_starts)
        chars = chars + np.where((chars >= 65) & (chars <= 90), np.uint32(32), np.uint32(0))
        inside = (chars != 32) & ((chars < 9) | (chars > 13))
        first = np.zeros(len(chars), bool)
        first[text_starts] = True
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | first[1:]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | first[1:]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        if not len(starts):
            continue
        hashes = np.append(arrays.mix(arrays.word_hashes(chars, starts, ends)), np.zeros(words, np.uint64))
        text = np.searchsorted(text_starts, starts, "right") - 1
        n_words = np.bincount(text, minlength=len(text_starts))
        place = np.arange(len(starts)) - (np.cumsum(n_words) - n_words)[text]
        joined = np.zeros(len(starts), np.uint64)
        for j in range(words):
            joined = joined * np.uint64(arrays.HASH_BASE) + np.where(place + j < n_words[text], hashes[j : j + len(starts)], 0).astype(np.uint64)
        whole = place < np.maximum(n_words[text] - words + 1, 1)
        text, joined = text[whole], arrays.mix(joined[whole])
        order = np.lexsort((joined, text))
        text, joined = text[order], joined[order]
        new = np.append(True, (text[1:] != text[:-1]) | (joined[1:] != joined[:-1]))
        out.append(joined[new])
        counts[rows] = np.bincount(text[new], minlength=len(text_starts))
    return np.concatenate(out) if out else np.zeros(0, np.uint64), counts


def super_minhash(elements: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """A signature of ``size`` (at most 256) places for each set of 64-bit elements.

    ``elements`` holds the sets in a row and ``counts`` their sizes. Step j gives every
    element a random value of rank j at the j-th place of its own permutation. A set
    leaves once its largest value has a lower rank than the next step. Large sets are taken
    in parts, which share a signature.
    """
    signature = np.full((len(counts), size), np.iinfo(np.uint64).max, np.uint64)
    owners = np.repeat(np.arange(len(counts)), counts)
    for start in range(0, len(elements), RANKED_SHINGLES):
        some, owner = elements[start : start + RANKED_SHINGLES], owners[start : start + RANKED_SHINGLES]
        order = np.empty((len(some), size), np.uint8)
        order[:] = np.arange(size, dtype=np.uint8)
        left = np.arange(len(some))
        for j in range(size):
            open_sets = signature.max(axis=1) >= np.uint64(j << 55)
            left = left[open_sets[owner[left]]]
            if not len(left):
                break
            bits = arrays.mix(some[left] + np.uint64((j + 1) * arrays.HASH_BASE % (1 << 64)))
            other = j + ((bits & np.uint64(0xFFFF)) * np.uint64(size - j) >> np.uint64(16)).astype(np.int64)
            place = order[left, other].astype(np.int64)
            order[left, other] = order[left, j]
            np.minimum.at(signature.reshape(-1), owner[left] * size + place, (bits >> np.uint64(9)) | np.uint64(j << 55))
    return signature


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Lists of the given sizes, cut from 64-bit values in a row."""
    cuts = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(cuts), pa.array(values.view(np.int64)))


def _rows(table: np.ndarray) -> pa.Array:
    return _lists(table.reshape(-1), np.full(*table.shape))


def sketches(docs: DataFrame, shingle_words: int, key: str, text: str) -> DataFrame:
    """Columns key, n_shingles, set_a and set_b (equal for equal sets), bands and bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for i in range(0, len(texts), 200):
                found, counts = shingles(texts[i : i + 200], shingle_words)
                signature = np.concatenate([super_minhash(arrays.mix(found + np.uint64(k)), counts, PLACES) for k in range(SIGNATURES)], axis=1)
                weights = arrays.mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
                bands = arrays.mix((signature[:, : BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS) * weights).sum(axis=2, dtype=np.uint64))
                low = arrays.mix(signature)
                planes = [(low >> np.uint64(k) & np.uint64(1)).astype(np.uint8) for k in range(PLACE_BITS)]
                bits = np.packbits(np.concatenate(planes, axis=1), axis=1).view(np.int64)
                sums = []
                for salt in (1, 2):
                    total = np.concatenate([[0], np.cumsum(arrays.mix(found * np.uint64(2 * salt + 1)), dtype=np.uint64)]).astype(np.uint64)
                    ends = np.cumsum(counts)
                    sums.append(pa.array((total[ends] - total[ends - counts]).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, 200), pa.array(counts), *sums, _rows(bands), _rows(bits)],
                    names=["key", "n_shingles", "set_a", "set_b", "bands", "bits"],
                )

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, f"key {kind}, n_shingles long, set_a long, set_b long, bands array<long>, bits array<long>")


def shingle_sets(docs: DataFrame, shingle_words: int, key: str, text: str) -> DataFrame:
    """Columns key and shingles: the full set of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts = shingles(batch.column(1).to_pylist(), shingle_words)
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(found, counts)], names=["key", "shingles"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, f"key {kind}, shingles array<long>")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, n_shingles, component_id and kept.

    Two documents are linked if ``100 * intersection >= percent * union`` holds for
    their shingle sets; ``component_id`` is the smallest key that links reach, and a
    document is kept if it is its own. Null, empty and blank texts are linked with
    nothing. Rows of one key share a component; rows without a key are all kept, with a
    null component. Other columns are left out, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) with their similarity, from the full sets."""
        left = sets.select(F.col("key").alias("a"), F.col("shingles").alias("of_a"))
        right = sets.select(F.col("key").alias("b"), F.col("shingles").alias("of_b"))
        common = F.size(F.array_intersect("of_a", "of_b"))
        return pairs.join(right, "b").join(left, "a").select(
            "a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b") - common).alias("union")
        )

    sketch = stored(sketches(docs, shingle_words, key, text), "sketches")
    # Texts with equal sets are one node, named by the smallest key.
    nodes = (
        sketch.where("n_shingles > 0 and key is not null").groupBy("set_a", "set_b", "n_shingles")
        .agg(F.min("key").alias("node"), F.first("bands").alias("bands"), F.first("bits").alias("bits"))
    )
    nodes = stored(nodes, "nodes")
    members = nodes.select("node", F.col("n_shingles").alias("n"), F.posexplode("bands").alias("band", "bucket"))
    # The same few texts are centres in all bands that they share.
    order = Window.partitionBy("band", "bucket").orderBy(F.xxhash64("node"), "node")
    centres = members.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= CENTRES)
    centres = stored(centres.select("band", "bucket", F.col("node").alias("centre"), F.col("n").alias("centre_n")), "centres")
    sizes = members.groupBy("band", "bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(sizes, ["band", "bucket"]), "members")
    involved = members.select(F.col("node").alias("key")).distinct()
    maybe = tables.sieve(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "key", involved).where("maybe").drop("maybe")
    sets = shingle_sets(maybe.join(involved, "key", "left_semi"), shingle_words, "key", "text")
    sets = stored(sets.dropDuplicates(["key"]), "sets")

    fits = f"100 * least({{0}}, {{1}}) >= {percent} * greatest({{0}}, {{1}})"
    near = f"100 * common >= {percent} * union"
    # Signatures differ in a place with this chance at the least similarity that counts.
    chance = (1 - percent / 100) * (1 - 0.5**PLACE_BITS)
    most = int(ALL_PLACES * chance + 4 * (ALL_PLACES * chance * (1 - chance)) ** 0.5)
    words = [F.col("bits")[i].alias(f"bits_{i}") for i in range(PLACE_BITS * ALL_PLACES // 64)]
    step = ALL_PLACES // 64
    differing = " + ".join("bit_count(" + " | ".join(f"(x.bits_{i} ^ y.bits_{i})" for i in range(j, len(words), step)) + ")" for j in range(step))

    first = members.join(centres, ["band", "bucket"]).where("node != centre").where(fits.format("n", "centre_n"))
    first = first.select(F.least("centre", "node").alias("a"), F.greatest("centre", "node").alias("b")).distinct()
    x, y = (nodes.select("node", *words).alias(side) for side in "xy")
    first = first.join(x, F.expr("a = x.node")).join(y, F.expr("b = y.node")).where(f"{differing} <= {most}").select("a", "b")
    links = linked(first).where(near).select("a", "b")
    group = stored(connected_components(links), "groups")

    # What remains: in buckets with more texts than centres, those outside the largest group
    # against the others that no link joins to them.
    placed = members.where(F.col("size") > CENTRES + 1).join(group, "node", "left").withColumn("component", F.coalesce("component", "node"))
    main = (
        placed.groupBy("band", "bucket", "component").agg(F.count("*").alias("most"))
        .groupBy("band", "bucket").agg(F.max_by("component", F.struct("most", "component")).alias("main"), F.count("*").alias("groups"))
        .where("groups > 1").drop("groups")
    )
    placed = stored(placed.join(main, ["band", "bucket"]).join(nodes.select("node", "bands", *words), "node"), "placed")
    # A large bucket is cut into parts, and those outside its main group go to each of them.
    parts = F.ceil(F.col("size") / BUCKET_TEXTS)
    x = placed.where("component != main").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).alias("x")
    y = placed.withColumn("part", F.pmod(F.xxhash64("node"), parts)).alias("y")
    rest = x.join(
        y,
        F.expr(
            "x.band = y.band and x.bucket = y.bucket and x.part = y.part and x.component != y.component"
            " and (y.component = y.main or x.node < y.node)"
            f" and {fits.format('x.n', 'y.n')} and {differing} <= {most}"
            # A pair that shares several bands is made in the first of them only.
            " and array_position(zip_with(x.bands, y.bands, (p, q) -> p = q), true) = x.band + 1"
        ),
    ).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    more = stored(linked(rest).where(near).select("a", "b"), "links")
    if not more.isEmpty():
        group = stored(connected_components(group.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more)), "all-groups")

    named = nodes.join(group, "node", "left").select("set_a", "set_b", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    out = sketch.select("key", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b", "n_shingles"], "left")
    component = F.when(F.col("key").isNotNull(), F.coalesce("component_id", "key"))
    return out.select(F.col("key").alias(key), "n_shingles", component.alias("component_id"), F.coalesce(F.col("key") == component, F.lit(True)).alias("kept"))


def keep_distinct(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row of each group of near duplicates, with all its columns.

    Rows are told apart by a number of their own, so repeated keys and null keys are safe.
    Texts without words are all kept.
    """
    row, folder = tables.free_name(docs, "row_number"), run_dir(docs.sparkSession, "distinct")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(folder)
    numbered = docs.sparkSession.read.parquet(folder)
    dropped = near_duplicates(numbered, key=row, text=text).where("not kept").select(row)
    dropped.write.parquet(f"{folder}-dropped")
    dropped = docs.sparkSession.read.schema(dropped.schema).parquet(f"{folder}-dropped")
    # Only rows that may be among the dropped ones are shuffled to find out.
    flag = tables.free_name(numbered, "maybe")
    sifted = tables.sieve(numbered, row, dropped, flag)
    rest = sifted.where(f"not {flag}").unionByName(sifted.where(flag).join(dropped, row, "left_anti"))
    return rest.select(*(F.col(f"`{c}`") for c in docs.columns))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all documents, on shingles of four words."""
    return near_duplicates(tables.read(spark, folder, "documents"), shingle_words=4)
