"""Best-fit packing on small made-up rows: every token once, no overlap, few sequences."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickwise.llm import best_fit, tables

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_best_fit(lengths: list[int], most: int) -> int:
    """Sequences that best fit needs when it takes the pieces one by one, longest first."""
    gaps: list[int] = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, gap in enumerate(gaps) if gap >= n]
        if fits:
            gaps[min(fits, key=gaps.__getitem__)] -= n
        else:
            gaps.append(most - n)
    return len(gaps)


@pytest.mark.parametrize("seed", range(12))
def test_plan_places_each_piece_once(seed):
    rng = random.Random(seed)
    most = rng.choice([1, 7, 64, 256])
    top = rng.choice([most, max(1, most // 3)])
    lengths = [rng.randint(1, top) for _ in range(rng.choice([0, 1, 50, 700]))]
    counts = np.bincount(lengths, minlength=most + 1) if lengths else np.zeros(most + 1, int)
    size = np.repeat(np.arange(most + 1), counts)
    rank = np.concatenate([np.arange(n) for n in counts])
    sequence, offset = best_fit.plan(counts).places(size, rank.astype(np.int64))
    filled: dict[int, list[tuple[int, int]]] = {}
    for s, o, n in zip(sequence.tolist(), offset.tolist(), size.tolist(), strict=True):
        filled.setdefault(s, []).append((o, n))
    for inside in filled.values():
        at = 0
        for o, n in sorted(inside):
            assert o == at
            at += n
        assert at <= most
    assert len(filled) <= plain_best_fit(lengths, most)


def test_best_fit_of_the_rest_equals_the_plain_one():
    rng = random.Random(5)
    lengths = [rng.randint(1, 90) for _ in range(400)]
    found = list(best_fit._best_fit(np.bincount(lengths, minlength=101)))
    assert sum(times for times, _ in found) == plain_best_fit(lengths, 100)
    assert sum(times * copies for times, inside in found for _, copies in inside) == 400


def test_sequences_hold_the_documents(spark):
    tables.prepare(spark)
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["tea", "river", "stone", "of"]) for _ in range(rng.choice([3, 40, 90, 300]))) for _ in range(60)]
    texts += [None, "", "x", "x"]
    rows = [(i, t, "kept out") for i, t in enumerate(texts)] + [(3, texts[3], "kept out"), (None, "no key", "kept out")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(5)
    placed = best_fit.place(best_fit.cut_documents(docs, TOKENIZER, most=128), most=128).cache()
    library = Tokenizer.from_file(TOKENIZER)
    want = sorted(library.encode(t or "", add_special_tokens=False).ids + [0] for _, t, _ in rows)

    whole = {r.sequence_id: np.frombuffer(r.tokens, "<u4").tolist() for r in best_fit.sequences(placed).collect()}
    assert all(len(x) <= 128 for x in whole.values())
    total = sum(map(len, want))
    assert sum(map(len, whole.values())) == total
    assert len(whole) <= plain_best_fit([r.length for r in placed.collect()], 128)
    pieces = sorted(placed.collect(), key=lambda r: (r.doc_id is None, r.doc_id, r.start))
    for r in pieces:
        assert np.frombuffer(r.tokens, "<u4").tolist() == whole[r.sequence_id][r.offset : r.offset + r.length]
        assert r.length == 128 or r.piece == 0
    once = {i: [] for i, _, _ in rows if i != 3}
    for r in pieces:
        if r.doc_id != 3:
            assert r.start == len(once[r.doc_id])
            once[r.doc_id] += np.frombuffer(r.tokens, "<u4").tolist()
    for i, t, _ in rows:
        if i != 3:
            assert once[i] == library.encode(t or "", add_special_tokens=False).ids + [0]
    assert best_fit.place(best_fit.cut_documents(docs.where("doc_id < 0"), TOKENIZER)).count() == 0
