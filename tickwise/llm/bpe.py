"""Byte-level BPE over whole batches of texts, with NumPy.

A vocabulary file of the ``tokenizers`` library (byte-level BPE) is read once per
Python worker. A batch of texts is cut into words by array operations, every distinct
word is merged once, and the ids are gathered for all its places. The ids equal those
of the library's ``encode(text, add_special_tokens=False)``; the strings of added
tokens in a text become their ids, as they do there.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import tiktoken

from tickwise.llm.arrays import HASH_BASE, PASS_CHARS, spread, word_hashes

SPACE, LETTER, NUMBER, OTHER = 0, 1, 2, 3
#: Characters of white space besides U+0009 to U+000D and U+2000 to U+200A.
SPACES = (0x20, 0x85, 0xA0, 0x1680, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
#: Merged words that a worker remembers before it starts anew.
REMEMBERED_WORDS = 1_000_000
_CUT = re.compile(r"[A-Za-z](?= [A-Za-z])")


@lru_cache(maxsize=1)
def char_classes() -> np.ndarray:
    """Class of each code point: white space, letter, number or other."""
    table = np.full(0x110000, OTHER, np.uint8)
    for cp in range(0x110000):
        kind = unicodedata.category(chr(cp))[0]
        if kind == "L":
            table[cp] = LETTER
        elif kind == "N":
            table[cp] = NUMBER
    table[[*range(0x09, 0x0E), *range(0x2000, 0x200B), *SPACES]] = SPACE
    return table


def word_starts(chars: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where the words of byte-level BPE begin.

    ``chars`` holds the code points of non-empty texts, one after the other;
    ``text_starts`` where each begins. A word is a run of letters, of numbers or of
    other characters with one space before it, a contraction such as ``'ll``, or white
    space.
    """
    n = len(chars)
    kind = char_classes()[chars]
    first = np.zeros(n, bool)
    first[text_starts] = True
    start = first.copy()
    start[1:] |= kind[1:] != kind[:-1]
    blank = kind == SPACE
    # The last white space before a word stands alone, or joins the word if it is a space.
    before = blank[:-1] & ~blank[1:] & ~first[1:]
    start[:-1] |= before
    start[1:] &= ~(before & (chars[:-1] == 0x20))
    quote = np.flatnonzero(chars == 0x27)
    quote = quote[start[quote] & (quote + 1 < n)]
    quote = quote[(kind[quote + 1] == LETTER) & ~first[quote + 1]]
    if len(quote):
        a = chars[quote + 1]
        follows = np.minimum(quote + 2, n - 1)
        b = np.where((quote + 2 < n) & ~first[follows], chars[follows], 0)
        size = np.where(np.isin(a, [ord(x) for x in "stmd"]), 2, 0)
        for pair in ("re", "ve", "ll"):
            size[(a == ord(pair[0])) & (b == ord(pair[1]))] = 3
        quote, size = quote[size > 0], size[size > 0]
        start[quote + 1] = False
        after = quote + size
        start[after[after < n]] = True
    return np.flatnonzero(start)


class WordTable:
    """Ids of words by the hash of the word: an open-addressing table of arrays."""

    def __init__(self) -> None:
        self.used, self._filled = 0, 0
        self._bits = (3 * REMEMBERED_WORDS).bit_length()
        self._keys = np.zeros(1 << self._bits, np.uint64)
        self._word = np.full(1 << self._bits, -1, np.int32)
        self._starts = np.zeros(1 << 16, np.int64)
        self._sizes = np.zeros(1 << 16, np.int32)
        self._ids = np.zeros(1 << 18, np.uint32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(HASH_BASE) >> np.uint64(64 - self._bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Number of each word, -1 where it isn't known."""
        out = np.full(len(keys), -1, np.int64)
        left, slot = np.arange(len(keys)), self._slots(keys)
        while len(left):
            word = self._word[slot]
            same = self._keys[slot] == keys[left]
            out[left[same]] = word[same]
            on = ~same & (word >= 0)
            left, slot = left[on], (slot[on] + 1) & (len(self._keys) - 1)
        return out

    def add(self, keys: np.ndarray, ids: list[list[int]]) -> np.ndarray:
        """Take in distinct new words; returns their numbers."""
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum()))
        numbers = np.arange(self.used, self.used + len(keys))
        self._starts = _room(self._starts, self.used + len(keys))
        self._sizes = _room(self._sizes, self.used + len(keys))
        self._ids = _room(self._ids, self._filled + len(flat))
        self._starts[numbers] = self._filled + np.cumsum(sizes) - sizes
        self._sizes[numbers] = sizes
        self._ids[self._filled : self._filled + len(flat)] = flat
        self.used, self._filled = self.used + len(keys), self._filled + len(flat)
        left, slot = np.arange(len(keys)), self._slots(keys)
        while len(left):
            free = self._word[slot] < 0
            self._word[slot[free]] = numbers[left[free]]  # of words that meet, one stays
            won = self._word[slot] == numbers[left]
            self._keys[slot[won]] = keys[left[won]]
            left, slot = left[~won], (slot[~won] + 1) & (len(self._keys) - 1)
        return numbers

    def ids_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in a row, and how many each word has."""
        sizes = self._sizes[numbers].astype(np.int64)
        return self._ids[spread(self._starts[numbers], sizes)], sizes


def _room(values: np.ndarray, size: int) -> np.ndarray:
    """The array itself, or a longer copy if it has fewer than ``size`` places."""
    if size <= len(values):
        return values
    return np.concatenate([values, np.zeros(max(size, 2 * len(values)) - len(values), values.dtype)])


class ByteBpe:
    """The vocabulary of a byte-level BPE file, with its encoder and decoder."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        self.added = {x["content"]: x["id"] for x in spec.get("added_tokens", [])}
        # Printable characters stand for their own byte, 256 and up for the others in order.
        own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        rest = [b for b in range(256) if b not in set(own)]
        byte_of = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}
        plain = {k: v for k, v in vocab.items() if k not in self.added}
        pieces = {bytes(byte_of[c] for c in k): v for k, v in plain.items()}
        self._merge = tiktoken.Encoding(
            "words", pat_str=r"[\s\S]+", mergeable_ranks=pieces, special_tokens={}
        )._core_bpe.encode_single_piece
        by_id = {v: k for k, v in pieces.items()} | {v: k.encode() for k, v in self.added.items()}
        parts = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self._sizes = np.array([len(p) for p in parts], np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._bytes = np.frombuffer(b"".join(parts), np.uint8)
        self._split = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))) if self.added else None
        self._known = WordTable()

    def merge(self, word: str) -> list[int]:
        """Ids of one word by the merge rules."""
        return self._merge(word.encode())

    def _merged(self, hashes: np.ndarray, chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words: all ids in a row, and how many each word has."""
        known = self._known
        if known.used > REMEMBERED_WORDS:
            known = self._known = WordTable()
        at = known.find(hashes)
        new = np.flatnonzero(at < 0)
        if len(new):
            text = chars.tobytes().decode("utf-32-le")
            merge = self._merge
            ids = [merge(text[s:e].encode()) for s, e in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
            at[new] = known.add(hashes[new], ids)
        return known.ids_of(at)

    def _parts(self, text: str) -> list[str | int]:
        """The text in parts of at most about one pass, ids of added tokens between them."""
        parts: list[str | int] = []
        if self._split is None or not self._split.search(text):
            pieces = [text]
        else:
            pieces, at = [], 0
            for m in self._split.finditer(text):
                pieces += [text[at : m.start()], self.added[m[0]]]
                at = m.end()
            pieces.append(text[at:])
        for piece in pieces:
            at = 0
            while isinstance(piece, str) and len(piece) - at > PASS_CHARS:
                cut = _CUT.search(piece, at + PASS_CHARS // 2)
                if cut is None or cut.end() - at > 2 * PASS_CHARS:
                    break
                parts.append(piece[at : cut.end()])
                at = cut.end()
            parts.append(piece[at:] if isinstance(piece, str) and at else piece)
        return parts

    def encode(self, texts: list[str | None], lexicon=None) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row (unsigned 32-bit), and how many each text has.

        ``lexicon``, if given, is asked first for the ids of distinct words; the merge
        rules serve the words that it lacks.
        """
        parts = [(i, p) for i, t in enumerate(texts) if t for p in self._parts(t)]
        counts = np.zeros(len(texts), np.int64)
        out: list[np.ndarray] = []
        group: list[tuple[int, str]] = []
        size = 0

        def flush() -> None:
            nonlocal group, size
            if group:
                ids, each = self._pass([p for _, p in group], lexicon)
                out.append(ids)
                np.add.at(counts, [i for i, _ in group], each)
            group, size = [], 0

        for i, p in parts:
            if isinstance(p, int):
                flush()
                out.append(np.array([p], np.uint32))
                counts[i] += 1
            elif p:
                if size + len(p) > PASS_CHARS:
                    flush()
                group.append((i, p))
                size += len(p)
        flush()
        return np.concatenate(out) if out else np.zeros(0, np.uint32), counts

    def _pass(self, texts: list[str], lexicon) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        text_starts = np.cumsum(sizes) - sizes
        starts = word_starts(chars, text_starts)
        ends = np.append(starts[1:], len(chars))
        places, distinct = pd.factorize(word_hashes(chars, starts, ends))
        seen = np.empty(len(distinct), np.int64)
        seen[places[::-1]] = np.arange(len(places))[::-1]
        if lexicon is None:
            ids, each = self._merged(distinct, chars, starts[seen], ends[seen])
        else:
            ids, each = lexicon.encode(chars, starts[seen], ends[seen], distinct, self._merged)
        word_sizes = each[places]
        at = (np.cumsum(each) - each)[places]
        text_of = np.searchsorted(starts, text_starts)
        return ids[spread(at, word_sizes)], np.add.reduceat(word_sizes, text_of)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for, special tokens included."""
        return self._bytes[spread(self._starts[ids], self._sizes[ids])].tobytes()


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """The vocabulary at ``path``, kept by each Python worker."""
    return ByteBpe(path)
