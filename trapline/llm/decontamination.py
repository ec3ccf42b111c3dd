"""Find benchmark passages in training texts, tolerating replaced words.

Spaced seeds: a mask looks at some words of a window and ignores the others,
so a window whose ignored words were replaced still has the same hash.  The
windows of all benchmark items are hashed under each mask, the windows of a
document are looked up among them, and around each hit the two word sequences
are compared in line.  The longest stretch with at least the ``identity`` share
of equal words counts if it has ``min_words`` words.  A copy of the whole item
with that share always counts, however short the item is.

Benchmarks are small beside a training corpus.  They are sent to the tasks in
blocks of bounded size; every document is searched against every block, and
documents are not shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 1 marks a word that counts, 0 a word that is ignored.  Wherever a fifth of the
# words of 10 to 24 are replaced, at least one of these masks still fits.
MASKS = ("1101100111", "1110010111", "1011111001", "111111", "11010111", "1110101001", "1101001011", "1110111")
WINDOW = max(map(len, MASKS))
OVERLAP = "item_id long, start_word int, n_words int, n_equal int, similarity double"
WORD = re.compile(r"\w+")
_FILTER_BITS = 22


def _whole_masks(n: int, identity: float) -> list[str]:
    """Masks for whole items of ``n`` words, one for each choice of the words
    that may be replaced."""
    return ["".join("0" if i in gone else "1" for i in range(n))
            for gone in combinations(range(n), min(int(n * (1 - identity) + 1e-9), n - 1))]


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _seed_hashes(words: np.ndarray, mask: str, at: np.ndarray) -> np.ndarray:
    """The hash under ``mask`` of the windows of a sequence that start ``at``."""
    total = np.zeros(len(at), np.uint64)
    for i, counts in enumerate(mask):
        if counts == "1":
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[at + i]
    return _mixed(total)


def _windows(known: np.ndarray, mask: str) -> np.ndarray:
    """Where the windows start whose words under ``mask`` are all ``known``."""
    n = max(len(known) - len(mask) + 1, 0)
    every = np.ones(n, bool)
    for i, counts in enumerate(mask):
        if counts == "1":
            every &= known[i:i + n]
    return np.flatnonzero(every)


def _longest(same: np.ndarray, identity: float) -> tuple[int, int]:
    """The longest stretch that begins and ends with an equal word and has at
    least the ``identity`` share of equal words."""
    total = np.concatenate(([0.0], np.cumsum(same - identity)))  # never falls over such a stretch
    at = np.flatnonzero(same)
    highest = np.maximum.accumulate(total[at + 1][::-1])  # from each end on
    last = at[len(at) - 1 - np.searchsorted(highest, total[at] - 1e-9)]
    best = int((last - at).argmax())
    return int(at[best]), int(last[best]) + 1


class PassageIndex:
    """The windows of a block of benchmark items, by seed hash."""

    def __init__(self, items: list[tuple[int, list[str]]], min_words: int, identity: float):
        self.min_words, self.identity = min_words, identity
        self.ids = [i for i, _ in items]
        self.number = {w: n for n, w in enumerate(sorted({w for _, ws in items for w in ws}), 1)}
        self.items = [np.array([self.number[w] for w in ws], np.int64) for _, ws in items]
        self.tables = []
        short = {n: [i for i, x in enumerate(self.items) if len(x) == n] for n in range(1, WINDOW)}
        for mask, members in [(m, range(len(self.items))) for m in MASKS] \
                + [(m, short[n]) for n in short if short[n] for m in _whole_masks(n, identity)]:
            hashes = [_seed_hashes(self._values(x), mask, _windows(x > 0, mask)) for x in map(self.items.__getitem__, members)]
            where = [(n, at) for n, h in zip(members, hashes) for at in range(len(h))]
            flat = np.concatenate([*hashes, np.zeros(0, np.uint64)])
            order = np.argsort(flat, kind="stable")
            seen = np.zeros(1 << _FILTER_BITS, bool)
            seen[flat >> np.uint64(64 - _FILTER_BITS)] = True
            self.tables.append((mask, flat[order], np.array(where, np.int64).reshape(-1, 2)[order], seen))

    @staticmethod
    def _values(numbers: np.ndarray) -> np.ndarray:
        return _mixed(numbers.astype(np.uint64) + np.uint64(1))

    def _hits(self, words: np.ndarray) -> set[tuple[int, int]]:
        """(item, offset) of every alignment that a seed hash supports."""
        values, found = self._values(words), set()
        for mask, hashes, where, seen in self.tables:
            at = _windows(words > 0, mask)
            h = _seed_hashes(values, mask, at)
            maybe = seen[h >> np.uint64(64 - _FILTER_BITS)]
            at, h = at[maybe], h[maybe]
            if len(at):
                low, high = (np.searchsorted(hashes, h, s) for s in ("left", "right"))
                for p, a, b in zip(at.tolist(), low.tolist(), high.tolist()):
                    found.update((n, p - q) for n, q in where[a:b].tolist())
        return found

    def overlaps(self, text: str | None) -> list[dict]:
        """The best overlap with each item that the text shares a passage with."""
        get, best = self.number.get, {}
        words = np.array([get(w, 0) for w in words_of(text)], np.int64)
        for n, offset in self._hits(words) if len(words) else ():
            item = self.items[n]
            a, b = max(0, offset), min(len(words), offset + len(item))
            same = words[a:b] == item[a - offset:b - offset]
            if not same.any():
                continue
            whole = len(same) == len(item) and same.mean() >= self.identity - 1e-9
            start, end = (0, len(item)) if whole else _longest(same, self.identity)
            size, equal = end - start, int(same[start:end].sum())
            if size >= min(self.min_words, len(item)) and equal > best.get(n, (0,))[0]:
                best[n] = (equal, a + start, size)
        return [{"item_id": self.ids[n], "start_word": start, "n_words": size, "n_equal": equal,
                 "similarity": equal / size} for n, (equal, start, size) in sorted(best.items())]


def _blocks(benchmark: DataFrame, item_id: str, text: str, block_words: int) -> Iterator[list]:
    """Benchmark items with words, in blocks of about ``block_words`` words."""
    block, size = [], 0
    for item, passage in benchmark.select(item_id, text).where(F.col(text).isNotNull()).toLocalIterator():
        if words := words_of(passage):
            block.append((item, words))
            size += len(words)
        if size >= block_words:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_overlaps(benchmark: DataFrame, text: Column, min_words: int = 12, identity: float = 0.8,
                       item_id: str = "item_id", item_text: str = "text",
                       block_words: int = 500_000) -> Column:
    """An array column with the overlaps of ``text`` with the benchmark: one for
    each item, with its first word in the text, its words, how many are equal
    and their share.  Empty for null texts, texts without words and an empty
    benchmark.  Items without words are passed over.  Items of a few words are
    found wherever these words follow each other.
    """
    found = [F.array().cast(f"array<struct<{OVERLAP.replace(' ', ':').replace(',:', ',')}>>")]
    context = benchmark.sparkSession.sparkContext
    for block in _blocks(benchmark, item_id, item_text, block_words):
        shared = context.broadcast(PassageIndex(block, min_words, identity))

        @F.pandas_udf(f"array<struct<{OVERLAP.replace(' ', ':').replace(',:', ',')}>>")
        def search(texts, shared=shared):
            return texts.map(shared.value.overlaps)
        found.append(search(text))
    return F.concat(*found)
