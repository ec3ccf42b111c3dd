"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from trapline.llm import minhash
from trapline.llm.minhash import PLACES, shingle_set, signatures, similar_documents


def shingles(text):
    words = (text or "").lower().replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))}


def groups(rows):
    """The smallest id that each row can reach, by comparing all pairs."""
    parent = {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    sets = [(i, shingles(t)) for i, t in rows]
    for (i, a), (j, b) in combinations(sets, 2):
        if a and b and 100 * len(a & b) >= 80 * len(a | b):
            low, high = sorted((root(i), root(j)))
            parent[high] = low
    return {i: root(i) for i in parent}


def test_groups_match_all_pairs(spark):
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n ", "One", "one", "one two", "One\nTWO", "one two three four five"]
    for n in (6, 9, 12, 25, 60, 300):  # made-up texts, each with copies that drift apart
        text = [rnd.choice(words) for _ in range(n)]
        for _ in range(20):
            texts.append(" ".join(text))
            for _ in range(rnd.randrange(3)):
                text = text.copy()
                text[rnd.randrange(len(text))] = rnd.choice(words)
    texts += ["a b c d " * 5000, "a b c d " * 4000, *["copy of one long line of words"] * 50]
    rows = list(enumerate(texts))
    rnd.shuffle(rows)
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, row string, same int")
    out = similar_documents(df.repartition(7)).collect()
    assert {r["doc_id"]: r["component_id"] for r in out} == groups(rows)
    assert {r["doc_id"]: r["n_shingles"] for r in out} == {i: len(shingles(t)) for i, t in rows}


def test_rows_without_an_id_and_repeated_rows(spark):
    rows = [(None, "the same few words here"), (7, "the same few words here"), (7, "the same few words here"),
            (None, "only this row has these words"), (None, None), (3, None)]
    out = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, out), key=str) == sorted(
        [(None, 2, 7), (7, 2, 7), (7, 2, 7), (None, 3, None), (None, 0, None), (3, 0, 3)], key=str)
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_equal_places_estimate_the_similarity():
    words = [f"w{i}" for i in range(1200)]
    a, b = shingle_set(" ".join(words[:1000])), shingle_set(" ".join(words[100:1100]))
    one, other, none, short = signatures([a, b, a[:0], a[:3]])
    true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    assert abs((one == other).mean() - true) < 4 * (true * (1 - true) / PLACES) ** 0.5
    assert (none == none.max()).all() and (short >> np.uint64(40)).max() < PLACES
    long = np.arange(1, 200_000, dtype=np.uint64)  # more than are ranked at once
    assert (signatures([long])[0] == np.minimum(*signatures([long[:90_000], long[90_000:]]))).all()


def test_large_bands_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(minhash, "TILE", 3)
    monkeypatch.setattr(minhash, "CENTRES", 1)
    monkeypatch.setattr(minhash, "CELLS", 100)
    # Made-up texts that share most words, each without two of them.
    texts = [" ".join(f"w{i}" for i in range(40) if i not in (a, b)) for a in range(0, 40, 5) for b in range(1, 40, 9)]
    rows = list(enumerate(texts))
    out = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in out} == groups(rows)
