"""Groups of documents with nearly the same word shingles, by SuperMinHash.

A shingle ranks the places of a signature in a random order of its own, and
offers each place its rank plus a random fraction.  A place keeps the smallest
offer (Ertl, "SuperMinHash").  As the ranks of a shingle are all different, the
places of a signature repeat each other less than with independent hashes, and
estimates vary less.  Ranks are offered from 0 up, to all shingles of a
text at once, and stop when every place has an offer: later ranks are larger.

1. documents with the same set of shingles are one entry from then on;
2. bands of the signature are join keys.  Most keys have one entry and go first;
3. in each band, every entry is compared with a few entries drawn from it, on the
   full sets.  That joins most of a large group with a few rows per entry;
4. entries that share a band but are in different groups so far are compared too,
   in tiles of bounded size that count all common shingles at once.  So no link is
   lost, and no large group is written out as pairs.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from trapline.llm.components import connected_components
from trapline.llm.joins import broadcast_if_small
from trapline.session import shared_dir

BANDS, BAND_ROWS = 28, 4
PLACES = BANDS * BAND_ROWS
CENTRES = 4
SLICE = 1 << 16  # shingles ranked at once
TILE = 2048  # entries of a band compared at once, with as many others
CELLS = 1 << 22

_WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                     0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit numbers in which every bit affects all."""
    x = (x ^ (x >> np.uint64(32))) * _FACTORS[0]
    x = (x ^ (x >> np.uint64(29))) * _FACTORS[1]
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None, words: int = 4) -> np.ndarray:
    """The different shingles of a text, as sorted 64-bit hashes.

    ASCII letters are lower-cased, and words are runs without ASCII white space.
    A text with fewer words is one shingle; without words the set is empty.
    """
    found = _WORDS.findall((text or "").encode("utf-8", "surrogatepass").lower())
    if not found:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(each))
    total = np.full(len(each) - size + 1, size, np.uint64)
    for i in range(size):
        total += each[i:len(each) - size + 1 + i] * (_FACTORS[i % 8] + np.uint64(2 * (i // 8)))
    return np.unique(_mixed(total))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of ``PLACES`` numbers for each set; a set's row is at its largest
    possible value where it is empty."""
    best = np.full((len(sets), PLACES), np.iinfo(np.uint64).max, np.uint64)
    flat, sizes = best.reshape(-1), np.array([len(s) for s in sets])
    shingles, owner = np.concatenate([*sets, np.zeros(0, np.uint64)]), np.repeat(np.arange(len(sets)), sizes)
    steps = np.arange(1, PLACES + 1, dtype=np.uint64) * _FACTORS[2]
    for at in range(0, len(shingles), SLICE):
        seed, row = shingles[at:at + SLICE], owner[at:at + SLICE]
        order = np.tile(np.arange(PLACES, dtype=np.uint8), (len(seed), 1))
        live = np.arange(len(seed))
        for rank in range(PLACES):
            random = _mixed(seed[live] + steps[rank])
            # The next place of each shingle's order, by a step of a shuffle.
            other = rank + ((random >> np.uint64(40)) % np.uint64(PLACES - rank)).astype(np.int64)
            place = order[live, other]
            order[live, other] = order[live, rank]
            offer = (np.uint64(rank) << np.uint64(40)) | (random & np.uint64((1 << 40) - 1))
            np.minimum.at(flat, row[live] * PLACES + place, offer)
            if rank % 2 == 0 or len(live) < SLICE // 8:
                rows = np.unique(row[live])
                done = np.zeros(len(sets), bool)
                done[rows] = (best[rows] >> np.uint64(40)).max(axis=1) <= rank
                live = live[~done[row[live]]]
                if not len(live):
                    break
    return best


_SKETCH = StructType().add("n", LongType()).add("same", LongType()).add("bands", ArrayType(LongType()))


@F.pandas_udf(_SKETCH)
def _sketch(texts: pd.Series, words: pd.Series) -> pd.DataFrame:
    sets = [shingle_set(t, w) for t, w in zip(texts, words)]
    mixed = _mixed(signatures(sets).reshape(len(sets), BANDS, BAND_ROWS) * _FACTORS[:BAND_ROWS])
    bands = _mixed(mixed.sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
    same = np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)
    return pd.DataFrame({"n": [len(s) for s in sets], "same": same, "bands": list(bands)})


@F.pandas_udf(BinaryType())
def _packed_set(texts: pd.Series, words: pd.Series) -> pd.Series:
    return pd.Series([shingle_set(t, w).tobytes() for t, w in zip(texts, words)])


@F.pandas_udf(LongType())
def _in_both(one: pd.Series, other: pd.Series) -> pd.Series:
    return pd.Series([len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
                      for a, b in zip(one, other)], dtype="int64")


def _comparable(n: Column, other: Column, percent: int) -> Column:
    """False if two sets are too different in size to be alike."""
    return 100 * F.least(n, other) >= percent * F.greatest(n, other)


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are alike."""
    both = pairs.distinct().join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b") \
        .withColumn("common", _in_both(F.col("x"), F.col("y")))
    size = F.floor((F.octet_length("x") + F.octet_length("y")) / 8)
    return both.where(100 * F.col("common") >= percent * (size - F.col("common"))).select("a", "b")


def _common(sets: list[np.ndarray], some: np.ndarray) -> np.ndarray:
    """How many members each of ``some`` sets has in common with every set."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, member, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[member] > 1
    order = np.argsort(member[shared], kind="stable")
    owner, member = owner[shared][order], (np.cumsum(count > 1) - 1)[member[shared][order]]
    common, width = np.zeros((len(some), len(sets)), np.float32), CELLS // len(sets)
    for at in range(0, member[-1] + 1 if len(member) else 0, width):
        a, b = np.searchsorted(member, [at, at + width])
        has = np.zeros((len(sets), min(width, member[-1] + 1 - at)), np.float32)
        has[owner[a:b], member[a:b] - at] = 1
        common += has[some] @ has.T
    return common


def _tile_links(percent: int):
    """A function over a tile of entries (same, part, set): a link for every two
    parts that have one.  The largest part is not compared with itself."""
    def links(tile: pa.Table) -> pa.Table:
        same, part = tile["same"].to_numpy(), tile["part"].to_numpy()
        parts, number, count = np.unique(part, return_inverse=True, return_counts=True)
        some = np.flatnonzero(number != count.argmax())
        if not len(some):
            return pa.table({"a": same[:0], "b": same[:0]})
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in tile["set"]]
        size, common = np.array([len(s) for s in sets]), _common(sets, some)
        x, y = np.nonzero((100 * common >= percent * (size[some][:, None] + size - common))
                          & (number[some][:, None] != number))
        _, first = np.unique(number[some][x] * len(parts) + number[y], return_index=True)
        return pa.table({"a": same[some][x[first]], "b": same[y[first]]})
    return links


def _links_across(parted: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between entries (``key``, ``same``, ``part``) of a band that are
    in different parts.  A band of many entries is dealt to several tiles, so
    that every two of its entries meet in one."""
    dealt = parted.groupBy("key").agg(F.countDistinct("part").alias("parts"), F.ceil(F.count("*") / TILE).alias("of")) \
        .where("parts > 1").select("key", "of")
    own = F.pmod(F.xxhash64("same"), F.col("of"))
    tiles = F.transform(F.sequence(F.lit(0).cast("long"), F.col("of") - 1),
                        lambda t: F.struct(F.least(t, own).alias("i"), F.greatest(t, own).alias("j")))
    return parted.join(dealt, "key").select("key", "same", "part", F.explode(tiles).alias("t")) \
        .join(sets, "same").select("key", "t.i", "t.j", "same", "part", "set") \
        .groupBy("key", "i", "j").applyInArrow(_tile_links(percent), "a long, b long")


def _sets(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """(same, set): the packed shingles of each of ``wanted`` (same, row)."""
    texts = rows.join(broadcast_if_small(wanted, F.count("*") * 32), "row")
    return texts.select("same", _packed_set(F.col("text"), F.col("words")).alias("set")) \
        .dropDuplicates(["same"]).checkpoint()


def alike_sets(entries: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """(node, component) for entries (``same``, ``n``, ``bands``, ``row``) that are
    linked to another.  ``row`` tells which of ``rows`` has the entry's text."""
    keyed = entries.select(F.explode("bands").alias("key"), "same", "n", "row")
    shared = keyed.groupBy("key").agg(F.min("same").alias("low"), F.max("same").alias("high")) \
        .where("low != high").select("key").checkpoint()
    met = keyed.join(broadcast_if_small(shared, F.count("*") * 32), "key").checkpoint()
    sets = _sets(rows, met.select("same", "row").distinct().checkpoint())
    centres = met.groupBy("key").agg(F.array_distinct(F.array(*[
        F.min(F.struct(F.xxhash64(F.lit(i), "same").alias("h"), "same", "n")) for i in range(CENTRES)])).alias("c")) \
        .select("key", F.explode("c").alias("c")).select("key", F.col("c.same").alias("a"), F.col("c.n").alias("m"))
    stars = met.join(centres, "key").where((F.col("a") != F.col("same")) & _comparable(F.col("n"), F.col("m"), percent)) \
        .select(F.least("a", "same").alias("a"), F.greatest("a", "same").alias("b"))
    links = _links(stars, sets, percent).checkpoint()
    groups = connected_components(links, "a", "b").toDF("same", "part")
    parted = met.join(groups, "same", "left").select("key", "same", F.coalesce("part", "same").alias("part")).checkpoint()
    return connected_components(links.unionByName(_links_across(parted, sets, percent)), "a", "b")


def similar_documents(docs: DataFrame, shingle_words: int = 4, percent: int = 80, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Each document's number of different shingles and its group.

    Returns (``doc_id``, ``n_shingles``, ``component_id``), one row per input
    row.  Two documents are linked if the shingles in both make up ``percent``
    of those in either.  ``component_id`` is the smallest ``doc_id`` that can be
    reached over links, itself included.  Null and empty texts have no shingles
    and no links.  A row without a ``doc_id`` has the group of its texts, or
    null if no row in it has an id.  Texts under one ``doc_id`` are told apart.
    Other columns are not read.

    Banding misses a pair at exactly 80 percent less than once in a million.
    """
    shared_dir(docs.sparkSession)
    texts = F.col(text).cast("string")
    rows = docs.select(F.col(doc_id).alias("id"), texts.alias("text"), F.xxhash64(doc_id, texts).alias("row"),
                       F.lit(shingle_words).alias("words"))
    sketched = rows.select("id", "row", _sketch(F.col("text"), F.col("words")).alias("s")) \
        .select("id", "row", "s.*").checkpoint()
    entries = sketched.where("n > 0").groupBy("same").agg(
        *[F.min(F.col(c)).alias(c) for c in ("id", "row", "n")], F.any_value("bands").alias("bands")).checkpoint()
    linked = alike_sets(entries, rows, percent)
    labelled = entries.select("same", "id").join(linked.toDF("same", "part"), "same", "left") \
        .select("same", "id", F.coalesce("part", "same").alias("part"))
    lowest = labelled.groupBy("part").agg(F.min("id").alias("component_id"))
    groups = labelled.join(lowest, "part").select("same", "component_id")
    alone = sketched.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    return sketched.where("n > 0").join(groups, "same").select("id", "n", "component_id").unionByName(alone) \
        .toDF(doc_id, "n_shingles", "component_id")
