"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has a bit for each position that is set in more than half of a
text's shingle hashes, so similar texts get fingerprints that differ in few
bits.  All pairs within ``radius`` bits are found exactly:

1. equal fingerprints collapse to one entry, so exact copies cost nothing more;
2. a fingerprint is dealt to shards by combinations of its bit blocks.  With
   ``blocks`` blocks, two fingerprints at ``radius`` bits or less agree on at
   least ``blocks - radius`` of them, and so meet in some shard;
3. each shard is a BK-tree (children keyed by their distance to the parent).
   A search follows only edges within the radius of the distance at a node;
4. a shard whose key is shared by very many fingerprints is split into trees
   of bounded size, and the key's fingerprints visit each of them;
5. a tree reports links that join two groups it had not joined yet, at most
   one per entry and group, and connected components join the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapline.llm.blocks import block_keys
from trapline.llm.components import connected_components
from trapline.session import shared_dir

SEED = 42
SLICE = 1 << 16  # shingles unpacked to bits at once


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit fingerprint of one text.

    ASCII letters are lower-cased, words are runs without ASCII white space,
    and shingles (repeats included) are joined by single spaces.  A text with
    fewer words is one shingle; without words the fingerprint is zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - n + 1].tolist(), ends[n - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), ">u8", len(words) - n + 1)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), SLICE):
        bits = np.unpackbits(hashes[i:i + SLICE].view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = 3,
                     name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as a signed long."""
    @F.pandas_udf("long")
    def fingerprint(texts):
        values = np.array([text_fingerprint(t, shingle_words) for t in texts], np.uint64)
        return texts.__class__(values.view(np.int64))
    return docs.withColumn(name, fingerprint(F.col(text)))


class BKTree:
    """Fingerprints under a root, each child keyed by its distance to its parent."""

    def __init__(self, radius: int):
        self.radius, self.nodes, self.children = radius, [], []

    def add(self, value: int) -> list[int]:
        """Insert a value; the numbers of earlier entries within the radius."""
        near = self.search(value)
        if self.nodes:
            at = 0
            while (nxt := self.children[at].get(d := (self.nodes[at] ^ value).bit_count())) is not None:
                at = nxt
            self.children[at][d] = len(self.nodes)
        self.nodes.append(value)
        self.children.append({})
        return near

    def search(self, value: int) -> list[int]:
        found, todo, r = [], [0] if self.nodes else [], self.radius
        while todo:
            at = todo.pop()
            d = (self.nodes[at] ^ value).bit_count()
            if d <= r:
                found.append(at)
            todo += [c for key, c in self.children[at].items() if d - r <= key <= d + r]
        return found


def _root(parent: list[int], i: int) -> int:
    while parent[i] != i:
        parent[i] = i = parent[parent[i]]
    return i


def _tree_links(radius: int):
    """A function over Arrow batches sorted by shard: links that join groups."""
    mask = (1 << 64) - 1

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tree, ids, parent = None, None, [], []
        for batch in batches:
            left, right = [], []
            for key, part, visits, value, node in zip(*(c.to_pylist() for c in batch.columns)):
                if (key, part) != shard:
                    shard, tree, ids, parent = (key, part), BKTree(radius), [], []
                near = tree.search(value & mask) if visits else tree.add(value & mask)
                roots = {_root(parent, i) for i in near}
                if not visits:
                    roots.add(len(ids))
                    ids.append(node)
                    parent.append(len(parent))
                low = min(roots, default=0)
                for other in roots:
                    parent[other] = low
                    if visits or other != len(ids) - 1:
                        left.append(node)
                        right.append(ids[other])
            yield pa.record_batch([pa.array(left, pa.int64()), pa.array(right, pa.int64())],
                                  names=["a", "b"])
    return links


def near_links(entries: DataFrame, radius: int = 3, blocks: int = 5,
               tree_size: int = 50_000) -> DataFrame:
    """Links (a, b) that connect all ``entries`` within ``radius`` bits.

    ``entries`` holds distinct fingerprints (``value``) with a number each
    (``node``).  The links span each group of near fingerprints: every pair
    within the radius is connected by them, though not each by its own link.
    """
    keyed = entries.select(F.explode(block_keys(F.col("value"), radius, blocks)).alias("key"),
                           "value", "node")
    # Keys of more than one tree: at most rows / tree_size of them.
    large = keyed.groupBy("key").count().where(F.col("count") > tree_size) \
        .select("key", F.ceil(F.col("count") / tree_size).alias("trees"))
    own = F.pmod(F.xxhash64("value"), F.col("trees"))
    dealt = keyed.join(large, "key", "left").withColumn("trees", F.coalesce("trees", F.lit(1))) \
        .withColumn("own", own) \
        .select("key", F.explode(F.sequence(F.lit(0).cast("long"), F.col("trees") - 1)).alias("part"),
                "own", "value", "node") \
        .select("key", "part", (F.col("part") != F.col("own")).alias("visits"), "value", "node")
    placed = dealt.repartition("key", "part").sortWithinPartitions("key", "part", "visits")
    return placed.mapInArrow(_tree_links(radius), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3, blocks: int = 5,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's fingerprint and the group of near copies it is in.

    Returns (``doc_id``, ``fingerprint`` as 16 hex digits, ``component_id``),
    one row per input row.  ``component_id`` is the smallest ``doc_id`` that
    can be reached over links of at most ``radius`` bits, itself included.
    Null and empty texts share the fingerprint zero and are linked like any
    other.  Rows without a ``doc_id`` get the group of their fingerprint, or
    null if no row of the group has an id.  Other columns are not read.
    """
    prints = with_fingerprint(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("t")),
                              "t", shingle_words).drop("t")
    shared_dir(docs.sparkSession)
    prints = prints.checkpoint()  # texts are read and hashed once
    entries = prints.groupBy(F.col("fingerprint").alias("value")).agg(F.min("id").alias("node"))
    joined = connected_components(near_links(entries.where("node is not null"), radius, blocks),
                                  "a", "b")
    groups = entries.join(joined, "node", "left") \
        .select("value", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, prints.fingerprint == groups.value) \
        .select(F.col("id").alias(doc_id),
                F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

