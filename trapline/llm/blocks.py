"""Join keys under which all fingerprints within a few bits of each other meet."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F


def block_keys(value: Column, radius: int, blocks: int) -> Column:
    """An array of keys of a 64-bit ``value``.

    The bits are cut into ``blocks`` blocks.  Values that differ in ``radius``
    bits or fewer agree on at least ``blocks - radius`` whole blocks (the
    pigeonhole principle), so there is a key for each choice of that many
    blocks.  More blocks mean more keys, each shared by fewer chance values.
    A key holds the number of its choice and the bits chosen.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(F.shiftrightunsigned(value, a).bitwiseAND(F.lit((1 << (b - a)) - 1)), b - a)
             for a, b in zip(edges, edges[1:])]
    keys = []
    for n, chosen in enumerate(combinations(range(blocks), blocks - radius)):
        key = F.lit(n).cast("long")
        for part, width in (parts[i] for i in chosen):
            key = F.shiftleft(key, width).bitwiseOR(part)
        keys.append(key)
    return F.array(*keys)
