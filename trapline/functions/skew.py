"""Joins that stay balanced when one key holds a large share of a table.

The price book's hot market, a session whose last bet dump holds most bets,
or a placeholder bet id shared by many failures would each send a third of
the big side to one task in a plain shuffled join.  ``salted_join`` spreads
every key of the big side over ``buckets`` sub-keys, using a column that
varies within a key, and replicates the small per-key side once per bucket;
each (key, bucket) then holds about 1/buckets of a hot key's rows.  The
small side grows by ``buckets`` rows per key, so this is for joins whose
small side has one row (or a few) per key.

Spark does not count the replicas when it estimates the small side's size, so
that side is marked for a shuffle; else millions of rows could be broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT_BUCKETS = 16


def salted_join(big: DataFrame, small: DataFrame, keys: list, how: str, spread: Column,
                buckets: int = SALT_BUCKETS) -> DataFrame:
    """``big.join(small, keys, how)`` for how in inner, left, left_semi,
    left_anti, with ``big``'s rows spread by ``spread`` within each key."""
    b = big.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(buckets)))
    s = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))).hint("merge")
    return b.join(s, [*keys, "_salt"], how).drop("_salt")
