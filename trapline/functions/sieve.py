"""Dropping rows that a join would not use, before they are shuffled.

The wanted keys are folded into a bitmap of fixed size, which every task gets.
So the driver never holds the keys themselves, however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAP_BITS = 1 << 15  # bitmap_construct_agg makes bitmaps of this size
_PIECE = 64  # bytes; reading a bit copies its piece
MAPS = 2048


def sieve(rows: DataFrame, wanted: DataFrame, keys: list[str], maps: int = MAPS) -> DataFrame:
    """The ``rows`` whose ``keys`` may be among those of ``wanted``.

    Every row with a wanted key stays.  Others stay by chance, at most as often
    as there are wanted keys for each bit, so a join must still follow.  A map
    has 4 KB.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(maps * _MAP_BITS))
    # One place in each bitmap is always taken, so that none is missing.
    taken = wanted.select(place.alias("place")) \
        .unionByName(rows.sparkSession.range(maps).select((F.col("id") * _MAP_BITS).alias("place")))
    bitmaps = taken.select(F.shiftright("place", 15).alias("map"), F.col("place").bitwiseAND(F.lit(_MAP_BITS - 1)).alias("bit")) \
        .repartition("map").groupBy("map").agg(F.bitmap_construct_agg("bit").alias("bits")) \
        .agg(F.array_sort(F.collect_list(F.struct("map", "bits"))).alias("maps"))
    starts = F.sequence(F.lit(1), F.lit(_MAP_BITS // 8), F.lit(_PIECE))
    pieces = bitmaps.select(F.flatten(F.transform("maps.bits", lambda m: F.transform(
        starts, lambda at: F.substring(m, at, F.lit(_PIECE))))))
    return rows.where(_is_set(pieces.scalar(), place))


def _is_set(pieces: Column, place: Column) -> Column:
    byte = F.shiftright(place, 3)
    piece = F.get(pieces, F.floor(byte / _PIECE).cast("int"))
    found = F.conv(F.hex(F.substring(piece, byte.bitwiseAND(F.lit(_PIECE - 1)).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.call_function("shiftright", found, place.bitwiseAND(F.lit(7)).cast("int")).bitwiseAND(F.lit(1)) == 1
