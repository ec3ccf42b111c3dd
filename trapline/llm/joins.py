"""Joins that broadcast a side only after its size was measured."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 16 << 20


def broadcast_if_small(df: DataFrame, size: Column) -> DataFrame:
    """``df`` marked for broadcast if ``size``, the sum of its bytes, fits."""
    return F.broadcast(df) if (df.agg(size).first()[0] or 0) <= BROADCAST_BYTES else df
