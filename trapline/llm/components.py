"""Connected components of a link table, without gathering a group anywhere.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond"): every step is a minimum per node and a
join, so a component holding a third of all nodes is only a hot join key,
which adaptive execution splits, never a collected group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapline.session import shared_dir


def _toward_minimum(pairs: DataFrame) -> DataFrame:
    """Each node with every neighbour and the smallest node among them all."""
    low = pairs.groupBy("a").agg(F.min("b").alias("low"))
    return pairs.join(low, "a").withColumn("low", F.least("a", "low"))


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node that has a link to another node.

    ``component`` is the smallest node reachable.  Links with a null end and
    links of a node to itself are ignored; repeated links count once.  An
    empty link table gives an empty result.
    """
    shared_dir(links.sparkSession)
    edges = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")) \
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("a") != F.col("b"))) \
        .distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _toward_minimum(both).where(F.col("b") > F.col("a")) \
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _toward_minimum(large)
        edges = small.select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")) \
            .select("e.*").where("a != b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
