"""Interleave sources by target weights, in built-in functions only.

Proportionate-fair scheduling (Baruah et al. 1996): each source's rows are cut
into blocks, and the k-th block of a source with share w may not come before
slot floor(k / w) and must come by slot ceil((k + 1) / w).  Filling each slot
with the released block of the earliest deadline keeps every source within one
block of its target at every point of the mix.

With shares in whole parts, this order repeats after as many slots as there
are parts.  One period is worked out once; a block's slot then follows from its
number, so no step walks through the blocks of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PARTS = 1000
RANK_BITS = 12


def schedule(weights: DataFrame, source: str = "source", weight: str = "weight",
             parts: int = PARTS) -> DataFrame:
    """One period of the mix: (source, share, period, nth, slot), ``period``
    slots in all, of which a source has ``share``.

    Weights need not sum to one.  They are rounded to about ``parts`` parts, at
    least one each.  Null, zero and negative weights give no slots.  The table
    has a row per source, and all of them meet in one row here.
    """
    w = weights.where(F.col(weight) > 0).select(F.col(source).alias("source"), F.col(weight).alias("weight"))
    shares = F.transform("all", lambda s: F.greatest(F.lit(1), F.round(
        s["weight"] * parts / F.aggregate("all", F.lit(0.0), lambda a, x: a + x["weight"])).cast("int")))
    row = w.agg(F.array_sort(F.collect_list(F.struct("source", F.col("weight").cast("double")
                                                     .alias("weight")))).alias("all")) \
        .where(F.size("all") > 0).withColumn("shares", shares) \
        .withColumn("period", F.aggregate("shares", F.lit(0), lambda a, x: a + x))
    used = F.transform("shares", lambda _: F.lit(0))

    def fill(state: Column, slot: Column) -> Column:
        def deadline(k: Column, i: Column) -> Column:
            share = F.get("shares", i)
            released = F.floor(k * F.col("period") / share) <= slot
            return F.when(released, F.struct(F.ceil((k + 1) * F.col("period") / share).alias("by"),
                                             i.alias("i")))
        # Nulls sort last in array_min, so blocks that are not released wait.
        i = F.array_min(F.transform(state["used"], deadline))["i"]
        return F.struct(
            F.transform(state["used"], lambda k, j: k + (i == j).cast("int")).alias("used"),
            F.array_append(state["order"], F.struct(i.alias("i"), F.get(state["used"], i).alias("nth")))
            .alias("order"))

    empty = F.array().cast("array<struct<i:int,nth:int>>")
    order = F.aggregate(F.sequence(F.lit(0), F.col("period") - 1),
                        F.struct(used.alias("used"), empty.alias("order")), fill)["order"]
    return row.select("all", "shares", "period", F.posexplode(order).alias("slot", "o")) \
        .select(F.get("all", F.col("o.i"))["source"].alias("source"),
                F.get("shares", F.col("o.i")).alias("share"), "period", F.col("o.nth").alias("nth"), "slot")


def _ranked(docs: DataFrame, source: Column) -> DataFrame:
    """The rows of ``docs``, each in one struct ``doc`` so that no column name can
    clash, with their source and ``mix_rank``, a row's place (from 0) in a shuffled order of
    its source.  A source is ranked in slices, so that a source with a third of
    all rows is spread over many tasks."""
    key = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns if not c.startswith("mix_")])
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       source.alias("_source"), key.alias("_key")) \
        .withColumn("_slice", F.shiftrightunsigned("_key", 64 - RANK_BITS))
    before = Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_source", "_slice").count() \
        .select("_source", "_slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_source", "_slice").orderBy("_key")
    return rows.withColumn("_n", F.row_number().over(inside)).join(starts, ["_source", "_slice"]) \
        .withColumn("mix_rank", F.col("_start") + F.col("_n") - 1)


def mix_sources(docs: DataFrame, weights: DataFrame, source: str = "source", weight: str = "weight",
                block_rows: int = 16) -> DataFrame:
    """All rows of ``docs``, sorted into the mix, with ``mix_slot`` (the slot of
    the row's block) and ``mix_rank`` (the row's place in its source, from 0).

    ``weights`` has a row for each source.  As long as no source has run out,
    the blocks of a source up to any slot differ from its weight by less than
    one.  When a source runs out, its slots are passed over, and the others
    continue in proportion to their weights.  Nothing is dropped or repeated.
    A null source counts as the source with the empty name.  Rows of sources
    without a positive weight come last, with a null slot.  Columns named
    ``mix_slot`` and ``mix_rank`` are replaced.
    """
    docs = docs.drop("mix_slot", "mix_rank")
    ranked = _ranked(docs, F.coalesce(F.col(source).cast("string"), F.lit("")))
    named = weights.select(F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
                           F.col(weight).alias("weight")).groupBy("source").agg(F.sum("weight").alias("weight"))
    plan = schedule(named)
    shares = plan.select(F.col("source").alias("_source"), "share", "period").distinct()
    slots = plan.select(F.col("source").alias("_source"), F.col("nth").alias("_nth"), "slot")
    block = F.floor(F.col("mix_rank") / block_rows)
    placed = ranked.join(shares.select("_source", F.col("share").alias("_share"), F.col("period").alias("_period")),
                         "_source", "left") \
        .withColumn("_block", block).withColumn("_nth", (F.col("_block") % F.col("_share")).cast("int")) \
        .join(slots.withColumnRenamed("slot", "_slot"), ["_source", "_nth"], "left") \
        .withColumn("mix_slot", F.floor(F.col("_block") / F.col("_share")) * F.col("_period") + F.col("_slot"))
    return placed.select(*[F.col("doc").getField(c).alias(c) for c in docs.columns], "mix_slot", "mix_rank") \
        .orderBy(F.asc_nulls_last("mix_slot"), "mix_rank")


def tempered_weights(docs: DataFrame, source: str = "source", power: float = 0.5) -> DataFrame:
    """(source, weight): row counts raised to ``power``, so that small sources
    get more than their share of a mix and the largest less."""
    return docs.groupBy(F.coalesce(F.col(source).cast("string"), F.lit("")).alias(source)) \
        .agg(F.pow(F.count("*").cast("double"), F.lit(power)).alias("weight"))
