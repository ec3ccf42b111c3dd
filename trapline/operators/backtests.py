"""What was known when: results that a decision could have used, and no later ones.

Each past result counts from a point in time on.  Results and decisions are put
in one order, and running totals over it give every decision exactly what was
known by then, without joining each decision to all earlier results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trapline.functions.money import money
from trapline.functions.running import running_totals


def walk_forward(picks: DataFrame, cutoffs: tuple, min_bets: int = 20) -> DataFrame:
    """Each week's bets per venue at the probability cut-off that earlier results
    favour.

    ``picks`` has a row per settled pick: venue, race_time, result_time,
    calibrated_prob, odds, won.  A result counts from the first Monday after it.
    Picks become sums per venue, week and number of cut-offs they reach, so the
    running totals are over weeks, not over picks.
    """
    week = F.date_trunc("week", "race_time")
    known_from = F.date_trunc("week", "result_time") + F.expr("INTERVAL 7 DAYS")
    reached = sum((F.coalesce(F.col("calibrated_prob") >= c, F.lit(False)).cast("int") for c in cutoffs), F.lit(0))
    # Whole cents: equal profits per pick are then equal numbers.
    cents = F.round(F.when(F.col("won"), money(F.col("odds")) - 1).otherwise(F.lit(-1)) * 100).cast("long")
    p = picks.select("venue", week.alias("week"), known_from.alias("known_from"), reached.alias("reached"),
                     F.col("won").cast("int").alias("won"), cents.alias("cents"))
    sums = (F.count("*").alias("n"), F.sum("won").alias("wins"), F.sum("cents").alias("cents"))
    zero = F.lit(0).cast("long")
    past = p.groupBy("venue", F.col("known_from").alias("week"), "reached").agg(*sums) \
        .select("venue", "week", "reached", F.col("n").alias("past_n"), F.col("cents").alias("past_cents"),
                zero.alias("n"), zero.alias("wins"), zero.alias("cents"), F.lit(False).alias("races"))
    own = p.groupBy("venue", "week", "reached").agg(*sums) \
        .select("venue", "week", "reached", zero.alias("past_n"), zero.alias("past_cents"), "n", "wins", "cents",
                F.lit(True).alias("races"))
    # A pick counts at every cut-off it reaches; a week is listed at all of them.
    levels = F.array(*[F.struct(F.lit(i + 1).alias("level"), F.lit(c).alias("cutoff")) for i, c in enumerate(cutoffs)])
    values = ["past_n", "past_cents", "n", "wins", "cents"]
    cells = past.unionByName(own).withColumn("c", F.explode(levels)).groupBy("venue", "week", "c").agg(
        *[F.sum(F.when(F.col("reached") >= F.col("c.level"), F.col(v)).otherwise(0)).alias(v) for v in values],
        F.bool_or("races").alias("races"))
    before = Window.partitionBy("venue", "c").orderBy("week")
    known = cells.select("venue", "week", "c", "n", "wins", "cents", "races",
                         *[F.sum(v).over(before).alias(v) for v in ("past_n", "past_cents")]).where("races")
    best = F.max(F.when(F.col("past_n") >= min_bets, F.struct(
        (F.col("past_cents") / F.col("past_n")).alias("rate"), (-F.col("c.level")).alias("low"), "c", *values)))
    none = F.lit(0).cast("long")
    return known.groupBy("venue", "week").agg(best.alias("b")).select(
        F.to_date("week").alias("week_start"), "venue", F.col("b.c.cutoff").alias("threshold"),
        F.col("b.past_n").alias("train_bets"), F.col("b.rate").alias("train_roi_pct"),
        F.coalesce("b.n", none).alias("bets"), F.coalesce("b.wins", none).alias("wins"),
        (F.coalesce("b.cents", none).cast("decimal(18,0)") / 100).cast("decimal(18,2)").alias("profit"),
        F.when(F.col("b.n") > 0, F.col("b.cents") / F.col("b.n")).alias("roi_pct"))


def runner_form(runs: DataFrame) -> DataFrame:
    """Each runner's earlier runs, as known at its race's decision.

    ``runs`` has a row per race and runner: market_id, selection_id, odds,
    race_time, cutoff (the decision), and, if the race has a result and the
    runner took part, result_time and won.
    """
    result = F.struct(F.col("result_time").alias("at"), F.lit(0).alias("kind"), F.lit(1).alias("ran"),
                      F.col("won").cast("int").alias("won"), F.col("odds").isNotNull().cast("int").alias("priced"),
                      F.coalesce("odds", F.lit(0.0)).alias("price"), F.col("race_time").alias("raced"))
    decision = F.struct(F.col("cutoff").alias("at"), F.lit(1).alias("kind"), F.lit(0).alias("ran"), F.lit(0).alias("won"),
                        F.lit(0).alias("priced"), F.lit(0.0).alias("price"), F.lit(None).cast("timestamp").alias("raced"))
    # Where a race closed before its own decision, its result is no earlier run.
    early = F.coalesce(F.col("result_time") <= F.col("cutoff"), F.lit(False))
    events = runs.select("market_id", "selection_id", F.explode(F.array_compact(F.array(
        F.when(F.col("result_time").isNotNull(), result), F.when(~early, decision)))).alias("e")) \
        .select("market_id", "selection_id", "e.*")
    totals = running_totals(events, "selection_id", F.date_trunc("month", F.col("at")), ["at", "kind"],
                            {"prior_runs": F.col("ran"), "prior_wins": F.col("won"), "prices": F.col("priced"),
                             "price_sum": F.col("price")}, {"last_race_time": F.col("raced")}).where("kind = 1")
    other = runs.where("result_time is not null").select(
        "selection_id", F.col("market_id").alias("other"), "result_time", "won", F.col("odds").alias("price"),
        F.col("race_time").alias("raced"))
    own = runs.where(early).select("market_id", "selection_id", "cutoff")
    apart = own.join(other, "selection_id").where("other != market_id and result_time <= cutoff") \
        .groupBy("market_id", "selection_id").agg(
            F.count("*").alias("prior_runs"), F.count_if("won").alias("prior_wins"), F.count("price").alias("prices"),
            F.sum("price").alias("price_sum"), F.max("raced").alias("last_race_time"))
    columns = ["market_id", "selection_id", "prior_runs", "prior_wins", "prices", "price_sum", "last_race_time"]
    apart = own.select("market_id", "selection_id").join(apart, ["market_id", "selection_id"], "left")
    return totals.select(*columns).unionByName(apart.select(*columns)).select(
        "market_id", "selection_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("prior_runs", "prior_wins")],
        F.when(F.col("prices") > 0, F.col("price_sum") / F.col("prices")).alias("mean_prior_odds"), "last_race_time")
