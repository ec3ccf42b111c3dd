"""Analysis reports over predictions, the bet ledger and logged bets.

Segment reports are grouped aggregates (partial aggregation before the
shuffle).  Reports over probability cut-offs never join every row to every
cut-off: rows are first aggregated to the highest cut-off they pass, and
those few cells are then expanded to the lower cut-offs they also count for.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trapline.config import DEFAULT_CONFIG, StrategyConfig
from trapline.functions.running import running_totals
from trapline.functions.skew import salted_join
from trapline.operators.settlement import settle_amounts


def _pct(num: Column, den: Column) -> Column:
    return F.when(den != 0, F.lit(100.0) * num / den)


def _round_pct(num: Column, den: Column) -> Column:
    return F.round(_pct(num.cast("double"), den.cast("double")), 2)


def predictions_with_results(results: DataFrame) -> DataFrame:
    """``results`` are prediction records with their race's result."""
    return results.select(
        "market_id", "selection_id", "venue", "race_grade", "win_probability", "odds",
        "won", "actual_winner_name", "actual_winner_odds",
        F.coalesce(F.col("won"), F.lit(False)).alias("would_have_won"))


def grid_search_data(results: DataFrame, ledger: DataFrame) -> DataFrame:
    """Prediction records with their result and, where there is one, their bet."""
    b = ledger.select("market_id", "selection_id", "stake", "strategy_subtype",
                      F.col("runner_odds").alias("bet_odds"))
    _, profit = settle_amounts(F.col("won"), F.col("stake"), F.col("bet_odds"))
    return results.join(b, ["market_id", "selection_id"], "left").select(
        "market_id", "selection_id", "venue", "race_grade", "distance",
        F.col("num_runners").alias("field_size"), F.col("odds").alias("runner_odds"),
        F.col("win_probability").alias("calibrated_prob"), "runner_odds_rank",
        "won", "stake", "strategy_subtype", profit.try_cast("decimal(10,2)").alias("profit"))


def betting_performance(settled_bets: DataFrame) -> DataFrame:
    s = settled_bets.filter(F.col("won").isNotNull())
    agg = s.groupBy("session_id", "strategy_subtype", "venue", "race_grade").agg(
        F.count(F.lit(1)).alias("num_bets"),
        F.sum("stake").alias("total_staked"),
        F.count_if(F.col("won")).alias("wins"),
        F.count_if(~F.col("won")).alias("losses"),
        F.sum("profit").alias("total_profit"),
    )
    return agg.select(
        "session_id", "strategy_subtype", "venue", "race_grade", "num_bets",
        F.col("total_staked").try_cast("decimal(10,2)").alias("total_staked"),
        "wins", "losses",
        _round_pct(F.col("wins"), F.col("num_bets")).alias("win_rate_pct"),
        F.col("total_profit").try_cast("decimal(10,2)").alias("total_profit"),
        _round_pct(F.col("total_profit"), F.col("total_staked")).alias("roi_pct"),
    )


def session_stats(sessions: DataFrame, records: DataFrame, predictions: DataFrame,
                  settled_bets: DataFrame) -> DataFrame:
    """Per session: races and predictions scored, bets, stake (pending
    included) and settled profit and ROI.  Three grouped aggregates joined to
    the distinct sessions, instead of a scalar subquery per session."""
    ids = sessions.select("session_id").distinct()
    scored = records.select("market_id", "selection_id").join(
        predictions.select("market_id", "selection_id", "session_id"),
        ["market_id", "selection_id"])
    p = scored.groupBy("session_id").agg(
        F.countDistinct("market_id").alias("races"), F.count(F.lit(1)).alias("preds"))
    settled = F.col("won").isNotNull()
    b = settled_bets.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("bets"),
        F.count_if(F.col("won")).alias("won_n"),
        F.count_if(~F.col("won")).alias("lost_n"),
        F.sum("stake").alias("staked"),
        F.sum(F.when(settled, F.col("profit"))).alias("profit"),
        F.sum(F.when(settled, F.col("stake"))).alias("settled_stake"),
    )
    j = ids.join(p, "session_id", "left").join(b, "session_id", "left")
    zero = F.lit(0)
    profit = F.coalesce(F.col("profit"), F.lit(0).cast("decimal(10,2)"))
    return j.select(
        "session_id",
        F.coalesce("races", zero).cast("int").alias("total_races_processed"),
        F.coalesce("preds", zero).cast("int").alias("total_predictions_made"),
        F.coalesce("bets", zero).cast("int").alias("total_bets_placed"),
        F.coalesce("won_n", zero).cast("int").alias("bets_won"),
        F.coalesce("lost_n", zero).cast("int").alias("bets_lost"),
        F.coalesce(F.col("staked"), zero).try_cast("decimal(10,2)").alias("total_staked"),
        profit.try_cast("decimal(10,2)").alias("total_profit"),
        F.when(F.col("settled_stake") > 0,
               F.round(F.lit(100) * profit / F.col("settled_stake"), 2))
        .try_cast("decimal(10,2)").alias("roi_percent"),
    )


def ledger_summary(decisions: DataFrame, settled_bets: DataFrame) -> DataFrame:
    """One row.  Races and bets are stacked into one input and counted by a
    single global aggregate, so nothing is joined."""
    r = decisions.select(F.col("market_id").alias("race"), F.lit(None).cast("string").alias("bet"),
                         F.lit(None).cast("boolean").alias("won"),
                         F.lit(None).cast("decimal(10,2)").alias("stake"),
                         F.lit(None).cast("decimal(10,2)").alias("profit"))
    b = settled_bets.select(F.lit(None).cast("string").alias("race"),
                            F.coalesce("bet_id", F.lit("")).alias("bet"), "won",
                            "stake", "profit")
    u = r.unionByName(b)
    is_bet = F.col("bet").isNotNull()
    return u.agg(
        F.count("race").alias("races"),
        F.count("bet").alias("bets"),
        F.count_if(is_bet & F.col("won")).alias("wins"),
        F.count_if(is_bet & ~F.col("won")).alias("losses"),
        F.count_if(is_bet & F.col("won").isNull()).alias("pending"),
        F.coalesce(F.sum("stake"), F.lit(0)).try_cast("decimal(10,2)").alias("total_stake"),
        F.coalesce(F.sum("profit"), F.lit(0)).try_cast("decimal(10,2)").alias("settled_profit"),
    )


def overall_roi(logged: DataFrame) -> DataFrame:
    """Win rate and ROI with pending bets in both denominators."""
    a = logged.agg(
        F.count(F.lit(1)).alias("bets"),
        F.count_if(F.col("won")).alias("wins"),
        F.sum("stake").cast("double").alias("total_stake"),
        F.sum("profit").cast("double").alias("total_profit"),
    )
    return a.select("bets", "wins", _pct(F.col("wins"), F.col("bets")).alias("win_rate_pct"),
                    "total_stake", "total_profit",
                    _pct(F.col("total_profit"), F.col("total_stake")).alias("roi_pct"))


def table_counts(predictions: DataFrame, bets: DataFrame, races: DataFrame) -> DataFrame:
    def one(name, df):
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
    return one("predictions", predictions).unionByName(one("bets", bets)).unionByName(
        one("races", races))


def _win_share(won: Column) -> Column:
    return F.avg(F.when(won, 1.0).otherwise(0.0))


def venue_grade_win_rate(grid: DataFrame, min_prob: float = 0.30, min_rows: int = 20,
                         settled_only: bool = False) -> DataFrame:
    g = grid.filter(F.col("calibrated_prob") >= min_prob)
    if settled_only:
        g = g.filter(F.col("won").isNotNull())
    return g.groupBy("venue", "race_grade").agg(
        F.count(F.lit(1)).alias("sample_size"),
        _win_share(F.col("won")).alias("win_rate"),
        F.avg("runner_odds").alias("avg_odds"),
    ).filter(F.col("sample_size") >= min_rows)


def odds_band(odds: Column, config: StrategyConfig = DEFAULT_CONFIG) -> Column:
    c = config
    return (F.when((odds >= c.midrange_min_odds) & (odds <= c.midrange_max_odds), "MID_RANGE")
            .when((odds > c.midrange_max_odds) & (odds <= c.longshot_max_odds), "LONGSHOT"))


def bet_segment_profit(grid: DataFrame, by_band: bool, min_rows: int = 20,
                       settled_only: bool = False) -> DataFrame:
    g = grid.filter(F.col("stake").isNotNull())
    if settled_only:
        g = g.filter(F.col("won").isNotNull())
    keys = ["venue", "race_grade"]
    if by_band:
        g = g.withColumn("odds_band", odds_band(F.col("runner_odds")))
        keys.append("odds_band")
    return g.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("bets"),
        _win_share(F.col("won")).alias("win_rate"),
        F.sum("profit").cast("double").alias("total_profit"),
    ).filter(F.col("bets") >= min_rows)


def venue_performance(settled_bets: DataFrame) -> DataFrame:
    s = settled_bets.filter(F.col("won").isNotNull())
    a = s.groupBy("venue").agg(
        F.count(F.lit(1)).alias("bets"),
        F.count_if(F.col("won")).alias("wins"),
        F.sum("stake").cast("double").alias("total_staked"),
        F.sum("profit").cast("double").alias("total_profit"),
    )
    return a.select("venue", "bets", "wins",
                    _pct(F.col("wins"), F.col("bets")).alias("win_rate_pct"),
                    "total_staked", "total_profit",
                    _pct(F.col("total_profit"), F.col("total_staked")).alias("roi_pct"))


def threshold_cells(df: DataFrame, prob: Column, keys: list, thresholds) -> DataFrame:
    """Aggregate rows to (keys, highest cut-off passed), then expand each cell
    to every cut-off at or below it: cumulative counts per cut-off without
    joining rows to cut-offs.  Cut-offs compare as exact decimals."""
    ts = sorted(thresholds)
    dec = [F.lit(t).cast("decimal(10,6)") for t in ts]
    p = prob.cast("decimal(20,10)")
    top = None
    for t, d in zip(reversed(ts), reversed(dec)):
        top = F.when(p >= d, F.lit(t)) if top is None else top.when(p >= d, F.lit(t))
    cells = df.withColumn("_top", top).filter(F.col("_top").isNotNull()).groupBy(
        *keys, "_top").agg(
        F.count(F.lit(1)).alias("bets"),
        F.count_if(F.col("won")).alias("wins"),
        F.sum("stake").alias("total_staked"),
        F.sum("profit").alias("total_profit"),
    )
    arr = F.array(*[F.lit(t) for t in ts])
    expanded = cells.select("*", F.explode(F.filter(arr, lambda t: t <= F.col("_top")))
                            .alias("threshold"))
    return expanded.groupBy(*keys, "threshold").agg(
        F.sum("bets").alias("bets"), F.sum("wins").alias("wins"),
        F.sum("total_staked").cast("double").alias("total_staked"),
        F.sum("total_profit").cast("double").alias("total_profit"))


def threshold_sweep(settled_bets: DataFrame, spark, thresholds=DEFAULT_CONFIG.thresholds
                    ) -> DataFrame:
    s = settled_bets.filter(F.col("won").isNotNull())
    cells = threshold_cells(s, F.col("win_probability"), [], thresholds)
    all_t = spark.createDataFrame([(float(t),) for t in thresholds], "threshold double")
    return F.broadcast(all_t).join(cells, "threshold", "left").select(
        "threshold",
        F.coalesce("bets", F.lit(0)).cast("long").alias("bets"),
        F.coalesce("wins", F.lit(0)).cast("long").alias("wins"),
        "total_staked", "total_profit",
        _pct(F.col("total_profit"), F.col("total_staked")).alias("roi_pct"))


def best_threshold(settled_bets: DataFrame, min_bets: int = 5,
                   thresholds=DEFAULT_CONFIG.thresholds) -> DataFrame:
    """Per venue and grade, the cut-off with the highest ROI among those with
    at least ``min_bets`` settled bets; ties go to the lower cut-off.  The
    ranking window holds at most one row per cut-off of a segment."""
    s = settled_bets.filter(F.col("won").isNotNull())
    cells = threshold_cells(s, F.col("win_probability"), ["venue", "race_grade"], thresholds)
    c = cells.filter(F.col("bets") >= min_bets).withColumn(
        "roi_pct", _pct(F.col("total_profit"), F.col("total_staked")))
    w = Window.partitionBy("venue", "race_grade").orderBy(
        F.desc_nulls_last("roi_pct"), F.asc("threshold"))
    return c.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select(
        "venue", "race_grade", "threshold", "bets", "roi_pct")


def calibration_table(settled_rows: DataFrame, bins: int = 10) -> DataFrame:
    """Mean predicted against observed win rate in equal bins; p = 1 goes in
    the last bin.  One row per runner (a runner with two bets counts once)."""
    s = settled_rows.filter(F.col("calibrated_prob").isNotNull() & F.col("won").isNotNull())
    b = F.least(F.floor(F.col("calibrated_prob") * bins) + 1, F.lit(bins)).cast("int")
    a = s.withColumn("bin", b).groupBy("bin").agg(
        F.count(F.lit(1)).alias("runners"),
        F.avg("calibrated_prob").alias("mean_predicted"),
        _win_share(F.col("won")).alias("observed_win_rate"))
    return a.select("bin", ((F.col("bin") - 1) / bins).alias("bin_low"),
                    (F.col("bin") / bins).alias("bin_high"), "runners", "mean_predicted",
                    "observed_win_rate")


def bankroll_flags(logged: DataFrame, start_bankroll: float = 1000.0) -> DataFrame:
    """Bankroll through each session in placement order, and the three
    limits: stake above 5% of the bankroll before the bet, bankroll below 80%
    of the start, and a loss after 50 or more bets.  Running totals use
    hour buckets, so a session with most of the bets is not one task."""
    profit = F.coalesce(F.col("profit"), F.lit(0.0))
    r = running_totals(
        logged, "session_id", F.date_trunc("hour", F.col("placed_time")),
        [F.asc_nulls_first("placed_time"), F.asc_nulls_first("bet_id")],
        {"cum_profit": profit, "n_so_far": F.lit(1)})
    bankroll = F.lit(start_bankroll) + F.col("cum_profit")
    before = bankroll - profit
    return r.select(
        "bet_id", "session_id", "placed_time", "stake",
        bankroll.alias("bankroll"),
        (F.col("stake") > 0.05 * before).alias("stake_over_5pct"),
        (bankroll < 0.8 * start_bankroll).alias("drawdown_20pct"),
        ((F.col("n_so_far") >= 50) & (F.col("cum_profit") < 0)).alias("negative_after_50"),
    )


def recent_predictions(records: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest predictions: a top-k that keeps ``n`` rows per task."""
    return records.orderBy(F.desc_nulls_last("prediction_time"), F.desc("market_id"),
                           F.desc("selection_id")).limit(n).select(
        "market_id", "selection_id", "prediction_time", "win_probability")


def missed_opportunities(grid: DataFrame, ledger: DataFrame, min_prob: float = 0.0) -> DataFrame:
    g = grid.filter(F.col("won").isNotNull() & F.col("runner_odds").isNotNull()
                    & (F.col("calibrated_prob") >= min_prob))
    g = g.join(ledger.select("market_id"), "market_id", "left_anti")
    return g.select(
        "market_id", "selection_id", F.col("runner_odds").alias("odds"), "calibrated_prob",
        "won",
        F.when(F.col("won"), F.col("runner_odds") - 1).otherwise(F.lit(-1.0)).alias("flat_return"))


# Distance classes of the grid search, in metres: below 400 is a sprint,
# 400 to 599 a middle distance, 600 and over a stayers' race.
def distance_class(distance: Column) -> Column:
    return (F.when(distance < 400, "sprint").when(distance < 600, "middle")
            .when(distance.isNotNull(), "stayer"))


GRID_DIMENSIONS = ["venue", "race_grade", "field_size", "distance_class"]


def strategy_grid(rows: DataFrame, thresholds=DEFAULT_CONFIG.thresholds,
                  min_rows: int = 1) -> DataFrame:
    """Count, wins, stake, profit and ROI for each cut-off and every subset of
    venue, grade, field size and distance class.

    ``rows`` are settled candidate bets with ``won``, ``stake``, ``profit`` and
    ``prob``.  They are aggregated to the finest cell first; the cube (16
    grouping sets, each with the cut-off) then runs over those cells, not over rows.
    """
    r = rows.withColumn("distance_class", distance_class(F.col("distance")))
    cells = threshold_cells(r, F.col("prob"), GRID_DIMENSIONS, thresholds)
    sets = [["threshold", *c] for k in range(len(GRID_DIMENSIONS) + 1)
            for c in combinations(GRID_DIMENSIONS, k)]
    grid = cells.groupingSets(sets, "threshold", *GRID_DIMENSIONS).agg(
        F.grouping_id().alias("grouping_id"),
        F.sum("bets").alias("bets"), F.sum("wins").alias("wins"),
        F.sum("total_staked").alias("total_staked"),
        F.sum("total_profit").alias("total_profit"))
    return grid.filter(F.col("bets") >= min_rows).select(
        "threshold", *GRID_DIMENSIONS, "grouping_id", "bets", "wins", "total_staked",
        "total_profit", _pct(F.col("total_profit"), F.col("total_staked")).alias("roi_pct"))


def top_strategies(grid: DataFrame, n: int = 10, min_rows: int = 20) -> DataFrame:
    """The ``n`` best cells by ROI among cells with at least ``min_rows``
    bets, each carrying the counts of profitable cells and of cells above 10%
    ROI (over the same cells)."""
    g = grid.filter(F.col("bets") >= min_rows)
    counts = g.agg(F.count_if(F.col("roi_pct") > 0).alias("profitable_cells"),
                   F.count_if(F.col("roi_pct") > 10).alias("cells_above_10pct"),
                   F.count(F.lit(1)).alias("cells")).withColumn("_k", F.lit(1))
    order = [F.desc_nulls_last("roi_pct"), F.desc("bets"), F.asc("threshold")] + [
        F.asc_nulls_first(c) for c in GRID_DIMENSIONS]
    top = g.orderBy(*order).limit(n).withColumn("_k", F.lit(1))
    w = Window.orderBy(*order)
    return top.join(F.broadcast(counts), "_k").withColumn("rank", F.row_number().over(w)).select(
        "rank", "threshold", *GRID_DIMENSIONS, "grouping_id", "bets", "wins", "total_staked",
        "total_profit", "roi_pct", "profitable_cells", "cells_above_10pct", "cells")


def box_bias_by_track(prices: DataFrame, winners: DataFrame, header: DataFrame,
                      tracks: DataFrame) -> DataFrame:
    """Win rate and flat-stake return of each trap at each venue, beside the
    track's geometry (run-up, first-bend tightness, width).

    Runners of settled races at decision-time odds; one unit on every priced
    runner returns odds - 1 on a win and -1 otherwise.  Aggregated per (venue,
    trap) first, then the fixed track dimension is broadcast onto the few
    resulting rows.
    """
    from trapline.functions.parsing import venue_key
    w = winners.select("market_id", "winner_selection_id")
    v = header.select("market_id", "venue")
    r = prices.filter(F.col("trap").isNotNull()).join(w, "market_id").join(v, "market_id")
    won = F.col("selection_id") == F.col("winner_selection_id")
    flat = F.when(F.col("odds").isNull(), None).when(won, F.col("odds") - 1).otherwise(-1.0)
    agg = r.groupBy("venue", "trap").agg(
        F.count(F.lit(1)).alias("runners"),
        F.count_if(won).alias("wins"),
        F.count("odds").alias("priced"),
        F.sum(flat).alias("flat_return"))
    t = tracks.select("track_name", "track_id", "runup_index", "first_bend_tightness_index",
                      "width_first_bend_index")
    out = agg.withColumn("track_name", venue_key(F.col("venue"))).join(
        F.broadcast(t), "track_name", "left")
    return out.select(
        "venue", "track_id", "runup_index", "first_bend_tightness_index",
        "width_first_bend_index", "trap", "runners", "wins",
        (F.col("wins") / F.col("runners")).alias("win_rate"),
        _pct(F.col("flat_return"), F.col("priced").cast("double")).alias("flat_roi_pct"))


# A runner whose price shortened by at least this share between the opening
# and the decision snapshot is a steamer; one that lengthened by it, a drifter.
PRICE_MOVE = 0.10


def price_drift(prices: DataFrame, opening: DataFrame, winners: DataFrame,
                move: float = PRICE_MOVE) -> DataFrame:
    """Win rate and flat-stake return of steamers, drifters and stable
    runners, by the move of the best back price from each race's opening
    snapshot to its decision snapshot.  Settled races, runners priced at both
    snapshots; aggregated to three rows."""
    w = winners.select("market_id", "winner_selection_id")
    r = (prices.filter(F.col("odds").isNotNull())
         .join(opening.filter(F.col("opening_odds") > 0), ["market_id", "selection_id"])
         .join(w, "market_id"))
    change = F.col("odds") / F.col("opening_odds") - 1
    movement = (F.when(change <= -move, "steamer").when(change >= move, "drifter")
                .otherwise("stable"))
    won = F.col("selection_id") == F.col("winner_selection_id")
    a = r.withColumn("movement", movement).groupBy("movement").agg(
        F.count(F.lit(1)).alias("runners"),
        F.count_if(won).alias("wins"),
        F.avg(change * 100).alias("mean_change_pct"),
        F.sum(F.when(won, F.col("odds") - 1).otherwise(-1.0)).alias("flat_return"))
    return a.select("movement", "runners", "wins",
                    (F.col("wins") / F.col("runners")).alias("win_rate"), "mean_change_pct",
                    _pct(F.col("flat_return"), F.col("runners").cast("double"))
                    .alias("flat_roi_pct"))


def results_by_outcome(picks: DataFrame) -> DataFrame:
    """Bets, win rate, profit and return of settled picks by strategy outcome."""
    bets = picks.where("stake is not null").groupBy("outcome").agg(
        F.count("*").alias("bets"), F.count_if("won").alias("wins"), F.sum("stake").alias("staked"),
        F.sum("profit").alias("profit"))
    return bets.select("*", (100.0 * F.col("wins") / F.col("bets")).alias("win_rate_pct"),
                       (100 * F.col("profit") / F.col("staked")).cast("double").alias("roi_pct"))


def session_timeline(sessions: DataFrame, scans: DataFrame, decided: DataFrame, bets: DataFrame) -> DataFrame:
    """Races scanned, decided and bet on per session and scan interval.

    ``scans`` (market_id, seen_time) name no session: a scan belongs to the one
    that started last before it, if any.  Only the different scan times are put
    in order with the starts, by day.  ``decided`` and ``bets`` (session_id,
    market_id, at) do name one; a race counts at its earliest time there, and
    times before the start count in the first interval.
    """
    minutes = F.col("scan_interval_minutes")
    sessions = sessions.dropDuplicates(["session_id"]).select(
        "session_id", "started_at", F.when(minutes >= 1, minutes).otherwise(15).alias("minutes"))
    start = F.struct("started_at", "session_id")
    times = scans.select(F.col("seen_time").alias("at")).distinct() \
        .withColumns({"kind": F.lit(1), "start": F.lit(None).cast("struct<started_at:timestamp,session_id:string>")}) \
        .unionByName(sessions.select(F.col("started_at").alias("at"), F.lit(0).alias("kind"), start.alias("start")))
    running = running_totals(times.withColumn("_all", F.lit(0)), "_all", F.date_trunc("day", F.col("at")), ["at", "kind"],
                             {}, {"latest": F.col("start")}).where("kind = 1 and latest is not null")
    scanned = scans.join(running.select(F.col("at").alias("seen_time"), "latest.session_id"), "seen_time") \
        .select("session_id", "market_id", F.col("seen_time").alias("at"), F.lit("scanned").alias("what"))
    logged = [df.groupBy("session_id", "market_id").agg(F.min("at").alias("at")).withColumn("what", F.lit(what))
              for what, df in (("decided", decided), ("bet", bets))]
    passed = (F.unix_micros("at") - F.unix_micros("started_at")) / (F.col("minutes") * 60_000_000)
    number = F.greatest(F.floor(F.coalesce(passed, F.lit(0.0))), F.lit(0))
    # A race that an interval has seen several times counts once.
    races = scanned.unionByName(logged[0]).unionByName(logged[1]).join(sessions, "session_id") \
        .select("session_id", "market_id", "what", F.timestamp_micros(
            F.unix_micros("started_at") + number * F.col("minutes") * 60_000_000).alias("interval_start")).distinct()
    return races.groupBy("session_id", "interval_start").agg(*[
        F.count_if(F.col("what") == what).alias(name)
        for what, name in (("scanned", "races_scanned"), ("decided", "races_decided"), ("bet", "races_bet"))])


CONDITIONS = ["race_hour", "race_day_of_week", "trap", "competitive_field", "market_compression"]


def profit_by_conditions(predictions: DataFrame, bets: DataFrame) -> DataFrame:
    """Wins and profit of settled, priced predictions under each of five
    conditions: a flat unit on every runner, and the ledger's bets on them.

    Rows become one cell per combination of the conditions first, and only the
    cells are counted five times.
    """
    staked = bets.select("market_id", "selection_id", F.col("stake").alias("bet_stake"), F.col("profit").alias("bet_profit"))
    rows = predictions.where("won is not null and runner_odds is not null").join(staked, ["market_id", "selection_id"], "left")
    # Down to a multiple of a half; the margin keeps rounding errors from moving a whole one down.
    half = (F.floor((F.col("market_compression") + 1e-9) * 2) / 2).cast("decimal(18,1)")
    cells = rows.withColumn("market_compression", half).groupBy(*CONDITIONS).agg(
        F.count("*").alias("runners"), F.count_if("won").alias("wins"),
        F.sum(F.when(F.col("won"), F.col("runner_odds")).otherwise(0) - 1).alias("flat_profit"),
        F.count("bet_stake").alias("bets"), F.sum("bet_stake").alias("staked"), F.sum("bet_profit").alias("bet_profit"))
    each = F.array(*[F.struct(F.lit(c).alias("condition"), F.col(c).cast("string").alias("value")) for c in CONDITIONS])
    total = cells.withColumn("c", F.explode(each)).groupBy("c.condition", "c.value").agg(
        *[F.sum(c).alias(c) for c in ("runners", "wins", "flat_profit", "bets", "staked", "bet_profit")])

    def money_sum(name: str) -> F.Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("decimal(18,2)").alias(name)
    return total.select(
        "condition", "value", "runners", "wins", (100.0 * F.col("wins") / F.col("runners")).alias("win_rate_pct"),
        money_sum("flat_profit"), (100 * F.col("flat_profit").cast("double") / F.col("runners")).alias("flat_roi_pct"),
        "bets", money_sum("staked"), money_sum("bet_profit"))


def forecast_scorecard(runners: DataFrame) -> DataFrame:
    """How well each forecaster predicted the winners, week by week.

    ``runners`` has race_time, won and the probabilities ``base``, ``calibrated``
    and ``market`` of every runner that is judged."""
    names = ["base", "calibrated", "market"]
    y, p = F.col("won").cast("int"), F.col("f.p")
    held = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return runners.withColumn("f", F.explode(F.array(*[F.struct(F.lit(n).alias("forecaster"), F.col(n).alias("p")) for n in names]))) \
        .groupBy(F.to_date(F.date_trunc("week", "race_time")).alias("week_start"), "f.forecaster").agg(
            F.count("*").alias("runners"), F.avg(p).alias("mean_predicted"), F.avg(y).alias("observed_win_rate"),
            F.avg((p - y) * (p - y)).alias("brier_score"),
            F.avg(-F.log(F.when(F.col("won"), held).otherwise(1 - held))).alias("log_loss"))


def bet_audit(logged: DataFrame, ruled: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The settled bets that a system logged (``logged``) against those that the
    rules call for (``ruled``, at most one per race), race by race.

    ``outcomes`` tells per race why the rules bet or did not.  Logged bets without
    a race match nothing and take no part in the joins.
    """
    values = {"selection_id": "selection_id", "runner_odds": "odds", "stake": "stake", "profit": "profit"}

    def named(df: DataFrame, side: str) -> list:
        return [F.col(c).cast("long" if c == "selection_id" else "double").alias(f"{side}_{name}") for c, name in values.items()]
    placed = logged.select("market_id", "bet_id", "session_id", *named(logged, "logged"))
    due = ruled.select("market_id", F.col("session_id").alias("due_session"), F.lit(True).alias("due"), *named(ruled, "ruled"))
    raced = placed.where("market_id is not null").withColumn("placed", F.lit(True))
    # The larger side may hold one race very often; its one ruled bet is the small side.
    both = salted_join(raced, due, ["market_id"], "left", F.xxhash64("bet_id", "session_id", "logged_selection_id"))
    missing = due.join(raced.select("market_id").distinct(), "market_id", "left_anti")
    rows = both.unionByName(missing, allowMissingColumns=True).join(
        outcomes.select("market_id", F.col("outcome").alias("rule_outcome")), "market_id", "left") \
        .unionByName(placed.where("market_id is null").withColumn("placed", F.lit(True)), allowMissingColumns=True)
    finding = F.when(F.col("placed").isNull(), "NOT_PLACED").when(F.col("due").isNull(), "NOT_RULED") \
        .when(F.col("logged_selection_id") == F.col("ruled_selection_id"), "SAME_RUNNER").otherwise("OTHER_RUNNER")
    return rows.select("market_id", "bet_id", F.when(F.col("placed").isNull(), F.col("due_session")).otherwise(F.col("session_id"))
                       .alias("session_id"), finding.alias("finding"), "rule_outcome",
                       *[f"{side}_{name}" for name in values.values() for side in ("logged", "ruled")])


def collection_coverage(races: DataFrame, runners: DataFrame, winners: DataFrame) -> DataFrame:
    """How complete the collected data is per day and venue: races with a price,
    with a score for every runner, with a result, and with all three.

    ``races`` has each race once (market_id, race_date, venue), ``runners`` the
    priced field with its probabilities.  A race without runners has neither
    prices nor scores."""
    field = runners.groupBy("market_id").agg(F.bool_or(F.col("odds").isNotNull()).alias("priced"),
                                             F.bool_and(F.col("calibrated_prob").isNotNull()).alias("scored"))
    known = winners.select("market_id", F.lit(True).alias("settled"))
    states = ["priced", "scored", "settled"]
    rows = races.join(field, "market_id", "left").join(known, "market_id", "left").fillna(False, subset=states)
    return rows.groupBy("race_date", "venue").agg(
        F.count("*").alias("races"), *[F.count_if(s).alias(f"{s}_races") for s in states],
        F.count_if(F.col("priced") & F.col("scored") & F.col("settled")).alias("usable_races"))
