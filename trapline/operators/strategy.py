"""Strategy selection: top pick per race, odds/probability rules, the
opportunities and the simulated bet ledger.

The top pick is a per-market max-by aggregate (at most eight runners meet
in a group), the rules are one CASE expression, and the ledger is a
projection, so the whole path from runner probabilities to bets is a single
shuffle on the market id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapline.config import DEFAULT_CONFIG, StrategyConfig
from trapline.functions.money import money, to_decimal


def top_pick(attached: DataFrame, grades: DataFrame) -> DataFrame:
    """The runner with the highest calibrated probability in each race; ties
    go to the earlier catalogue position.  Odds and status play no part."""
    scored = attached.filter(F.col("calibrated_prob").isNotNull())
    order = F.struct(F.col("calibrated_prob"), (-F.col("runner_pos")).alias("neg_pos"))
    pick = scored.groupBy("market_id").agg(
        F.max_by(F.struct("selection_id", "runner_pos", "calibrated_prob", "odds"), order)
        .alias("t"))
    return pick.join(grades, "market_id", "left").select(
        "market_id", "t.selection_id", "t.runner_pos", "t.calibrated_prob", "t.odds",
        "race_grade")


def pick_outcome(odds: F.Column, p: F.Column, grade: F.Column,
                 config: StrategyConfig = DEFAULT_CONFIG) -> F.Column:
    """Strategy subtype, or the reason for no bet, as an ordered CASE."""
    c = config
    mid = (odds >= c.midrange_min_odds) & (odds <= c.midrange_max_odds)
    longshot = (odds > c.midrange_max_odds) & (odds <= c.longshot_max_odds)
    return (F.when(odds.isNull(), "NO_BET_NO_PRICE")
            .when(mid & (p >= c.midrange_min_prob) & grade.isin(list(c.preferred_grades)),
                  "MIDRANGE_PREFERRED")
            .when(mid & (p >= c.midrange_min_prob), "MIDRANGE_STANDARD")
            .when(mid, "NO_BET_PROB_TOO_LOW")
            .when(longshot & (p >= c.longshot_high_prob), "LONGSHOT_HIGH")
            .when(longshot & (p >= c.longshot_min_prob), "LONGSHOT_MEDIUM")
            .when(longshot, "NO_BET_PROB_TOO_LOW")
            .when(odds < c.midrange_min_odds, "NO_BET_ODDS_TOO_LOW")
            .otherwise("NO_BET_ODDS_TOO_HIGH"))


def classify_pick(picks: DataFrame, config: StrategyConfig = DEFAULT_CONFIG) -> DataFrame:
    return picks.select(
        "market_id", "selection_id", "odds", "calibrated_prob", "race_grade",
        pick_outcome(F.col("odds"), F.col("calibrated_prob"), F.col("race_grade"),
                     config).alias("outcome"))


def flat_stake(outcome: F.Column, config: StrategyConfig = DEFAULT_CONFIG) -> F.Column:
    """The stake of a bet with this outcome; NULL where the rules do not bet."""
    return F.when(outcome.startswith("MIDRANGE"), F.lit(config.midrange_stake)) \
        .when(outcome.startswith("LONGSHOT"), F.lit(config.longshot_stake))


def settled_picks(classified: DataFrame, winners: DataFrame, config: StrategyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Classified picks of races with a result: whether the runner won, and the
    stake and profit where the rules bet on it."""
    won = F.col("selection_id") == F.col("winner_selection_id")
    stake = money(flat_stake(F.col("outcome"), config))
    returns = F.when(won, stake * money(F.col("odds"))).otherwise(F.lit(0))
    return classified.join(winners.select("market_id", "winner_selection_id"), "market_id").select(
        "market_id", "selection_id", "calibrated_prob", "odds", "race_grade", "outcome", stake.alias("stake"),
        won.alias("won"), (returns - stake).try_cast("decimal(10,2)").alias("profit"))


def opportunities(classified: DataFrame, runners: DataFrame, facts: DataFrame,
                  config: StrategyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Qualified picks with expected value and flat stake; at most one per race."""
    q = classified.filter(F.col("outcome").startswith("MIDRANGE")
                          | F.col("outcome").startswith("LONGSHOT"))
    strategy = F.when(F.col("outcome").startswith("MIDRANGE"), "MIDRANGE").otherwise("LONGSHOT")
    stake = F.when(strategy == "MIDRANGE", F.lit(config.midrange_stake)).otherwise(
        F.lit(config.longshot_stake))
    r = runners.select("market_id", "selection_id", "runner_name", "trap")
    f = facts.select("market_id", "venue", "race_time", "distance", "country_code")
    return q.join(r, ["market_id", "selection_id"], "left").join(f, "market_id", "left").select(
        "market_id", "selection_id", "runner_name", "trap",
        F.col("odds").alias("runner_odds"),
        F.col("calibrated_prob").alias("win_probability"),
        (F.col("calibrated_prob") * F.col("odds") - 1).alias("expected_value"),
        strategy.alias("strategy"),
        F.col("outcome").alias("strategy_subtype"),
        stake.cast("double").alias("stake_recommendation"),
        "venue", "race_time", "distance", "race_grade", "country_code",
    )


def bet_id(session_id: F.Column, market_id: F.Column) -> F.Column:
    """Deterministic bet id from session and market: a repeated decision
    maps to the same id, so it can never add a second bet."""
    return F.concat(F.lit("SIM_"), F.substring(
        F.sha2(F.concat_ws("|", F.coalesce(session_id, F.lit("")), market_id), 256), 1, 24))


def race_sessions(predictions: DataFrame) -> DataFrame:
    """The session that scored each race (the greatest, if several did)."""
    return predictions.groupBy("market_id").agg(F.max("session_id").alias("session_id"))


def bet_ledger(opps: DataFrame, sessions: DataFrame,
               config: StrategyConfig = DEFAULT_CONFIG) -> DataFrame:
    """One simulated bet per opportunity, placed at the decision cut-off."""
    o = opps.join(sessions, "market_id", "left")
    return o.select(
        bet_id(F.col("session_id"), F.col("market_id")).alias("bet_id"),
        "market_id", "selection_id", "runner_name",
        money(F.col("runner_odds")).alias("runner_odds"),
        "trap",
        money(F.col("stake_recommendation")).alias("stake"),
        F.lit("SIMULATED").alias("status"),
        "strategy", "strategy_subtype",
        to_decimal(F.col("win_probability"), 10, 6).alias("win_probability"),
        to_decimal(F.col("expected_value"), 10, 4).alias("expected_value"),
        "venue", "race_time", "race_grade", "distance", "session_id",
        (F.col("race_time") - F.make_dt_interval(mins=F.lit(config.target_minutes)))
        .alias("placed_time"),
        F.lit(True).alias("dry_run"),
    )


def race_decisions(attached: DataFrame, opps: DataFrame) -> DataFrame:
    """Per scored race: opportunities found (0 or 1) and the decision."""
    scored = attached.filter(F.col("calibrated_prob").isNotNull()).select("market_id").distinct()
    n = opps.groupBy("market_id").agg(F.count(F.lit(1)).cast("int").alias("n"))
    return scored.join(n, "market_id", "left").select(
        "market_id",
        F.coalesce("n", F.lit(0)).alias("opportunities_identified"),
        F.when(F.coalesce("n", F.lit(0)) >= 1, "BET_PLACED").otherwise("NO_BET").alias("decision"),
    )
