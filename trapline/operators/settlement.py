"""Settlement: races, predictions and bets against race winners.

Each operator returns the new table from the old one joined to the winners
(one row per market), never an in-place update; applying it to its own
output changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapline.functions.money import money


def settle_races(facts: DataFrame, winners: DataFrame) -> DataFrame:
    facts = facts.drop("winner_selection_id", "winner_name", "winner_odds", "result_checked_time")
    return facts.join(winners, "market_id", "left").select(
        "market_id", "venue", "race_time", "race_grade", "distance", "num_runners", "status",
        "winner_selection_id", "winner_name",
        money(F.col("winner_odds")).alias("winner_odds"),
        F.col("result_time").alias("result_checked_time"),
    )


def with_result(runners: DataFrame, winners: DataFrame) -> DataFrame:
    """Runner rows with their race's result.  ``won`` is NULL while there is
    none."""
    return runners.join(winners, "market_id", "left").select(
        *[runners[c] for c in runners.columns],
        F.when(F.col("winner_selection_id").isNotNull(),
               F.col("selection_id") == F.col("winner_selection_id")).alias("won"),
        F.col("winner_selection_id").alias("actual_winner_selection_id"),
        F.col("winner_name").alias("actual_winner_name"),
        money(F.col("winner_odds")).alias("actual_winner_odds"),
        F.col("result_time").alias("result_checked_time"),
    )


def settle_predictions(records: DataFrame, winners: DataFrame) -> DataFrame:
    return with_result(records.select("market_id", "selection_id"), winners)


def settle_amounts(won: F.Column, stake: F.Column, odds: F.Column):
    """(returns, profit): a win returns stake x odds, a loss nothing; no
    commission and no dead-heat split.  NULL ``won`` leaves both NULL."""
    returns = F.when(won, stake * odds).when(~won, F.lit(0))
    return returns, returns - stake


# What settlement adds to a bet; an earlier result is replaced.
RESULT_COLUMNS = ["won", "returns", "profit", "winner_selection_id", "result_checked_time"]
SETTLED_BET_COLUMNS = ["market_id", "bet_id", "selection_id", "stake", "runner_odds", "won",
                       "returns", "profit", "winner_selection_id", "result_checked_time",
                       "strategy_subtype", "venue", "race_grade", "session_id"]


def settle_bets(ledger: DataFrame, winners: DataFrame) -> DataFrame:
    """The ledger with its result.  Money stays in the ledger's 2-place
    decimals: stake x odds is exact at scale 4, then held at scale 2."""
    w = winners.select("market_id", "winner_selection_id", "result_time")
    b = ledger.drop(*RESULT_COLUMNS).join(w, "market_id", "left")
    won = F.when(F.col("winner_selection_id").isNotNull(),
                 F.col("selection_id") == F.col("winner_selection_id"))
    returns, profit = settle_amounts(won, F.col("stake"), F.col("runner_odds"))
    return b.select(
        "*",
        won.alias("won"),
        returns.try_cast("decimal(10,2)").alias("returns"),
        profit.try_cast("decimal(10,2)").alias("profit"),
        F.col("result_time").alias("result_checked_time"),
    ).drop("result_time")


def settle_logged_bets(bets: DataFrame, winners: DataFrame) -> DataFrame:
    """Bets the running system logged (ERROR rows excluded), settled."""
    w = winners.select("market_id", "winner_selection_id")
    b = bets.filter(F.col("status").isNull() | (F.col("status") != "ERROR")).join(
        w, "market_id", "left")
    won = F.when(F.col("winner_selection_id").isNotNull(),
                 F.col("selection_id") == F.col("winner_selection_id"))
    returns, profit = settle_amounts(won, F.col("stake"), F.col("runner_odds"))
    return b.select(
        "bet_id", "session_id", "market_id", "selection_id", "stake", "runner_odds", "status",
        won.alias("won"), returns.cast("double").alias("returns"),
        profit.cast("double").alias("profit"), "placed_time",
    )
