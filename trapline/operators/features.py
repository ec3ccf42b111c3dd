"""Per-runner features of each race's field at decision time.

A race's field is at most a handful of runners, so all race statistics are
window aggregates over ``partitionBy(market_id)``: one exchange on the market
id feeds every feature, the ranking windows included, and the hot market of
the price book has just its own few runners here.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Starting-box score by trap; any other trap, or none, scores 0.7.
BOX_SCORES = {1: 1.0, 2: 0.95, 3: 0.9, 4: 0.85, 5: 0.8, 6: 0.75}
OTHER_BOX_SCORE = 0.7

FEATURE_COLUMNS = [
    "venue_abbr", "race_category", "race_grade", "distance", "race_hour", "is_weekend",
    "field_size", "favorite_bsp", "mean_bsp", "bsp_std",
    "runner_odds", "runner_implied_prob", "runner_log_odds", "runner_odds_rank",
    "odds_vs_favorite_diff", "odds_vs_favorite_ratio", "odds_vs_mean_diff", "odds_vs_mean_ratio",
    "second_favorite_bsp", "odds_vs_second_diff", "odds_vs_second_ratio",
    "market_compression", "favorite_dominance", "odds_std", "odds_range", "odds_cv",
    "num_competitive", "longshot", "weak_favorite", "dominant_favorite", "competitive_field",
    "box_position_score", "box_inside", "box_middle", "box_outside",
]
ID_COLUMNS = ["market_id", "selection_id", "runner_name", "trap", "odds"]

# Numeric model inputs (the categorical race context is left out).
NUMERIC_FEATURES = [c for c in FEATURE_COLUMNS
                    if c not in ("venue_abbr", "race_category", "race_grade")]


def _flag(cond) -> F.Column:
    return F.when(cond, 1).otherwise(0)


def odds_rank() -> Column:
    """A runner's place in its race by odds, the favourite first; equal odds
    share a place, and a runner without a price has none."""
    ordered = Window.partitionBy("market_id").orderBy(F.asc_nulls_last("odds"))
    return F.when(F.col("odds").isNotNull(), F.rank().over(ordered)).cast("int")


def feature_frame(field: DataFrame) -> DataFrame:
    """The 40-column feature frame.

    ``field`` holds one row per runner priced at decision time with
    ``market_id, selection_id, runner_name, trap, odds`` and the race's
    ``venue, race_grade, distance, race_hour, is_weekend``.
    """
    w = Window.partitionBy("market_id")
    ordered = w.orderBy(F.asc_nulls_last("odds"))
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    odds = F.col("odds")

    base = field.select(
        "market_id", "selection_id", "runner_name", "trap", "odds",
        F.upper(F.substring("venue", 1, 4)).alias("venue_abbr"),
        F.col("race_grade").alias("race_category"),
        "race_grade", "distance", "race_hour",
        F.col("is_weekend").cast("int").alias("is_weekend"),
        F.count(F.lit(1)).over(w).cast("int").alias("field_size"),
        F.min(odds).over(w).alias("favorite_bsp"),
        F.max(odds).over(w).alias("_max_bsp"),
        F.avg(odds).over(w).alias("mean_bsp"),
        F.stddev_samp(odds).over(w).alias("bsp_std"),
        odds_rank().alias("runner_odds_rank"),
        F.nth_value(odds, 2).over(whole).alias("_second"),
        F.count(F.when(odds <= 4.0, 1)).over(w).cast("int").alias("num_competitive"),
    )
    fav, mean, std = F.col("favorite_bsp"), F.col("mean_bsp"), F.col("bsp_std")
    second = F.when(F.col("field_size") == 1, fav).otherwise(F.col("_second"))
    rank1 = F.col("runner_odds_rank") == 1
    box_map = F.create_map(*chain.from_iterable(
        (F.lit(k), F.lit(v)) for k, v in BOX_SCORES.items()))
    trap = F.col("trap")
    return base.select(
        *ID_COLUMNS,
        "venue_abbr", "race_category", "race_grade", "distance", "race_hour", "is_weekend",
        "field_size", "favorite_bsp", "mean_bsp", "bsp_std",
        odds.alias("runner_odds"),
        F.when(odds > 0, 1.0 / odds).alias("runner_implied_prob"),
        F.when(odds.isNotNull(), F.log(F.greatest(odds, F.lit(1.01)))).alias("runner_log_odds"),
        "runner_odds_rank",
        (odds - fav).alias("odds_vs_favorite_diff"),
        F.when(fav > 0, odds / fav).alias("odds_vs_favorite_ratio"),
        (odds - mean).alias("odds_vs_mean_diff"),
        F.when(mean > 0, odds / mean).alias("odds_vs_mean_ratio"),
        second.alias("second_favorite_bsp"),
        (odds - second).alias("odds_vs_second_diff"),
        F.when(second > 0, odds / second).alias("odds_vs_second_ratio"),
        F.when(std > 0, mean / std).alias("market_compression"),
        F.when(mean > 0, fav / mean).alias("favorite_dominance"),
        std.alias("odds_std"),
        (F.col("_max_bsp") - fav).alias("odds_range"),
        F.when(mean > 0, std / mean).alias("odds_cv"),
        "num_competitive",
        _flag(odds > 10.0).alias("longshot"),
        _flag(rank1 & (odds > 2.5)).alias("weak_favorite"),
        _flag(rank1 & (odds < 1.8)).alias("dominant_favorite"),
        _flag(F.col("num_competitive") >= 4).alias("competitive_field"),
        F.coalesce(F.try_element_at(box_map, trap), F.lit(OTHER_BOX_SCORE)).alias("box_position_score"),
        _flag(trap <= 2).alias("box_inside"),
        _flag((trap >= 3) & (trap <= 4)).alias("box_middle"),
        _flag(trap >= 5).alias("box_outside"),
    )


# Column groups of the individual feature reports.
RACE_CONTEXT = ["venue_abbr", "race_category", "distance", "race_hour", "is_weekend"]
FIELD_STATS = ["field_size", "favorite_bsp", "mean_bsp", "bsp_std"]
ODDS_TRANSFORMS = ["runner_odds", "runner_implied_prob", "runner_log_odds"]
ODDS_RANK = ["runner_odds_rank"]
ODDS_DIFFERENTIALS = ["odds_vs_favorite_diff", "odds_vs_favorite_ratio",
                      "odds_vs_mean_diff", "odds_vs_mean_ratio"]
SECOND_FAVORITE = ["second_favorite_bsp", "odds_vs_second_diff", "odds_vs_second_ratio"]
MARKET_STRUCTURE = ["odds_std", "odds_range", "market_compression", "favorite_dominance",
                    "odds_cv"]
COMPETITIVE_FLAGS = ["num_competitive", "longshot", "weak_favorite", "dominant_favorite",
                     "competitive_field"]
BOX_FEATURES = ["box_position_score", "box_inside", "box_middle", "box_outside"]


def runner_features(frame: DataFrame, group: list[str]) -> DataFrame:
    """One feature group per runner, keyed by (market_id, selection_id)."""
    return frame.select("market_id", "selection_id", *group)
