"""Stored-table maintenance: insert-or-update of races, conforming prediction
records to the stored layout, constraint quarantine, cascading purge and
session close-out.

Plain Parquet has no UPDATE or MERGE, so every operation returns the new
table from the old inputs; writing it is the caller's business.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapline.functions.money import money, to_decimal
from trapline.functions.skew import salted_join


def upsert_races(catalogue_rows: DataFrame, book_keys: DataFrame) -> DataFrame:
    """Apply every catalogue scan as an insert-or-update in seen order.

    An insert takes the earliest scan's name, venue and start; later scans
    change only ``status`` and ``updated_at``.  The status is the market's
    latest snapshot at or before its last update, an as-of pick done as a
    per-market aggregate after a salted equi-join on the market id.
    """
    first = catalogue_rows.groupBy("market_id").agg(
        F.min_by(F.struct("market_name", "venue", "race_time"), F.col("seen_time")).alias("f"),
        F.min("seen_time").alias("created_at"),
        F.max("seen_time").alias("updated_at"))
    k = salted_join(book_keys.select("market_id", "snapshot_time", "market_status"),
                    first.select("market_id", "updated_at"), ["market_id"], "inner",
                    F.col("snapshot_time"))
    status = k.filter(F.col("snapshot_time") <= F.col("updated_at")).groupBy("market_id").agg(
        F.max_by("market_status", "snapshot_time").alias("status"))
    return first.join(status, "market_id", "left").select(
        "market_id",
        F.coalesce("f.market_name", F.lit("")).alias("market_name"),
        F.coalesce("f.venue", F.lit("Unknown")).alias("venue"),
        F.col("f.race_time").alias("race_time"),
        F.coalesce("status", F.lit("UNKNOWN")).alias("status"),
        "created_at", "updated_at")


PROBABILITY_COLUMNS = ["win_probability", "win_probability_raw", "base_prob", "calibrated_prob"]


def conform_predictions(records: DataFrame, facts: DataFrame, predictions: DataFrame
                        ) -> DataFrame:
    """Prediction records in the stored layout: box alias, 2-place odds and
    6-place probabilities (out of range becomes NULL), calendar fields and
    the session that scored the runner."""
    cal = facts.select("market_id", "race_date", "race_hour", "race_day_of_week", "is_weekend")
    sess = predictions.select("market_id", "selection_id", "session_id")
    r = records.join(cal, "market_id", "left").join(sess, ["market_id", "selection_id"], "left")
    p = to_decimal(F.col("win_probability"), 10, 6)
    raw = to_decimal(F.col("win_probability_raw"), 10, 6)
    return r.select(
        "market_id", "selection_id", "trap", F.col("trap").alias("runner_box"),
        money(F.col("odds")).alias("runner_odds"),
        p.alias("win_probability"), raw.alias("win_probability_raw"),
        raw.alias("base_prob"), p.alias("calibrated_prob"),
        "race_date", "race_hour", "race_day_of_week", "is_weekend", "venue", "race_grade",
        "session_id")


# The features stored with a prediction.  Those of FLAGS are 1 or 0 in the feature frame.
STORED_FEATURES = ["runner_implied_prob", "runner_log_odds", "field_size", "favorite_bsp", "mean_bsp", "bsp_std",
                   "second_favorite_bsp", "runner_odds_rank", "odds_vs_favorite_diff", "odds_vs_favorite_ratio",
                   "odds_vs_mean_diff", "odds_vs_mean_ratio", "odds_vs_second_diff", "odds_vs_second_ratio",
                   "market_compression", "favorite_dominance", "odds_std", "odds_range", "odds_cv", "num_competitive",
                   "longshot", "weak_favorite", "dominant_favorite", "competitive_field", "box_position_score",
                   "box_inside", "box_middle", "box_outside"]
FLAGS = {"longshot", "weak_favorite", "dominant_favorite", "competitive_field", "box_inside", "box_middle", "box_outside"}


def full_predictions(conformed: DataFrame, records: DataFrame, features: DataFrame, header: DataFrame) -> DataFrame:
    """The stored predictions in full, before their results: every scored runner
    with its race, its probabilities and its features in the whole field."""
    keys = ["market_id", "selection_id"]
    told = records.select(*keys, "runner_name", "race_time", "distance", "system", "prediction_time")
    shape = features.select(*keys, "venue_abbr", "race_category", *[
        F.col(c).cast("boolean").alias(c) if c in FLAGS else F.col(c) for c in STORED_FEATURES])
    rows = conformed.join(told, keys).join(shape, keys).join(header.select("market_id", "country_code"), "market_id", "left")
    return rows.select(
        *keys, "runner_name", "venue", "venue_abbr", "race_time", "race_date", "race_hour", "race_day_of_week", "is_weekend",
        "distance", "race_grade", "race_category", "country_code", "trap", "runner_box", "runner_odds", "win_probability",
        "win_probability_raw", "base_prob", "calibrated_prob", *STORED_FEATURES, "prediction_time", "session_id", "system")


def prediction_violations(conformed: DataFrame, records: DataFrame) -> DataFrame:
    """(row, rule) pairs for stored predictions: trap outside 1-8, a
    probability outside 0-1 and a missing race time.  NULLs pass range rules."""
    rt = records.select("market_id", "selection_id", "race_time")
    c = conformed.join(rt, ["market_id", "selection_id"], "left")
    prob_bad = None
    for col in PROBABILITY_COLUMNS:
        bad = F.col(col).isNotNull() & ((F.col(col) < 0) | (F.col(col) > 1))
        prob_bad = bad if prob_bad is None else (prob_bad | bad)
    rules = F.array_compact(F.array(
        F.when(F.col("trap").isNotNull() & ((F.col("trap") < 1) | (F.col("trap") > 8)),
               F.lit("trap_range")),
        F.when(prob_bad, F.lit("probability_range")),
        F.when(F.col("race_time").isNull(), F.lit("race_time_missing")),
    ))
    return c.select(F.lit("predictions").alias("source"), "market_id", "selection_id",
                    F.lit(None).cast("string").alias("bet_id"),
                    F.explode(rules).alias("rule"))


def _duplicate_bet_ids(logged: DataFrame) -> DataFrame:
    return logged.filter(F.col("bet_id").isNotNull()).groupBy("bet_id").agg(
        F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select(
        "bet_id", F.lit(True).alias("_dup"))


def passing_bets(logged: DataFrame, header: DataFrame) -> DataFrame:
    """Logged bets that break no rule: a known market and a unique bet id."""
    return salted_join(logged.join(header.select("market_id"), "market_id", "left_semi"),
                       _duplicate_bet_ids(logged).select("bet_id"), ["bet_id"], "left_anti",
                       F.concat_ws("|", "market_id", "placed_time", "dump_name"))


def bet_violations(logged: DataFrame, header: DataFrame) -> DataFrame:
    """(row, rule) pairs for logged bets: no market, a market the races table
    lacks, and a bet id used by more than one row.

    Duplicated ids come from a per-id count (an aggregate, combined map-side),
    so an id shared by many rows, such as a failure placeholder, costs one
    row per map task in the shuffle.
    """
    dup_ids = _duplicate_bet_ids(logged)
    known = header.select("market_id", F.lit(True).alias("_known"))
    b = salted_join(logged, dup_ids, ["bet_id"], "left",
                    F.concat_ws("|", "market_id", "placed_time", "dump_name"))
    b = b.join(known, "market_id", "left")
    rules = F.array_compact(F.array(
        F.when(F.col("market_id").isNull(), F.lit("market_missing")),
        F.when(F.col("market_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown_race")),
        F.when(F.col("_dup").isNotNull(), F.lit("duplicate_bet_id")),
    ))
    return b.select(F.lit("bets").alias("source"), "market_id", "selection_id", "bet_id",
                    F.explode(rules).alias("rule"))


def cascade_delete(ledger: DataFrame, races: DataFrame, purge: DataFrame):
    """(bets, races) without the purged markets; predictions are untouched.
    ``purge`` has one column ``market_id``."""
    p = purge.select("market_id").distinct()
    return (ledger.join(p, "market_id", "left_anti"),
            races.join(p, "market_id", "left_anti"))


def close_sessions(run_sessions: DataFrame, stats: DataFrame, closed_at: dt.datetime
                   ) -> DataFrame:
    """Sessions with refreshed statistics and ``ended_at`` stamped.  A session
    logged twice is one row (its repeats are identical)."""
    s = run_sessions.groupBy("session_id").agg(
        F.any_value("started_at").alias("started_at"),
        F.any_value("dry_run").alias("dry_run"),
        F.any_value("scan_interval_minutes").alias("scan_interval_minutes"),
        F.any_value("target_minutes_before_race").alias("target_minutes_before_race"))
    return s.join(stats, "session_id", "left").select(
        "session_id", "started_at", F.lit(closed_at).cast("timestamp").alias("ended_at"),
        "dry_run", "scan_interval_minutes", "target_minutes_before_race",
        "total_races_processed", "total_predictions_made", "total_bets_placed", "bets_won",
        "bets_lost", "total_staked", "total_profit", "roi_percent")
