"""The landed data of one folder, wired into the analysis pipeline.

``Landed(spark, folder)`` exposes every intermediate table of the pipeline as
a lazily built DataFrame.  Nothing runs until an action, except that the
summary first chooses its snapshots' times; each property builds its plan
once, so queries that combine several intermediates share one logical sub-plan
(and Spark reuses the identical exchanges).

    catalogue + book -> header, runners -> decision snapshot -> runner prices
    -> features -> probabilities -> top pick -> rules -> ledger -> settlement
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trapline.config import DEFAULT_CONFIG, StrategyConfig
from trapline.operators import features, prices, races, reports, settlement, strategy, tables
from trapline.session import shared_dir
from trapline.sources import landing


def growing(build: Callable[[Landed], DataFrame]) -> cached_property:
    """A cached table that grows with the feed, marked to be shuffled in joins.

    Spark estimates exploded and nested rows far too small.  Without the mark it
    would broadcast tables of millions of runners, each of which the driver has
    to hold."""
    return cached_property(lambda self: build(self).hint("merge"))


class Landed:
    def __init__(self, spark: SparkSession, folder: str,
                 config: StrategyConfig = DEFAULT_CONFIG):
        # Feed times are UTC instants; calendar fields, document names and
        # time buckets are defined in UTC, so the session must read them so.
        if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.config = config

    # Intermediates a multi-output run reuses; checkpointing them once cuts the
    # lineage back to the raw book, so every sink reads the checkpoint.
    SHARED = ("summary", "header", "runners", "prices", "winners", "predictions",
              "logged_bets")

    def materialize(self, names=SHARED) -> "Landed":
        """Checkpoint the shared intermediates to the cluster's checkpoint folder
        (reliable, not executor-local).  Call before reading other properties."""
        shared_dir(self.spark)
        for n in names:
            self.__dict__[n] = getattr(self, n).checkpoint().hint("merge")
        return self

    def table(self, name: str) -> DataFrame:
        return landing.read_table(self.spark, self.folder, name)

    # ---- sources -----------------------------------------------------------
    @cached_property
    def raw_catalogue(self) -> DataFrame:
        return self.table("market_catalogue")

    @cached_property
    def raw_book(self) -> DataFrame:
        return self.table("market_book")

    @cached_property
    def event_types(self) -> DataFrame:
        return self.table("event_types")

    @cached_property
    def tracks(self) -> DataFrame:
        return self.table("tracks")

    @cached_property
    def run_sessions(self) -> DataFrame:
        return self.table("run_sessions")

    @cached_property
    def catalogue_rows(self) -> DataFrame:
        return landing.catalogue_rows(self.raw_catalogue)

    @growing
    def catalogue(self) -> DataFrame:
        return landing.read_catalogue(self.catalogue_rows)

    @cached_property
    def book_keys(self) -> DataFrame:
        return landing.book_keys(self.raw_book)

    @cached_property
    def prediction_rows(self) -> DataFrame:
        return landing.prediction_rows(self.table("prediction_log"))

    @growing
    def predictions(self) -> DataFrame:
        return landing.ingest_prediction_logs(self.prediction_rows)

    @growing
    def logged_bets(self) -> DataFrame:
        return landing.ingest_bet_logs(self.table("bet_log"))

    # ---- races ---------------------------------------------------------------
    @growing
    def latest(self) -> DataFrame:
        return races.latest_catalogue(self.catalogue_rows)

    @growing
    def summary(self) -> DataFrame:
        """Per-market status, decision snapshot and first closed snapshot."""
        return prices.market_summary(self.raw_book, self.latest.select("market_id", "race_time"),
                                     self.config.target_minutes)

    @growing
    def header(self) -> DataFrame:
        # status from the snapshot keys only: the scan prunes the runner arrays
        return races.race_header(self.latest, races.latest_status(self.book_keys))

    @growing
    def facts(self) -> DataFrame:
        return races.race_facts(self.header)

    @growing
    def grades(self) -> DataFrame:
        return self.facts.select("market_id", "race_grade")

    @growing
    def runners(self) -> DataFrame:
        return races.resolve_trap(self.latest)

    @growing
    def win_markets(self) -> DataFrame:
        """Greyhound WIN markets of all countries."""
        return races.sport_markets(self.latest.filter(F.col("market_type") == "WIN"),
                                   self.event_types).select("market_id")

    @growing
    def gb_win_markets(self) -> DataFrame:
        """Greyhound WIN markets in GB: the markets the betting run decides."""
        gb = self.header.filter(F.col("country_code") == "GB").select("market_id")
        return self.win_markets.join(gb, "market_id", "left_semi")

    # ---- prices --------------------------------------------------------------
    @growing
    def decisions(self) -> DataFrame:
        """The decision snapshot from snapshot keys only (no runner arrays);
        the runner-level pipeline takes the same snapshot from the summary."""
        return prices.decision_snapshot(self.book_keys, self.latest.select("market_id", "race_time"),
                                        self.config.target_minutes)

    @growing
    def decision_entries(self) -> DataFrame:
        return prices.summary_entries(self.summary)

    @growing
    def prices(self) -> DataFrame:
        return prices.runner_prices(self.runners, self.decision_entries)

    @growing
    def winners(self) -> DataFrame:
        return prices.summary_winners(self.summary, self.runners)

    @growing
    def attached(self) -> DataFrame:
        p = self.predictions.select(
            "market_id", "selection_id",
            F.col("win_probability").alias("calibrated_prob"),
            F.col("win_probability_raw").alias("base_prob"), "prediction_time")
        return self.prices.join(p, ["market_id", "selection_id"], "left")

    # ---- features ------------------------------------------------------------
    @growing
    def field(self) -> DataFrame:
        f = self.facts.select("market_id", "venue", "race_grade", "distance", "race_hour",
                              "is_weekend")
        return self.prices.join(f, "market_id", "left")

    @growing
    def features(self) -> DataFrame:
        return features.feature_frame(self.field)

    @growing
    def ranked_records(self) -> DataFrame:
        """Prediction records with each runner's odds rank.  Field size and rank
        are taken over the race before runners without a probability go."""
        ranked = self.attached.select(
            "*", F.count(F.lit(1)).over(Window.partitionBy("market_id")).cast("int").alias("num_runners"),
            features.odds_rank().alias("runner_odds_rank"))
        a = ranked.filter(F.col("calibrated_prob").isNotNull() | F.col("base_prob").isNotNull())
        f = self.facts.select("market_id", "venue", "race_time", "distance", "race_grade")
        return a.join(f, "market_id", "left").select(
            "market_id", "selection_id", "runner_name", "trap", "odds",
            F.col("calibrated_prob").alias("win_probability"),
            F.col("base_prob").alias("win_probability_raw"),
            "venue", "race_time", "distance", "race_grade", "num_runners",
            F.lit(self.config.system).alias("system"), "prediction_time", "runner_odds_rank")

    @growing
    def records(self) -> DataFrame:
        """Prediction records: priced runners with a logged probability."""
        return self.ranked_records.drop("runner_odds_rank")

    # ---- strategy --------------------------------------------------------------
    @growing
    def picks(self) -> DataFrame:
        return strategy.top_pick(self.attached, self.grades)

    @growing
    def classified(self) -> DataFrame:
        return strategy.classify_pick(self.picks, self.config)

    @growing
    def opportunities(self) -> DataFrame:
        return strategy.opportunities(self.classified, self.runners, self.facts, self.config)

    @growing
    def ledger(self) -> DataFrame:
        return strategy.bet_ledger(self.opportunities, strategy.race_sessions(self.predictions),
                                   self.config)

    @growing
    def race_decisions(self) -> DataFrame:
        return strategy.race_decisions(self.attached, self.opportunities)

    # ---- settlement ------------------------------------------------------------
    @growing
    def settled_races(self) -> DataFrame:
        return settlement.settle_races(self.facts, self.winners)

    @growing
    def settled_predictions(self) -> DataFrame:
        return settlement.settle_predictions(self.records, self.winners)

    @growing
    def results(self) -> DataFrame:
        """Prediction records with their race's result, from one join to the winners."""
        return settlement.with_result(self.ranked_records, self.winners)

    @growing
    def settled_bets(self) -> DataFrame:
        return settlement.settle_bets(self.ledger, self.winners)

    @growing
    def settled_logged_bets(self) -> DataFrame:
        return settlement.settle_logged_bets(self.logged_bets, self.winners)

    # ---- analysis ----------------------------------------------------------------
    @growing
    def grid(self) -> DataFrame:
        return reports.grid_search_data(self.results, self.ledger)

    @growing
    def settled_runner_rows(self) -> DataFrame:
        """One settled row per prediction record (no bet columns)."""
        return self.results.select(
            "market_id", "selection_id", "venue", "race_grade", "distance",
            F.col("win_probability").alias("calibrated_prob"), F.col("odds").alias("runner_odds"),
            "won")

    @growing
    def conformed(self) -> DataFrame:
        return tables.conform_predictions(self.records, self.facts, self.predictions)

    @growing
    def full_predictions(self) -> DataFrame:
        return tables.full_predictions(self.conformed, self.records, self.features, self.header)

    @cached_property
    def session_stats(self) -> DataFrame:
        return reports.session_stats(self.run_sessions, self.records, self.predictions,
                                     self.settled_bets)

    @growing
    def ledger_bet_rows(self) -> DataFrame:
        """Settled ledger bets as grid-search rows (probability, stake, profit)."""
        b = self.settled_bets.filter(F.col("won").isNotNull())
        f = self.features.select("market_id", "selection_id", "field_size")
        return b.join(f, ["market_id", "selection_id"], "left").select(
            "market_id", "selection_id", "venue", "race_grade", "distance", "field_size",
            F.col("win_probability").cast("double").alias("prob"), "won",
            F.col("stake").cast("double").alias("stake"),
            F.col("profit").cast("double").alias("profit"))

    @growing
    def runner_bet_rows(self) -> DataFrame:
        """Every settled, priced runner with a logged probability as a flat
        one-unit bet at decision odds."""
        r = self.records.filter(F.col("odds").isNotNull() & F.col("win_probability").isNotNull())
        w = self.winners.select("market_id", "winner_selection_id")
        won = F.col("selection_id") == F.col("winner_selection_id")
        return r.join(w, "market_id").select(
            "market_id", "selection_id", "venue", "race_grade", "distance", F.col("num_runners").alias("field_size"),
            F.col("win_probability").alias("prob"), won.alias("won"), F.lit(1.0).alias("stake"),
            F.when(won, F.col("odds") - 1).otherwise(F.lit(-1.0)).alias("profit"))

    def grid_rows(self, population: str) -> DataFrame:
        """Rows the strategy grid searches: 'top_picks' (each race's pick, one
        unit at decision odds), 'bets' (settled ledger bets) or 'runners'
        (every settled priced runner, one unit each)."""
        rows = {"top_picks": lambda: self.top_pick_bets, "bets": lambda: self.ledger_bet_rows,
                "runners": lambda: self.runner_bet_rows}
        if population not in rows:
            raise ValueError(f"population must be one of {sorted(rows)}")
        return rows[population]()

    @growing
    def top_pick_bets(self) -> DataFrame:
        """Every race's settled top pick as a flat one-unit bet at decision odds,
        the population the strategy grid searches."""
        p = self.picks.filter(F.col("odds").isNotNull())
        w = self.winners.select("market_id", "winner_selection_id")
        f = self.features.select("market_id", "selection_id", "field_size")
        d = self.facts.select("market_id", "venue", "distance")
        j = (p.join(w, "market_id").join(f, ["market_id", "selection_id"], "left")
             .join(d, "market_id", "left"))
        won = F.col("selection_id") == F.col("winner_selection_id")
        return j.select(
            "market_id", "selection_id", "venue", "race_grade", "distance", "field_size",
            F.col("calibrated_prob").alias("prob"), won.alias("won"),
            F.lit(1.0).alias("stake"),
            F.when(won, F.col("odds") - 1).otherwise(F.lit(-1.0)).alias("profit"))


def landed(spark: SparkSession, folder: str, config: StrategyConfig = DEFAULT_CONFIG) -> Landed:
    """The ``Landed`` plans of a folder as it is now, files landed since an
    earlier call included."""
    return Landed(spark, folder, config)
