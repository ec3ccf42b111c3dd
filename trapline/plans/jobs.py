"""Named jobs over a folder of landed tables.

Each function takes ``(spark, folder)`` and returns a DataFrame; the folder
holds one Parquet file per landed table.  They are thin: the plan is built by
``Landed`` from the operators, and only the projection to the job's columns
lives here.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trapline.operators import features as feat
from trapline.operators import backtests, races, reports, scoring, settlement, strategy, tables
from trapline.plans.landed import Landed, landed
from trapline.sources import landing
from trapline.session import output_root, shared_dir
from trapline.sources.sinks import TableSet, first_write_wins, write_quarantine

UTC = dt.timezone.utc
# Default scan time of the discovery jobs: midday of a racing day in the feed.
DEFAULT_AS_OF = dt.datetime(2025, 11, 14, 12, 0, tzinfo=UTC)


# ---- sources ----------------------------------------------------------------
def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Typed catalogue rows, one per market and scan; rows whose start time
    does not parse are kept and also written to a quarantine."""
    d = landed(spark, folder)
    write_quarantine(spark, folder, "catalogue_start_time",
                     landing.unparsed_start_times(d.catalogue))
    return d.catalogue


def read_market_book(spark: SparkSession, folder: str) -> DataFrame:
    """One row per runner entry of each distinct price snapshot."""
    return landing.read_market_book(landed(spark, folder).raw_book)


def ingest_prediction_logs(spark: SparkSession, folder: str) -> DataFrame:
    return landed(spark, folder).predictions


def first_write_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return landing.first_write_predictions(landed(spark, folder).prediction_rows)


def ingest_bet_logs(spark: SparkSession, folder: str) -> DataFrame:
    return landed(spark, folder).logged_bets


# ---- races -------------------------------------------------------------------
def race_header(spark: SparkSession, folder: str) -> DataFrame:
    return landed(spark, folder).header


def extract_distance(spark: SparkSession, folder: str) -> DataFrame:
    return races.extract_distance(landed(spark, folder).header)


def classify_grade(spark: SparkSession, folder: str) -> DataFrame:
    return races.classify_grade(landed(spark, folder).header)


def resolve_trap(spark: SparkSession, folder: str) -> DataFrame:
    return landed(spark, folder).runners


def race_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return races.race_calendar(landed(spark, folder).header)


def flatten_runners(spark: SparkSession, folder: str) -> DataFrame:
    d = landed(spark, folder)
    return races.flatten_runners(d.runners, d.header, d.config)


def sport_markets(spark: SparkSession, folder: str) -> DataFrame:
    d = landed(spark, folder)
    return races.sport_markets(d.latest, d.event_types)


def track_lookup(spark: SparkSession, folder: str) -> DataFrame:
    d = landed(spark, folder)
    return races.track_lookup(d.header, d.tracks)


def upcoming_races(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                   hours: float = 24, countries=("GB",), limit: int | None = None) -> DataFrame:
    d = landed(spark, folder)
    return races.upcoming_races(d.header, d.latest, d.event_types, as_of, hours, countries, limit)


def discover_races(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                   interval_minutes: int = 15) -> DataFrame:
    """The races one scan at ``as_of`` schedules: upcoming GB greyhound WIN
    races in the next interval, over the catalogue landed by then."""
    d = landed(spark, folder)
    write_quarantine(spark, folder, "catalogue_start_time",
                     landing.unparsed_start_times(d.catalogue))
    rows = d.catalogue_rows.filter(F.col("seen_time") <= F.lit(as_of).cast("timestamp"))
    latest = races.latest_catalogue(rows)
    header = races.race_header(latest, races.latest_status(d.book_keys))
    return races.upcoming_races(header, latest, d.event_types, as_of,
                                interval_minutes / 60.0, ("GB",), None)


# ---- prices ----------------------------------------------------------------------
def decision_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return landed(spark, folder).decisions


def runner_prices(spark: SparkSession, folder: str) -> DataFrame:
    return landed(spark, folder).prices


def attach_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return landed(spark, folder).attached.select(
        "market_id", "selection_id", "odds", "calibrated_prob", "base_prob", "prediction_time")


def race_winners(spark: SparkSession, folder: str) -> DataFrame:
    return landed(spark, folder).winners


# ---- features ---------------------------------------------------------------------
def feature_frame(spark: SparkSession, folder: str) -> DataFrame:
    return landed(spark, folder).features


def race_context(spark: SparkSession, folder: str) -> DataFrame:
    """Race context of every market that has a decision snapshot."""
    d = landed(spark, folder)
    return d.decisions.select("market_id").join(d.facts, "market_id", "left").select(
        "market_id",
        F.upper(F.substring("venue", 1, 4)).alias("venue_abbr"),
        F.col("race_grade").alias("race_category"),
        "distance", "race_hour", F.col("is_weekend").cast("int").alias("is_weekend"))


def field_stats(spark: SparkSession, folder: str) -> DataFrame:
    return feat.runner_features(landed(spark, folder).features, feat.FIELD_STATS)


def odds_transforms(spark: SparkSession, folder: str) -> DataFrame:
    return feat.runner_features(landed(spark, folder).features, feat.ODDS_TRANSFORMS)


def odds_rank(spark: SparkSession, folder: str) -> DataFrame:
    return feat.runner_features(landed(spark, folder).features, feat.ODDS_RANK)


def odds_differentials(spark: SparkSession, folder: str) -> DataFrame:
    return feat.runner_features(landed(spark, folder).features, feat.ODDS_DIFFERENTIALS)


def second_favorite(spark: SparkSession, folder: str) -> DataFrame:
    return feat.runner_features(landed(spark, folder).features, feat.SECOND_FAVORITE)


def market_structure(spark: SparkSession, folder: str) -> DataFrame:
    return feat.runner_features(landed(spark, folder).features, feat.MARKET_STRUCTURE)


def competitive_flags(spark: SparkSession, folder: str) -> DataFrame:
    return feat.runner_features(landed(spark, folder).features, feat.COMPETITIVE_FLAGS)


def box_features(spark: SparkSession, folder: str) -> DataFrame:
    return feat.runner_features(landed(spark, folder).features, feat.BOX_FEATURES)


def prediction_records(spark: SparkSession, folder: str) -> DataFrame:
    return landed(spark, folder).records


# ---- strategy ------------------------------------------------------------------------
def top_pick(spark: SparkSession, folder: str) -> DataFrame:
    return landed(spark, folder).picks


def classify_pick(spark: SparkSession, folder: str) -> DataFrame:
    return landed(spark, folder).classified


def opportunities(spark: SparkSession, folder: str) -> DataFrame:
    return landed(spark, folder).opportunities


def bet_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The simulated bets; new ones are appended to the stored bets table.  A race
    keeps the bet that was first written for it, whichever session logs it later."""
    store = TableSet(spark, output_root(spark, folder, "ledger"))
    store.publish({"bets": first_write_wins(landed(spark, folder).ledger, store.read("bets"), ["market_id"])})
    return store.read("bets")


def race_decisions(spark: SparkSession, folder: str) -> DataFrame:
    return landed(spark, folder).race_decisions


# ---- settlement ---------------------------------------------------------------------
def settle_races(spark: SparkSession, folder: str) -> DataFrame:
    return landed(spark, folder).settled_races


def settle_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return landed(spark, folder).settled_predictions


def settle_bets(spark: SparkSession, folder: str) -> DataFrame:
    """The stored bets with their results, written together with the settled races
    and predictions."""
    d = landed(spark, folder)
    store = TableSet(spark, output_root(spark, folder, "settled"))
    bets = settlement.settle_bets(bet_ledger(spark, folder), d.winners)
    store.publish({"bets": bets, "races": d.settled_races, "predictions": d.settled_predictions})
    return store.read("bets").select(*settlement.SETTLED_BET_COLUMNS)


def settle_logged_bets(spark: SparkSession, folder: str) -> DataFrame:
    return landed(spark, folder).settled_logged_bets.drop("placed_time")


# ---- analysis -------------------------------------------------------------------------
def predictions_with_results(spark: SparkSession, folder: str) -> DataFrame:
    return reports.predictions_with_results(landed(spark, folder).results)


def grid_search_data(spark: SparkSession, folder: str) -> DataFrame:
    return landed(spark, folder).grid


def betting_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.betting_performance(landed(spark, folder).settled_bets)


def session_stats(spark: SparkSession, folder: str) -> DataFrame:
    return landed(spark, folder).session_stats


def ledger_summary(spark: SparkSession, folder: str) -> DataFrame:
    d = landed(spark, folder)
    return reports.ledger_summary(d.race_decisions, d.settled_bets)


def overall_roi(spark: SparkSession, folder: str) -> DataFrame:
    return reports.overall_roi(landed(spark, folder).settled_logged_bets)


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    d = landed(spark, folder)
    return reports.table_counts(d.conformed, d.ledger, d.settled_races)


def venue_grade_win_rate(spark: SparkSession, folder: str, settled_only: bool = False
                         ) -> DataFrame:
    return reports.venue_grade_win_rate(landed(spark, folder).grid, settled_only=settled_only)


def odds_band_profit(spark: SparkSession, folder: str, settled_only: bool = False) -> DataFrame:
    return reports.bet_segment_profit(landed(spark, folder).grid, True, settled_only=settled_only)


def venue_grade_profit(spark: SparkSession, folder: str, settled_only: bool = False
                       ) -> DataFrame:
    return reports.bet_segment_profit(landed(spark, folder).grid, False,
                                      settled_only=settled_only)


def venue_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.venue_performance(landed(spark, folder).settled_bets)


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    d = landed(spark, folder)
    return reports.threshold_sweep(d.settled_bets, spark, d.config.thresholds)


def best_threshold(spark: SparkSession, folder: str, min_bets: int = 5) -> DataFrame:
    d = landed(spark, folder)
    return reports.best_threshold(d.settled_bets, min_bets, d.config.thresholds)


def strategy_grid(spark: SparkSession, folder: str, min_rows: int = 1,
                  population: str = "top_picks") -> DataFrame:
    """Grid search over a population of settled bets: by default every race's
    top pick staked flat at decision odds; also 'bets' or 'runners'."""
    d = landed(spark, folder)
    return reports.strategy_grid(d.grid_rows(population), d.config.thresholds, min_rows)


def top_strategies(spark: SparkSession, folder: str, min_rows: int = 20,
                   population: str = "top_picks") -> DataFrame:
    d = landed(spark, folder)
    return reports.top_strategies(
        reports.strategy_grid(d.grid_rows(population), d.config.thresholds), 10, min_rows)


def calibration_table(spark: SparkSession, folder: str) -> DataFrame:
    return reports.calibration_table(landed(spark, folder).settled_runner_rows)


def bankroll_flags(spark: SparkSession, folder: str, start_bankroll: float = 1000.0
                   ) -> DataFrame:
    return reports.bankroll_flags(landed(spark, folder).settled_logged_bets, start_bankroll)


def recent_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.recent_predictions(landed(spark, folder).records)


def missed_opportunities(spark: SparkSession, folder: str, min_prob: float = 0.0) -> DataFrame:
    d = landed(spark, folder)
    return reports.missed_opportunities(d.grid, d.ledger, min_prob)


# ---- stored tables -------------------------------------------------------------------------
def upsert_races(spark: SparkSession, folder: str) -> DataFrame:
    d = landed(spark, folder)
    return tables.upsert_races(d.catalogue_rows, d.book_keys)


def conform_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return landed(spark, folder).conformed


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking the stored tables' rules, one row per (row, rule); the
    offending rows are written to a quarantine and the passing ones to the
    stored tables."""
    d = landed(spark, folder).materialize(["header", "records", "conformed", "logged_bets"])
    pv = tables.prediction_violations(d.conformed, d.records).checkpoint()
    out = pv.unionByName(tables.bet_violations(d.logged_bets, d.header)).checkpoint()
    root = output_root(spark, folder, "constraint_checked")
    keys = ["market_id", "selection_id"]
    passing = d.conformed.join(pv.select(*keys).distinct(), keys, "left_anti")
    passing.write.mode("overwrite").parquet(f"{root}/predictions")
    tables.passing_bets(d.logged_bets, d.header).write.mode("overwrite").parquet(f"{root}/bets")
    write_quarantine(spark, folder, "constraint_violations", out)
    return out


def cascade_delete(spark: SparkSession, folder: str, purge=("1.219000001",)) -> DataFrame:
    """Purge races (default: the abandoned market) with their bets; the purged
    races table is written, predictions are left as they are."""
    d = landed(spark, folder)
    p = spark.createDataFrame([(m,) for m in purge], "market_id string")
    bets, race_rows = tables.cascade_delete(d.ledger, d.settled_races, p)
    race_rows.write.mode("overwrite").parquet(f"{output_root(spark, folder, 'purged')}/races")
    return bets.select("bet_id", "market_id")


# Default close time of the session close-out: the end of the feed's period.
DEFAULT_CLOSED_AT = dt.datetime(2026, 1, 1, 0, 0, tzinfo=UTC)


def close_sessions(spark: SparkSession, folder: str, closed_at: dt.datetime = DEFAULT_CLOSED_AT
                   ) -> DataFrame:
    d = landed(spark, folder)
    return tables.close_sessions(d.run_sessions, d.session_stats, closed_at)


# ---- scoring and models ------------------------------------------------------------------
def _split_time(rows: DataFrame, share: float = 2 / 3) -> dt.datetime:
    """The time before which ``share`` of the rows' races started: those train
    a model, later ones are held out."""
    return rows.agg(F.timestamp_seconds(F.percentile_approx(F.unix_seconds("race_time"), share))).first()[0]


def score_base(spark: SparkSession, folder: str) -> DataFrame:
    """Base-model win probability of every priced runner."""
    f = landed(spark, folder).features
    return scoring.BASE_MODEL.score(f, "base_prob").select(
        "market_id", "selection_id", "base_prob")


def score_calibrated(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrated-model probability: a second classifier on the same features."""
    f = landed(spark, folder).features
    return scoring.CALIBRATED_MODEL.score(f, "calibrated_prob").select(
        "market_id", "selection_id", "calibrated_prob")


def score_user_model(spark: SparkSession, folder: str, model=None) -> DataFrame:
    """Score every runner with a user-supplied model (default: a numpy
    logistic model run through Arrow batches) via the common interface."""
    if model is None:
        names = tuple(scoring.BASE_MODEL.weights)
        model = scoring.PandasScorer(
            scoring.logistic_predict_fn(tuple(scoring.BASE_MODEL.weights[n] for n in names),
                                        scoring.BASE_MODEL.intercept), names)
    f = landed(spark, folder).features
    return model.score(f, "user_prob").select("market_id", "selection_id", "user_prob")


def _model_rows(d: Landed) -> DataFrame:
    return scoring.labelled(scoring.model_frame(d.features, d.prices), d.winners, d.facts)


def train_win_model(spark: SparkSession, folder: str, split_time: dt.datetime | None = None
                    ) -> DataFrame:
    shared_dir(spark)
    rows = _model_rows(landed(spark, folder)).checkpoint()
    return scoring.train_win_model(rows, split_time or _split_time(rows))


def _model_pair_scores(d: Landed, split_time: dt.datetime | None) -> DataFrame | None:
    """Both new models' probabilities for the runners of the races they have not
    seen, or None if there are no races with a result."""
    shared_dir(d.spark)
    won = d.winners.join(d.win_markets, "market_id", "left_semi")
    split_time = split_time or scoring.later_races_start(won.join(d.facts, "market_id"))
    if split_time is None:
        return None
    rows = scoring.labelled(scoring.model_frame(d.features, d.prices), won, d.facts).checkpoint()
    path = output_root(d.spark, d.folder, "model_pair")
    scoring.train_model_pair(rows, split_time, path)
    return scoring.score_model_pair(rows.where(F.col("race_time") >= F.lit(split_time)), path)


def train_model_pair(spark: SparkSession, folder: str, split_time: dt.datetime | None = None) -> DataFrame:
    """Train the base model and the calibrator on the races before ``split_time``
    (by default the first four fifths), save them, and score the later races
    with the saved models."""
    scored = _model_pair_scores(landed(spark, folder), split_time)
    if scored is None:
        return spark.createDataFrame([], "market_id string, selection_id long, base_prob double, calibrated_prob double")
    return scored.select("market_id", "selection_id", "base_prob", "calibrated_prob")


def backtest_new_model(spark: SparkSession, folder: str, split_time: dt.datetime | None = None) -> DataFrame:
    """What the strategy rules would have bet and earned with newly trained
    models, in the GB races that these have not seen.

    The results by strategy are written too, to the folder ``new_model_results``.
    """
    d = landed(spark, folder)
    scored = _model_pair_scores(d, split_time)
    if scored is None:
        scored = d.features.limit(0).withColumn("calibrated_prob", F.lit(0.0))
    gb = d.header.where("country_code = 'GB'").select("market_id")
    attached = d.prices.join(scored.select("market_id", "selection_id", "calibrated_prob"), ["market_id", "selection_id"]) \
        .join(gb, "market_id", "left_semi")
    bets = strategy.settled_picks(strategy.classify_pick(strategy.top_pick(attached, d.grades), d.config), d.winners, d.config) \
        .checkpoint()
    reports.results_by_outcome(bets).write.mode("overwrite").parquet(output_root(spark, folder, "new_model_results"))
    return bets


def fit_calibrator(spark: SparkSession, folder: str, split_time: dt.datetime | None = None
                   ) -> DataFrame:
    shared_dir(spark)
    d = landed(spark, folder)
    rows = d.results.filter(
        F.col("won").isNotNull() & F.col("win_probability_raw").isNotNull()).select(
        "market_id", "selection_id", "race_time", F.col("win_probability_raw").alias("base"),
        "won").checkpoint()
    return scoring.fit_calibrator(rows, split_time or _split_time(rows))


def approx_odds_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    d = landed(spark, folder)
    return scoring.approx_odds_quantiles(d.prices, d.grades)


def approx_distinct_runners(spark: SparkSession, folder: str) -> DataFrame:
    d = landed(spark, folder)
    runners = races.flatten_runners(d.runners, d.header, d.config)
    return scoring.approx_distinct_runners(runners, d.facts)


def box_bias_by_track(spark: SparkSession, folder: str) -> DataFrame:
    """Trap win rates and flat returns per venue with the track's geometry."""
    d = landed(spark, folder)
    return reports.box_bias_by_track(d.prices, d.winners, d.header, d.tracks)


def price_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Steamers against drifters: win rate and flat return by price movement
    from the opening snapshot to the decision snapshot."""
    from trapline.operators import prices as price_ops
    d = landed(spark, folder)
    return reports.price_drift(d.prices, price_ops.summary_opening_entries(d.summary), d.winners)


def walk_forward_backtest(spark: SparkSession, folder: str, min_bets: int = 20) -> DataFrame:
    """Weekly results per venue of betting top picks at the cut-off that the
    venue's earlier results favour."""
    d = landed(spark, folder)
    picks = d.picks.where("odds is not null").join(d.winners.select("market_id", "winner_selection_id", "result_time"), "market_id") \
        .join(d.header.select("market_id", "venue", "race_time"), "market_id") \
        .withColumn("won", F.col("selection_id") == F.col("winner_selection_id"))
    return backtests.walk_forward(picks, d.config.thresholds, min_bets)


def dog_form(spark: SparkSession, folder: str) -> DataFrame:
    """Each runner's record going into its race, from results known when its race
    was decided."""
    d = landed(spark, folder)
    ran = ~F.col("runner_status").eqNullSafe("REMOVED")
    cutoff = F.col("race_time") - F.make_dt_interval(mins=F.lit(d.config.target_minutes))
    runs = d.prices.join(d.win_markets, "market_id", "left_semi").join(d.latest.select("market_id", "race_time"), "market_id") \
        .join(d.winners.select("market_id", "winner_selection_id", "result_time"), "market_id", "left").select(
            "market_id", "selection_id", "odds", "race_time", cutoff.alias("cutoff"),
            F.when(ran, F.col("result_time")).alias("result_time"),
            F.when(ran, F.col("selection_id") == F.col("winner_selection_id")).alias("won"))
    return backtests.runner_form(runs)


def session_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """What each session's scans saw, and what was decided and bet on meanwhile."""
    d = landed(spark, folder)
    scans = d.catalogue_rows.select("market_id", "seen_time").join(d.gb_win_markets, "market_id", "left_semi")
    decided = landing.first_write_predictions(d.prediction_rows).select("session_id", "market_id", F.col("prediction_time").alias("at"))
    bets = d.logged_bets.where("market_id is not null and status != 'ERROR'") \
        .select("session_id", "market_id", F.col("placed_time").alias("at"))
    return reports.session_timeline(d.run_sessions, scans, decided, bets)


def stored_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The predictions table in full.  New runners are appended, a stored one stays
    as it was first written, and results are filled in as they arrive."""
    d = landed(spark, folder)
    new = d.full_predictions
    store = TableSet(spark, output_root(spark, folder, "predictions"))
    old = store.read("predictions")
    rows = first_write_wins(new, None if old is None else old.select(*new.columns), ["market_id", "selection_id"])
    store.publish({"predictions": settlement.with_result(rows, d.winners)})
    return store.read("predictions")


def profit_by_conditions(spark: SparkSession, folder: str) -> DataFrame:
    d = landed(spark, folder)
    return reports.profit_by_conditions(settlement.with_result(d.full_predictions, d.winners), d.settled_bets)


def forecast_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly scores of both logged models and of the market's own prices."""
    d = landed(spark, folder)
    implied = F.when(F.col("odds") > 0, 1 / F.col("odds"))
    share = implied / F.sum(implied).over(Window.partitionBy("market_id"))
    runners = d.attached.withColumn("market", share).where("market is not null and base_prob is not null and calibrated_prob is not null") \
        .join(d.winners.select("market_id", "winner_selection_id"), "market_id") \
        .join(d.latest.select("market_id", "race_time"), "market_id") \
        .select("race_time", (F.col("selection_id") == F.col("winner_selection_id")).alias("won"),
                F.col("base_prob").alias("base"), F.col("calibrated_prob").alias("calibrated"), "market")
    return reports.forecast_scorecard(runners)


def bet_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged bet beside what the rules say of its race, and the bets that
    the rules call for but nobody logged."""
    d = landed(spark, folder)
    return reports.bet_audit(d.settled_logged_bets, d.settled_bets, d.classified)


def collection_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and venue, how many GB greyhound races have all that an analysis needs."""
    d = landed(spark, folder)
    gb_races = d.facts.select("market_id", "race_date", "venue").join(d.gb_win_markets, "market_id", "left_semi")
    return reports.collection_coverage(gb_races, d.attached, d.winners)
