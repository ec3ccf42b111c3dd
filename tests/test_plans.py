"""Physical plans: the pipeline stays JVM-side and scans only what it reads."""

from __future__ import annotations

from conftest import data_dir
from trapline.functions.sieve import sieve
from trapline.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pipeline_runs_without_python_workers(spark):
    folder = data_dir("sf0.001")
    for job in (jobs.feature_frame, jobs.bet_ledger, jobs.settle_bets, jobs.strategy_grid,
                jobs.bankroll_flags, jobs.score_base):
        plan = _plan(job(spark, folder))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_status_scan_prunes_runner_arrays(spark):
    plan = _plan(jobs.race_header(spark, data_dir("sf0.001")))
    book_scans = [line for line in plan.splitlines()
                  if "FileScan parquet" in line and "snapshot_time" in line]
    assert book_scans and all("runners" not in line for line in book_scans)


def test_closed_filter_reaches_the_scan(spark):
    from trapline.operators.prices import first_closed
    from trapline.plans.landed import Landed
    plan = _plan(first_closed(Landed(spark, data_dir("sf0.001")).raw_book))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,CLOSED)]" in plan


def test_repeated_snapshots_collapse_before_runners_are_exploded(spark):
    plan = _plan(jobs.read_market_book(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Generate explode") < plan.index("Exchange hashpartitioning")


def test_results_are_joined_once(spark):
    """The race's result comes from one join; records meet no copy of themselves."""
    plan = _plan(jobs.predictions_with_results(spark, data_dir("sf0.001")))
    assert plan.count("FileScan parquet") <= 12


def test_growing_tables_are_not_broadcast(spark):
    """Their size is estimated far too small, and the driver would hold them whole."""
    for job in (jobs.race_winners, jobs.runner_prices, jobs.overall_roi, jobs.decision_snapshot, jobs.ingest_bet_logs):
        assert "BroadcastExchange" not in _plan(job(spark, data_dir("sf0.001"))), job.__name__


def test_winners_fetch_the_runners_of_snapshots_once(spark):
    assert _plan(jobs.race_winners(spark, data_dir("sf0.001"))).count("availableToBack") == 1


def test_snapshots_are_dealt_out_before_they_are_grouped(spark):
    """Grouping first would sort the rows of a whole input file in one task."""
    plan = _plan(jobs.read_market_book(spark, data_dir("sf0.001")))
    assert "Aggregate" not in plan[plan.index("Exchange hashpartitioning"):]


def test_runners_of_a_snapshot_move_before_the_aggregate(spark):
    """Grouping the spread rows of the book would ship several candidates for each."""
    plan = _plan(jobs.runner_prices(spark, data_dir("sf0.001")))
    book = plan[:plan.index("availableToBack")].splitlines()
    above = [line for line in book if "Exchange" in line or "Aggregate" in line or "Join" in line]
    assert "Exchange" in above[-1] and "snapshot_time" in above[-1]


def test_reports_broadcast_no_growing_table(spark):
    for job in (jobs.bankroll_flags, jobs.best_threshold, jobs.betting_performance, jobs.calibration_table, jobs.forecast_scorecard,
                jobs.grid_search_data, jobs.ledger_summary, jobs.missed_opportunities, jobs.odds_band_profit,
                jobs.predictions_with_results, jobs.price_drift, jobs.profit_by_conditions):
        assert "BroadcastExchange" not in _plan(job(spark, data_dir("sf0.001"))), job.__name__


def test_reports_broadcast_only_small_tables(spark):
    """Event types, tracks and sessions have few rows at any scale."""
    small = ("type_id", "track", "session_id")
    for job in (jobs.bet_audit, jobs.box_bias_by_track, jobs.cascade_delete, jobs.close_sessions, jobs.collection_coverage, jobs.dog_form):
        joins = [line for line in _plan(job(spark, data_dir("sf0.001"))).splitlines() if "BroadcastHashJoin" in line]
        assert all(any(name in line for name in small) for line in joins), (job.__name__, joins)


def test_snapshots_that_no_race_needs_are_dropped_before_they_move(spark):
    plan = _plan(jobs.runner_prices(spark, data_dir("sf0.001")))
    book = plan[plan.index("availableToBack"):].splitlines()
    assert "Filter" in book[1] and "subquery" in book[1]


def test_sieve_keeps_all_wanted_rows_and_few_others(spark):
    rows = spark.range(100_000).selectExpr("id", "cast(id as string) as name").unionByName(
        spark.createDataFrame([(None, "1"), (None, None)], "id long, name string"))
    wanted = rows.where("id % 100 = 7 or id is null")
    kept = sieve(rows, wanted, ["id", "name"], maps=8)
    assert kept.count() < 2000
    assert kept.where("id % 100 = 7").count() == 1000 and kept.where("id is null").count() == 2
    assert sieve(rows, wanted.limit(0), ["id", "name"]).count() < 100
