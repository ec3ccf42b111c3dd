"""The stored tables and three analysis views by name, for questions in SQL.

``publish`` writes the tables and names them in the session.  From then on any
SQL text can use ``predictions``, ``races``, ``bets``, ``sessions`` and the views:

    views.publish(spark, folder)
    spark.sql("SELECT venue, avg(profit) FROM v_grid_search_data GROUP BY venue")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapline.operators import reports, settlement, tables
from trapline.plans import jobs
from trapline.plans.landed import landed
from trapline.session import output_root
from trapline.sources.sinks import TableSet

PREDICTIONS_WITH_RESULTS = """
SELECT p.*, r.winner_name AS race_winner_name, r.winner_odds AS race_winner_odds,
       coalesce(p.selection_id = r.winner_selection_id, false) AS would_have_won
FROM predictions p LEFT JOIN races r ON r.market_id = p.market_id"""

GRID_SEARCH_DATA = """
SELECT p.market_id, p.selection_id, p.runner_name, p.venue, p.race_grade, p.distance, p.race_hour, p.race_day_of_week,
       p.is_weekend, p.field_size, p.trap, p.runner_odds, p.win_probability, p.calibrated_prob, p.market_compression,
       p.favorite_dominance, p.competitive_field, p.num_competitive, p.longshot, p.weak_favorite, p.dominant_favorite, p.won,
       b.stake, b.strategy, b.profit
FROM predictions p LEFT JOIN bets b ON b.market_id = p.market_id AND b.selection_id = p.selection_id"""

VIEWS = ["v_predictions_with_results", "v_betting_performance", "v_grid_search_data"]


def publish(spark: SparkSession, folder: str) -> None:
    """Write the stored tables as of now, and name them and the views in the
    session.  Names of an earlier call, also for another folder, are replaced."""
    d = landed(spark, folder)
    closed_at = d.book_keys.agg(F.max("landed_time")).first()[0]
    store = TableSet(spark, output_root(spark, folder, "published"))
    store.publish({
        "predictions": jobs.stored_predictions(spark, folder), "races": d.settled_races,
        "bets": settlement.settle_bets(jobs.bet_ledger(spark, folder), d.winners),
        "sessions": tables.close_sessions(d.run_sessions, d.session_stats, closed_at)})
    for name in ("predictions", "races", "bets", "sessions"):
        store.read(name).createOrReplaceTempView(name)
    spark.sql(PREDICTIONS_WITH_RESULTS).createOrReplaceTempView("v_predictions_with_results")
    reports.betting_performance(spark.table("bets")).createOrReplaceTempView("v_betting_performance")
    spark.sql(GRID_SEARCH_DATA).createOrReplaceTempView("v_grid_search_data")


def analyst_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the tables and views, and report how many rows of each view have a
    value in each column."""
    publish(spark, folder)
    filled = None
    for view in VIEWS:
        names = spark.table(view).columns
        counts = ", ".join(f"struct('{c}' AS column_name, count(`{c}`) AS filled_rows)" for c in names)
        one = spark.sql(f"SELECT '{view}' AS view_name, count(*) AS total_rows, array({counts}) AS filled FROM {view}") \
            .select("view_name", F.explode("filled").alias("c"), "total_rows") \
            .select("view_name", "c.column_name", "total_rows", "c.filled_rows")
        filled = one if filled is None else filled.unionByName(one)
    return filled
