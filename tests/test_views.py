"""Stored tables and views by name."""

from __future__ import annotations

from conftest import data_dir
from landing import sample_races, write_landing
from trapline.plans import views


def test_views_answer_sql_and_count_filled_columns(spark):
    filled = {(r["view_name"], r["column_name"]): (r["total_rows"], r["filled_rows"])
              for r in views.analyst_views(spark, data_dir("odd")).collect()}
    assert {v for v, _ in filled} == set(views.VIEWS)
    rows = spark.sql("SELECT count(*) n, count(won) won, count(profit) paid, count_if(stake > 0) bets FROM v_grid_search_data").first()
    assert filled["v_grid_search_data", "won"] == (rows["n"], rows["won"]) and 0 < rows["won"] < rows["n"]
    assert filled["v_grid_search_data", "profit"] == (rows["n"], rows["paid"])
    assert rows["bets"] == spark.table("bets").count() > 0
    assert filled["v_predictions_with_results", "would_have_won"] == (rows["n"], rows["n"])
    winners = spark.sql("SELECT p.won, v.would_have_won FROM predictions p JOIN v_predictions_with_results v "
                        "USING (market_id, selection_id) WHERE p.won <=> (NOT v.would_have_won)")
    assert winners.count() == 0


def test_empty_views_keep_their_columns(spark, tmp_path):
    races = sample_races()[:1]  # no runner of it is worth a bet
    filled = views.analyst_views(spark, write_landing(spark, f"{tmp_path}/landed", races)).collect()
    bets = [r for r in filled if r["view_name"] == "v_betting_performance"]
    assert len(bets) > 5 and {(r["total_rows"], r["filled_rows"]) for r in bets} == {(0, 0)}
