"""Segment reports and scorers on hand-built races with known answers."""

from __future__ import annotations

import datetime as dt
from math import exp, log

import pytest

from landing import Race, Runner, sample_races, write_landing
from trapline.plans import jobs

START = dt.datetime(2024, 1, 15, 12, 0, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def season(spark, tmp_path_factory):
    """Races whose top pick is bet on, as (venue, name, odds, probability, races, wins)."""
    races = []
    for venue, name, odds, prob, n, wins in [
            ("Romford", "A6 400m", 6.0, 0.40, 20, 5),      # stake 10: 5 x 50 - 15 x 10 = 100
            ("Romford", "A6 400m", 15.0, 0.30, 5, 0),      # stake 5: -25
            ("Swindon", "A2 480m", 12.0, 0.30, 20, 2),     # stake 5: 2 x 55 - 18 x 5 = 20
            ("Hove", "A1 480m", 6.0, 0.50, 19, 0)]:        # one bet short of a segment
        for i in range(n):
            races.append(Race(f"1.{len(races)}", venue, name, START + dt.timedelta(minutes=5 * len(races)),
                              [Runner(1, "Pick", 1, odds, prob, prob), Runner(2, "Other", 2, 2.0, 0.1, 0.1)],
                              winner=1 if i < wins else 2))
    return write_landing(spark, str(tmp_path_factory.mktemp("season")), races)


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_profit_by_odds_band(spark, season):
    assert _rows(jobs.odds_band_profit(spark, season)) == {
        ("Romford", "A6", "MID_RANGE", 20, 0.25, 100.0), ("Swindon", "A2", "LONGSHOT", 20, 0.1, 20.0)}


def test_profit_by_venue_and_grade(spark, season):
    assert _rows(jobs.venue_grade_profit(spark, season)) == {
        ("Romford", "A6", 25, 0.2, 75.0), ("Swindon", "A2", 20, 0.1, 20.0)}


def test_best_threshold_takes_the_lower_of_equals(spark, season):
    """At 0.35 the five losing longshots drop out; 0.40 has the same bets."""
    assert _rows(jobs.best_threshold(spark, season)) == {
        ("Romford", "A6", 0.35, 20, 50.0), ("Swindon", "A2", 0.20, 20, 20.0), ("Hove", "A1", 0.20, 19, -100.0)}


def test_top_strategies(spark, season):
    """One unit on each pick: 5 wins at 6.0 in 20 races return 50%."""
    top = sorted(jobs.top_strategies(spark, season).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in top] == list(range(1, 11))
    best = top[0]
    assert (best["threshold"], best["venue"], best["race_grade"]) == (0.35, None, "A6")
    assert (best["bets"], best["wins"], best["total_profit"], best["roi_pct"]) == (20, 5, 10.0, 50.0)
    assert all(a["roi_pct"] >= b["roi_pct"] for a, b in zip(top, top[1:]))
    assert 0 < best["cells_above_10pct"] <= best["profitable_cells"] < best["cells"]


def test_scorers(spark, tmp_path):
    """Odds 2.5, 7.5 and 15 from traps 1 to 3: the favourite's share of the
    mean price is 0.3, one price is at most 4 and the last is a longshot."""
    folder = write_landing(spark, str(tmp_path), sample_races()[1:2])

    def scores(job):
        return {r[1]: r[2] for r in job(spark, folder).collect()}

    def p(z):
        return pytest.approx(1 / (1 + exp(-z)), abs=1e-6)
    base = scores(jobs.score_base)
    assert base == {1: p(-0.2), 2: p(0.8 + 0.76 - 0.2 - 3.2), 3: p(0.4 + 0.72 - 0.2 - 0.3 - 3.2)}
    assert scores(jobs.score_user_model) == {k: pytest.approx(v) for k, v in base.items()}
    spread = 0.3 * 0.754983
    assert scores(jobs.score_calibrated)[1] == p(2 - 0.2 * log(2.5) + 0.5 - spread - 2.6)
