"""Worked values for hand-built races: the sample races' features and bets,
and the edge cases of parsing, ranking, strategy and settlement."""

from __future__ import annotations

import datetime as dt

import pytest

from landing import Race, Runner, sample_races, write_landing
from trapline.plans import jobs

UTC = dt.timezone.utc
T = dt.datetime(2024, 1, 15, 19, 30, tzinfo=UTC)


def _by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r.asDict()
            for r in df.collect()}


@pytest.fixture(scope="module")
def samples(spark, tmp_path_factory):
    return write_landing(spark, str(tmp_path_factory.mktemp("samples")), sample_races())


EXPECTED = {  # favourite, second, mean, std, compression, dominance, cv, range, competitive
    "TEST_12345": (3.5, 5, 10.583333, 6.296163, 1.680918, 0.330709, 0.594913, 16.5, 1),
    "TEST_MID_001": (2.5, 7.5, 8.333333, 6.291529, 1.324532, 0.3, 0.754983, 12.5, 1),
    "TEST_LONG_001": (3, 5, 6.666667, 4.725816, 1.410691, 0.45, 0.708872, 9, 1),
}


def test_sample_features(spark, samples):
    rows = _by(jobs.feature_frame(spark, samples), "market_id", "selection_id")
    for m, (fav, second, mean, std, comp, dom, cv, rng, comp_n) in EXPECTED.items():
        r = rows[(m, 1)]
        assert r["venue_abbr"] == ("ROMF" if m != "TEST_LONG_001" else "SWIN")
        assert r["favorite_bsp"] == pytest.approx(fav)
        assert r["second_favorite_bsp"] == pytest.approx(second)
        assert r["mean_bsp"] == pytest.approx(mean, abs=1e-6)
        assert r["bsp_std"] == pytest.approx(std, abs=1e-6)
        assert r["market_compression"] == pytest.approx(comp, abs=1e-6)
        assert r["favorite_dominance"] == pytest.approx(dom, abs=1e-6)
        assert r["odds_cv"] == pytest.approx(cv, abs=1e-6)
        assert r["odds_range"] == pytest.approx(rng)
        assert r["num_competitive"] == comp_n
        assert r["race_hour"] in (19, 20) and r["is_weekend"] == 0
    weak = {m for (m, s), r in rows.items() if r["weak_favorite"] == 1}
    assert weak == {"TEST_12345", "TEST_LONG_001"}
    assert len(rows[("TEST_12345", 1)]) == 40


def test_sample_bets_and_settlement(spark, samples):
    bets = _by(jobs.settle_bets(spark, samples), "market_id")
    assert set(bets) == {"TEST_MID_001", "TEST_LONG_001"}
    mid, long_ = bets["TEST_MID_001"], bets["TEST_LONG_001"]
    assert mid["strategy_subtype"] == "MIDRANGE_PREFERRED" and float(mid["stake"]) == 10
    assert mid["won"] is True and float(mid["profit"]) == 65 and float(mid["returns"]) == 75
    assert long_["strategy_subtype"] == "LONGSHOT_MEDIUM" and float(long_["stake"]) == 5
    assert long_["won"] is False and float(long_["profit"]) == -5
    ledger = _by(jobs.bet_ledger(spark, samples), "market_id")
    assert float(ledger["TEST_MID_001"]["expected_value"]) == pytest.approx(1.85)
    assert float(ledger["TEST_LONG_001"]["expected_value"]) == pytest.approx(2.36)
    assert ledger["TEST_MID_001"]["placed_time"].replace(tzinfo=None) == dt.datetime(2024, 1, 15, 19, 29)
    decisions = _by(jobs.race_decisions(spark, samples), "market_id")
    assert decisions["TEST_12345"]["decision"] == "NO_BET"


def test_unsettled_prediction_would_not_have_won(spark, samples):
    rows = jobs.predictions_with_results(spark, samples).collect()
    unsettled = [r for r in rows if r["market_id"] == "TEST_12345"]
    assert unsettled and all(r["won"] is None and r["would_have_won"] is False for r in unsettled)


def _one_race_folder(spark, path, race):
    return write_landing(spark, path, [race])


@pytest.mark.parametrize("name,event,grade,distance", [
    ("A6 400m", "Hove 18th Dec", "A6", 400),
    ("A6 400M", "Hove 18th Dec", "A6", 450),
    ("A6", "Hove 18th Dec", "A6", 450),
    ("Gr4/5 515m", "Hove 18th Dec", "Gr4/5", 515),
    ("Gr 5", "Hove 18th Dec", "Grade5", 450),
    ("Grade 4/5", "Hove 18th Dec", "Gr4/5", 450),
    ("a11 480m", "Hove 18th Dec", "A11", 480),
    ("or3 480m", "Hove 18th Dec", "or3", 480),
    ("A3 Heat 480m", "Hove 18th Dec", "Heat", 480),
    ("S2 640m", "Hove 18th Nov", "Novice", 640),
    ("S2 640m", "Hove 18th Dec", "Unknown", 640),
    ("R3 480m OR2", "Hove 18th Dec", "OR2", 480),
])
def test_grade_and_distance(spark, tmp_path, name, event, grade, distance):
    folder = _one_race_folder(spark, str(tmp_path), Race(
        "1.1", "Hove", name, T, [Runner(1, "Dog", 1, 3.0)], event_name=event))
    assert jobs.classify_grade(spark, folder).first()["race_grade"] == grade
    assert jobs.extract_distance(spark, folder).first()["distance"] == distance


def test_trap_resolution(spark, tmp_path):
    folder = _one_race_folder(spark, str(tmp_path), Race("1.2", "Hove", "A1 480m", T, [
        Runner(1, "3. Fast Dog", None, 3.0),           # trap only in the name
        Runner(2, "Plain Dog", 4, 4.0),                # cloth number
        Runner(3, "5. Named Dog", 6, 5.0),             # cloth number wins, name kept
        Runner(4, "Reserve Dog", "R", 6.0),            # not an integer
        Runner(5, "0. Zero Dog", None, 7.0),           # zero is no trap
        Runner(6, "Stall Dog", "", 8.0, stall=2),      # empty cloth number, stall draw
    ]))
    rows = _by(jobs.resolve_trap(spark, folder), "selection_id")
    assert (rows[1]["trap"], rows[1]["runner_name"]) == (3, "Fast Dog")
    assert (rows[2]["trap"], rows[2]["runner_name"]) == (4, "Plain Dog")
    assert (rows[3]["trap"], rows[3]["runner_name"]) == (6, "5. Named Dog")
    assert rows[4]["trap"] is None
    assert (rows[5]["trap"], rows[5]["runner_name"]) == (None, "Zero Dog")
    assert rows[6]["trap"] == 2
    assert [rows[i]["runner_pos"] for i in range(1, 7)] == [1, 2, 3, 4, 5, 6]


@pytest.mark.parametrize("odds,ranks,second", [
    ([2, 2, 5], [1, 1, 3], 2),
    ([3], [1], 3),
    ([3, None], [1, None], None),
    ([4, 4], [1, 1], 4),
])
def test_rank_and_second_favourite(spark, tmp_path, odds, ranks, second):
    folder = _one_race_folder(spark, str(tmp_path), Race(
        "1.3", "Hove", "A1 480m", T, [Runner(i + 1, f"D{i}", i + 1, o) for i, o in enumerate(odds)]))
    rows = _by(jobs.feature_frame(spark, folder), "selection_id")
    assert [rows[i + 1]["runner_odds_rank"] for i in range(len(odds))] == ranks
    assert rows[1]["second_favorite_bsp"] == second
    assert rows[1]["field_size"] == len(odds)
    if odds == [3]:
        assert rows[1]["bsp_std"] is None and rows[1]["market_compression"] is None
        assert rows[1]["odds_cv"] is None and rows[1]["odds_range"] == 0
    if odds == [4, 4]:
        assert rows[1]["bsp_std"] == 0 and rows[1]["market_compression"] is None
        assert rows[1]["odds_cv"] == 0


def test_box_features(spark, tmp_path):
    folder = _one_race_folder(spark, str(tmp_path), Race("1.4", "Hove", "A1 480m", T, [
        Runner(1, "A", 1, 3.0), Runner(2, "B", 8, 4.0), Runner(3, "C", None, 5.0),
        Runner(4, "D", 4, 6.0)]))
    rows = _by(jobs.box_features(spark, folder), "selection_id")
    assert rows[1]["box_position_score"] == 1.0 and rows[1]["box_inside"] == 1
    assert rows[2]["box_position_score"] == 0.7 and rows[2]["box_outside"] == 1
    assert rows[3]["box_position_score"] == 0.7
    assert (rows[3]["box_inside"], rows[3]["box_middle"], rows[3]["box_outside"]) == (0, 0, 0)
    assert rows[4]["box_position_score"] == 0.85 and rows[4]["box_middle"] == 1


@pytest.mark.parametrize("odds,prob,grade,outcome", [
    (5, 0.35, "A2", "MIDRANGE_STANDARD"),
    (5, 0.35, "A6", "MIDRANGE_PREFERRED"),
    (10, 0.30, "A2", "NO_BET_PROB_TOO_LOW"),
    (20, 0.25, "A2", "LONGSHOT_MEDIUM"),
    (12, 0.30, "A2", "LONGSHOT_HIGH"),
    (20.5, 0.9, "A2", "NO_BET_ODDS_TOO_HIGH"),
    (4.9, 0.9, "A2", "NO_BET_ODDS_TOO_LOW"),
    (None, 0.9, "A2", "NO_BET_NO_PRICE"),
])
def test_strategy_rules(spark, tmp_path, odds, prob, grade, outcome):
    folder = _one_race_folder(spark, str(tmp_path), Race(
        "1.5", "Hove", f"{grade} 480m", T,
        [Runner(1, "Top", 1, odds, prob, prob), Runner(2, "Other", 2, 3.0, 0.05, 0.05)]))
    assert jobs.classify_pick(spark, folder).first()["outcome"] == outcome


def test_top_pick_ties_and_no_runner_up(spark, tmp_path):
    folder = _one_race_folder(spark, str(tmp_path), Race("1.6", "Hove", "A2 480m", T, [
        Runner(1, "Fav", 1, 2.5, 0.40, 0.4), Runner(2, "Next", 2, 7.5, 0.36, 0.3),
        Runner(3, "Tie", 3, 6.0, 0.40, 0.3)]))
    pick = jobs.top_pick(spark, folder).first()
    assert pick["selection_id"] == 1          # tie goes to the earlier runner
    assert jobs.opportunities(spark, folder).count() == 0   # the runner-up is never used


def test_stake_and_roi_rules(spark, tmp_path):
    """Stakes of 10 won at 7.5, lost, pending: staked 30 and profit 55; ROI is
    275.00 over settled stake and 183.33 with pending in the denominator."""
    races = [
        Race("1.7", "Hove", "A2 480m", T, [Runner(1, "W", 1, 7.5), Runner(2, "L", 2, 2.0)],
             winner=1),
        Race("1.8", "Hove", "A2 480m", T, [Runner(1, "W", 1, 3.0), Runner(2, "L", 2, 2.0)],
             winner=1),
        Race("1.9", "Hove", "A2 480m", T, [Runner(1, "W", 1, 3.0), Runner(2, "L", 2, 2.0)]),
    ]
    placed = "2024-01-15T19:29:00.000000"
    bets = [("B1", "1.7", 1, 7.5, 10.0, "SIMULATED", placed),
            ("B2", "1.8", 2, 2.0, 10.0, "SIMULATED", placed),
            ("B3", "1.9", 1, 3.0, 10.0, "SIMULATED", placed)]
    folder = write_landing(spark, str(tmp_path), races, bets)
    roi = jobs.overall_roi(spark, folder).first()
    assert roi["total_stake"] == 30 and roi["total_profit"] == 55
    assert roi["roi_pct"] == pytest.approx(183.333333, abs=1e-4)
    settled = _by(jobs.settle_logged_bets(spark, folder), "bet_id")
    assert settled["B3"]["won"] is None and settled["B1"]["profit"] == 65
    assert settled["B2"]["profit"] == -10
    done = [r for r in settled.values() if r["won"] is not None]
    settled_roi = 100 * sum(r["profit"] for r in done) / sum(r["stake"] for r in done)
    assert round(settled_roi, 2) == 275.0
