"""Writing runs are idempotent and round-trip; streams equal their batch
definitions and add nothing on restart; the stand-in models meet their
quality laws; the sketches stay within their error bounds."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from trapline.operators import prices
from trapline.plans import jobs, runs
from trapline.plans.landed import Landed
from trapline.sources.sinks import read_csv, read_json_lines


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_one_shot_run_is_idempotent(spark, folder, tmp_path):
    root = str(tmp_path / "run")
    first = _rows(runs.one_shot_betting_run(spark, folder, root))
    from trapline.sources.sinks import TableSet
    store = TableSet(spark, root)
    before = {n: _rows(store.read(n)) for n in ("bets", "predictions", "races", "sessions")}
    again = _rows(runs.one_shot_betting_run(spark, folder, root))
    after = {n: _rows(store.read(n)) for n in ("bets", "predictions", "races", "sessions")}
    assert first == again and before == after
    assert len(before["races"]) > 0 and len(before["predictions"]) > 0


def test_settlement_job_never_changes_settled_rows(spark, folder, tmp_path):
    import datetime as dt
    root = str(tmp_path / "settle")
    early = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)
    late = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    a = {r["bet_id"]: r for r in runs.result_settlement_job(spark, folder, early, root).collect()}
    b = {r["bet_id"]: r for r in runs.result_settlement_job(spark, folder, late, root).collect()}
    assert set(a) == set(b)
    for k, r in a.items():
        if r["won"] is not None:
            assert b[k] == r
    assert sum(r["won"] is not None for r in b.values()) >= sum(
        r["won"] is not None for r in a.values())


def test_export_logs_round_trip(spark, folder, tmp_path):
    out = str(tmp_path / "logs")
    counts = {r["log"]: r["rows"] for r in runs.export_logs(spark, folder, out).collect()}
    d = Landed(spark, folder)
    assert counts["predictions_json"] == d.records.count()
    back = read_json_lines(spark, f"{out}/predictions_json", d.records.schema)
    assert _rows(back) == _rows(d.records)
    csv = read_csv(spark, f"{out}/predictions_csv", d.records.schema)
    assert _rows(csv) == _rows(d.records)


def test_race_documents(spark, folder, tmp_path):
    docs = runs.race_documents(spark, folder, str(tmp_path / "docs")).collect()
    assert docs
    decided = {r["market_id"] for r in jobs.race_decisions(spark, folder).collect()}
    assert {r["market_id"] for r in docs} == decided
    for r in docs[:50]:
        doc = json.loads(r["document"])
        assert set(doc) == {"race_info", "runners", "rules", "opportunities", "bets", "result"}
        assert r["document_name"].startswith("gb_race_") and r["document_name"].endswith(".json")
        assert (doc["result"] is not None) == r["document_name"].endswith("_RESULT.json")
        assert ("_BET" in r["document_name"]) == bool(doc["bets"])
        pos = [x["runner_pos"] for x in doc["runners"]]
        assert pos == sorted(pos)
        assert " " not in r["document_name"] and "/" not in r["document_name"]


def test_train_win_model_beats_the_market_bound(spark):
    folder = data_dir("sf0.01")
    d = Landed(spark, folder)
    scored = jobs.train_win_model(spark, folder)
    w = d.winners.select("market_id", "winner_selection_id")
    base = d.features.select("market_id", "selection_id", (
        F.col("runner_implied_prob") / F.sum("runner_implied_prob").over(
            Window.partitionBy("market_id"))).alias("b"))
    y = (F.col("selection_id") == F.col("winner_selection_id")).cast("double")
    j = scored.join(w, "market_id").join(base, ["market_id", "selection_id"]).withColumn("y", y)

    def ll(p):
        p = F.least(F.greatest(p, F.lit(1e-15)), F.lit(1 - 1e-15))
        return -(F.col("y") * F.log(p) + (1 - F.col("y")) * F.log(1 - p))
    r = j.agg(F.avg(F.when(F.col("b").isNotNull(), ll(F.col("win_prob")))).alias("m"),
              F.avg(F.when(F.col("b").isNotNull(), ll(F.col("b")))).alias("b"),
              F.min("win_prob").alias("lo"), F.max("win_prob").alias("hi"),
              F.count(F.lit(1)).alias("n")).first()
    assert r["n"] > 0 and 0 <= r["lo"] and r["hi"] <= 1
    assert r["m"] <= r["b"] + 0.02


def test_calibrator_is_monotone_and_no_worse(spark):
    folder = data_dir("sf0.01")
    d = Landed(spark, folder)
    cal = jobs.fit_calibrator(spark, folder)
    raw = d.records.select("market_id", "selection_id", "win_probability_raw")
    won = d.settled_predictions.select("market_id", "selection_id", "won")
    j = cal.join(raw, ["market_id", "selection_id"]).join(won, ["market_id", "selection_id"])
    rows = sorted((r["win_probability_raw"], r["calibrated"]) for r in j.collect())
    assert all(a[1] <= b[1] + 1e-12 for a, b in zip(rows, rows[1:]) if a[0] < b[0])
    m = j.agg(F.avg((F.col("calibrated") - F.col("won").cast("double")) ** 2).alias("c"),
              F.avg((F.col("win_probability_raw") - F.col("won").cast("double")) ** 2)
              .alias("r")).first()
    assert m["c"] <= m["r"] + 0.005


def test_approx_quantiles_within_one_percent(spark, folder):
    d = Landed(spark, folder)
    q = {r["race_grade"]: r for r in jobs.approx_odds_quantiles(spark, folder).collect()}
    p = d.prices.filter(F.col("odds").isNotNull()).join(d.grades, "market_id")
    groups = {}
    for r in p.select("race_grade", "odds").collect():
        groups.setdefault(r["race_grade"], []).append(r["odds"])
    for g, vals in groups.items():
        vals.sort()
        n = len(vals)
        for name, phi in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            v = q[g][name]
            lo = sum(x < v for x in vals)
            hi = sum(x <= v for x in vals)
            target = phi * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_approx_distinct_exact_for_small_groups(spark, folder):
    d = Landed(spark, folder)
    approx = {(r["venue"], r["race_date"]): r["distinct_runners"]
              for r in jobs.approx_distinct_runners(spark, folder).collect()}
    runners = d.runners.join(d.facts.select("market_id", "venue", "race_date"), "market_id")
    exact = {(r["venue"], r["race_date"]): r["n"] for r in runners.groupBy("venue", "race_date")
             .agg(F.countDistinct("selection_id").alias("n")).collect()}
    assert approx == exact
