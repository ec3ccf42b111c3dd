"""Form, weekly cut-offs and session timelines on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from trapline.operators.backtests import runner_form, walk_forward
from trapline.operators.reports import session_timeline

MONDAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
HOUR, MINUTE = dt.timedelta(hours=1), dt.timedelta(minutes=1)


def test_form_counts_only_results_known_at_the_decision(spark):
    rnd = random.Random(1)
    rows = []
    for n in range(120):
        race = MONDAY + rnd.randrange(60 * 24 * 80) * MINUTE
        closed = rnd.choice([None, race + 3 * MINUTE, race + 5 * HOUR, race - 2 * MINUTE, race - MINUTE])
        rows += [(f"m{n}", dog, rnd.choice([None, 2.5, 4.0]), race, race - MINUTE, closed, closed and rnd.random() < 0.3)
                 for dog in rnd.sample(range(6), 3)]
    df = spark.createDataFrame(rows, "market_id string, selection_id long, odds double, race_time timestamp, "
                                     "cutoff timestamp, result_time timestamp, won boolean")
    want = {}
    for market, dog, _, _, cutoff, _, _ in rows:
        past = [r for r in rows if r[1] == dog and r[0] != market and r[5] and r[5] <= cutoff]
        odds = [r[2] for r in past if r[2]]
        want[market, dog] = (len(past), sum(r[6] for r in past), round(sum(odds) / len(odds), 9) if odds else None,
                             max((r[3] for r in past), default=None))

    def told(df):
        return {(r[0], r[1]): (r[2], r[3], r[4] and round(r[4], 9), r[5] and r[5].astimezone(dt.timezone.utc))
                for r in runner_form(df).collect()}
    assert told(df) == want
    half = MONDAY + 40 * 24 * HOUR
    early = told(df.withColumn("result_time", F.when(F.col("result_time") <= half, F.col("result_time"))))
    assert all(early[k] == want[k] for k in want for r in rows if (r[0], r[1]) == k and r[4] <= half)


def test_cut_off_is_chosen_from_earlier_weeks(spark):
    def pick(day, prob, won, odds=3.0, late=MINUTE):
        at = MONDAY + day * 24 * HOUR
        return "Romford", at, at + late, prob, odds, won
    rows = [pick(0, 0.25, True), pick(1, 0.45, False), pick(2, 0.35, True, 3.005),  # week 1
            pick(7, 0.3, False), pick(8, 0.2, True), pick(9, 0.4, True, late=200 * HOUR),  # week 2
            pick(14, 0.5, True), ("Swindon", *pick(14, 0.5, True)[1:])]
    schema = "venue string, race_time timestamp, result_time timestamp, calibrated_prob double, odds double, won boolean"
    out = walk_forward(spark.createDataFrame(rows, schema), (0.2, 0.3, 0.4), min_bets=2).orderBy("venue", "week_start")
    got = [(str(r[0])[5:], r[1], r[2], r[3], r[4] and round(r[4], 6), r[5], r[6], float(r[7]), r[8]) for r in out.collect()]
    assert got == [("01-01", "Romford", None, None, None, 0, 0, 0.0, None),
                   ("01-08", "Romford", 0.2, 3, round(301 / 3, 6), 3, 2, 3.0, 100.0),
                   ("01-15", "Romford", 0.2, 5, 80.2, 1, 1, 2.0, 200.0),
                   ("01-15", "Swindon", None, None, None, 0, 0, 0.0, None)]


def test_scans_belong_to_the_session_that_started_last(spark):
    starts = [("a", MONDAY, 10), ("b", MONDAY + HOUR, None), ("c", MONDAY + HOUR, 0), ("b", MONDAY + HOUR, None)]
    sessions = spark.createDataFrame(starts, "session_id string, started_at timestamp, scan_interval_minutes int")

    def events(rows, schema):
        return spark.createDataFrame([(*r[:-1], MONDAY + r[-1] * MINUTE) for r in rows], schema)
    scans = events([("m1", -1), ("m1", 0), ("m1", 9), ("m2", 9), ("m1", 10), ("m3", 60), ("m3", 60 + 24 * 60)],
                   "market_id string, seen_time timestamp")
    log = "session_id string, market_id string, at timestamp"
    decided = events([("a", "m1", 25), ("a", "m1", 12), ("b", "m1", 3), ("lost", "m1", 3)], log)
    out = session_timeline(sessions, scans, decided, events([("b", "m1", 75)], log)).collect()
    assert {(r[0], (r[1].astimezone(dt.timezone.utc) - MONDAY) // MINUTE): tuple(r[2:]) for r in out} == {
        ("a", 0): (2, 0, 0), ("a", 10): (1, 1, 0), ("c", 60): (1, 0, 0), ("c", 60 + 24 * 60): (1, 0, 0),
        ("b", 60): (0, 1, 0), ("b", 75): (0, 0, 1)}
