"""Jobs over landed tables that grow: part files arrive between two runs.

Races and prices are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from landing import Race, Runner, sample_races, write_landing

from trapline.operators import settlement
from trapline.plans import runs
from trapline.plans.landed import Landed
from trapline.sources.history import PriceHistory
from trapline.sources import schemas

T = dt.datetime(2024, 1, 15, 21, 0, tzinfo=dt.timezone.utc)


def _bet_race(market_id, start, extra_book=()):
    return Race(market_id, "Romford", "A6 400m", start, extra_book=list(extra_book), winner=2, runners=[
        Runner(i + 1, f"Dog {i + 1}", i + 1, o, p, p) for i, (o, p) in enumerate([(2.5, 0.2), (7.5, 0.38), (15, 0.1)])])


def _land_more(spark, folder, more, races):
    """Append the races' rows to the folder's tables as further part files."""
    write_landing(spark, more, races)
    for name in ("market_catalogue", "market_book", "prediction_log"):
        spark.read.parquet(f"{more}/{name}.parquet").write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_settling_twice_changes_nothing(spark, tmp_path):
    d = Landed(spark, write_landing(spark, f"{tmp_path}/landed", sample_races()))
    bets = d.settled_bets
    assert sorted(settlement.settle_bets(bets, d.winners).select(bets.columns).collect()) == sorted(bets.collect())
    races = settlement.settle_races(d.settled_races, d.winners)
    assert sorted(map(str, races.collect())) == sorted(map(str, d.settled_races.collect()))


def _files(root):
    return {p: p.stat().st_mtime_ns for p in Path(root).rglob("*.parquet")}


def test_price_history_is_the_same_however_snapshots_land(spark, tmp_path):
    rows = [("m1", T + dt.timedelta(hours=h), "OPEN", False, [(1, "ACTIVE", ([(2.5, 9.0)],)), (2, "ACTIVE", ([],)),
            (1, "ACTIVE", ([(9.0, 9.0)],))], T + dt.timedelta(hours=h, minutes=h % 5)) for h in range(60)]
    rows += [("m2", T, "SUSPENDED", True, [], T + dt.timedelta(days=2)), *rows[:7]]
    book = spark.createDataFrame(rows, schemas.TABLES["market_book"])

    def load(name, parts, files):
        history = PriceHistory(spark, f"{tmp_path}/{name}-history")
        for part in parts:
            part.repartition(files).write.mode("append").parquet(f"{tmp_path}/{name}")
            history.load(spark.read.schema(book.schema).parquet(f"{tmp_path}/{name}"))
        return sorted(map(str, history.snapshots().collect())), sorted(map(tuple, history.days().collect()))
    odd = F.hour("snapshot_time") % 2 == 1
    whole, days = load("whole", [book], 1)
    assert load("parts", [book.where(odd), book.limit(9), book.where(~odd)], 3) == (whole, days)
    assert len(whole) == 61 and days[0] == (T.date(), 4, 2, 1, 6, 3)

    before = _files(f"{tmp_path}/whole-history")
    load("whole", [book.limit(5)], 1)
    assert _files(f"{tmp_path}/whole-history/snapshots") == {p: t for p, t in before.items() if "snapshots" in str(p)}
    late = spark.createDataFrame([("m3", T, "OPEN", False, [], T + dt.timedelta(days=9))], book.schema)
    load("whole", [late], 1)
    new = set(_files(f"{tmp_path}/whole-history/snapshots")) - set(before)
    assert [p.parent.name for p in new] == [f"snapshot_date={T.date()}"]
