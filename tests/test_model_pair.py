"""The pair of win models, and betting the races they have not seen."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from trapline.operators.scoring import later_races_start
from trapline.plans import jobs
from trapline.plans.landed import Landed
from trapline.session import output_root


@pytest.fixture(scope="module")
def scored(spark):
    return jobs.train_model_pair(spark, data_dir("sf0.01")).checkpoint()


def test_both_models_are_nearly_as_good_as_the_market(spark, scored):
    d = Landed(spark, data_dir("sf0.01"))
    implied = F.when(F.col("odds") > 0, 1 / F.col("odds"))
    market = d.prices.withColumn("market", implied / F.sum(implied).over(Window.partitionBy("market_id")))
    rows = scored.join(market, ["market_id", "selection_id"]).join(d.winners, "market_id") \
        .withColumn("y", F.col("selection_id") == F.col("winner_selection_id"))

    def loss(p):
        p = F.greatest(F.least(F.col(p), F.lit(1 - 1e-6)), F.lit(1e-6))
        return F.avg(-F.log(F.when(F.col("y"), p).otherwise(1 - p))).alias("loss")
    priced = rows.where("market is not null")
    best, base, calibrated = (priced.agg(loss(c)).first()[0] for c in ("market", "base_prob", "calibrated_prob"))
    print(f"log loss: market {best:.4f}, base {base:.4f}, calibrated {calibrated:.4f}")
    assert base <= best + 0.02 and calibrated <= best + 0.02
    assert scored.where("base_prob between 0 and 1 and calibrated_prob between 0 and 1").count() == scored.count() > 0
    assert rows.where("market is null").count() > 0  # runners without a price are scored too


def test_split_leaves_four_fifths_before_it(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    times = [start + dt.timedelta(hours=7 * i) for i in range(43)]
    df = spark.createDataFrame([(t,) for t in [*times, None]], "race_time timestamp")
    assert later_races_start(df).astimezone(dt.timezone.utc) == times[34]
    assert later_races_start(df.limit(0)) is None


def test_backtest_bets_only_unseen_races_by_the_rules(spark, scored):
    folder = data_dir("sf0.01")
    picks = jobs.backtest_new_model(spark, folder).toPandas()
    best = {r["market_id"]: r["p"] for r in scored.groupBy("market_id").agg(F.max("calibrated_prob").alias("p")).collect()}
    assert len(picks) > 0 and picks["market_id"].is_unique
    for r in picks.itertuples():
        assert r.calibrated_prob == pytest.approx(best[r.market_id])
        staked = {"M": 10, "L": 5}.get(r.outcome[0])
        if staked is None:
            assert r.stake is None and r.profit is None
        else:
            assert float(r.profit) == pytest.approx(staked * round(r.odds + 1e-9, 2) - staked if r.won else -staked)
    told = spark.read.parquet(output_root(spark, folder, "new_model_results")).collect()
    assert sum(r["bets"] for r in told) == picks["stake"].notna().sum()
