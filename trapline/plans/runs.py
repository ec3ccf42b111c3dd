"""Batch runs that write: the one-shot betting run, the periodic settlement
job, the JSON/CSV log export and the per-race documents.

Written tables go to a ``TableSet`` under the shared folder: each run writes
new versions and commits them with one manifest row, so the races,
predictions, bets and sessions tables change together, and a rerun over the
same input publishes identical content.  Inserts are first-write-wins per
key; settlement is re-derived from the stored rows and the current results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapline.operators import races, settlement, tables
from trapline.operators.settlement import SETTLED_BET_COLUMNS
from trapline.plans.landed import Landed
from trapline.session import output_root
from trapline.sources.history import PriceHistory
from trapline.sources.sinks import TableSet, first_write_wins, read_csv, read_json_lines, \
    write_csv, write_json_lines, write_quarantine
from trapline.operators import prices as price_ops

LEDGER_COLUMNS = ["bet_id", "market_id", "selection_id", "runner_name", "runner_odds", "trap",
                  "stake", "status", "strategy", "strategy_subtype", "win_probability",
                  "expected_value", "venue", "race_time", "race_grade", "distance",
                  "session_id", "placed_time", "dry_run"]
RUN_COLUMNS = ["bet_id", "market_id", "selection_id", "strategy_subtype", "stake",
               "runner_odds", "won", "profit"]


def _settle_ledger(ledger: DataFrame, winners: DataFrame) -> DataFrame:
    s = settlement.settle_bets(ledger, winners)
    return s.select(*LEDGER_COLUMNS, "won", "returns", "profit", "winner_selection_id",
                    "result_checked_time")


def _settled_prediction_table(conformed: DataFrame, winners: DataFrame) -> DataFrame:
    sp = settlement.settle_predictions(conformed.select("market_id", "selection_id"), winners)
    return conformed.join(sp, ["market_id", "selection_id"], "left")


def one_shot_betting_run(spark: SparkSession, folder: str, root: str | None = None
                         ) -> DataFrame:
    """Decide every GB greyhound WIN race at its cut-off, bet, settle, and
    write the races, predictions, bets and sessions tables plus the logs.

    Returns the settled bets of those races.
    """
    d = Landed(spark, folder).materialize()
    root = root or output_root(spark, folder, "betting_run")
    store = TableSet(spark, root)
    gb = d.gb_win_markets

    def only_gb(df):
        return df.join(gb, "market_id", "left_semi")

    # Constraint quarantine: stored predictions keep the passing rows only.
    pv = tables.prediction_violations(d.conformed, d.records)
    bv = tables.bet_violations(d.logged_bets, d.header)
    write_quarantine(spark, folder, "betting_run_violations", pv.unionByName(bv))
    keys = ["market_id", "selection_id"]
    conformed = only_gb(d.conformed).join(pv.select(*keys).distinct(), keys, "left_anti")

    old_bets, old_preds, old_races = (store.read(n) for n in ("bets", "predictions", "races"))
    ledger = first_write_wins(only_gb(d.ledger).select(*LEDGER_COLUMNS),
                              old_bets.select(*LEDGER_COLUMNS) if old_bets is not None else None,
                              ["market_id"])
    base_preds = first_write_wins(
        conformed, old_preds.select(*conformed.columns) if old_preds is not None else None, keys)
    race_cols = ["market_id", "venue", "race_time", "race_grade", "distance", "num_runners",
                 "status"]
    base_races = first_write_wins(
        only_gb(d.facts).select(*race_cols),
        old_races.select(*race_cols) if old_races is not None else None, ["market_id"])

    closed_at = d.book_keys.agg(F.max("landed_time")).first()[0]
    sessions = tables.close_sessions(d.run_sessions, d.session_stats, closed_at)
    store.publish({
        "bets": _settle_ledger(ledger, d.winners),
        "predictions": _settled_prediction_table(base_preds, d.winners),
        "races": settlement.settle_races(base_races, d.winners),
        "sessions": sessions,
    })
    export_logs(spark, folder, f"{root}/logs", landed=d)
    return store.read("bets").select(*RUN_COLUMNS)


def results_as_of(d: Landed, as_of: dt.datetime, wait_minutes: int = 45) -> DataFrame:
    """Race winners known at ``as_of``: only snapshots taken by then, for races
    that started at least ``wait_minutes`` earlier."""
    t = F.lit(as_of).cast("timestamp")
    book = d.raw_book.filter(F.col("snapshot_time") <= t)
    w = price_ops.race_winners(price_ops.first_closed(book), d.runners, d.prices)
    due = d.facts.filter(F.col("race_time") <= t - F.make_dt_interval(mins=F.lit(wait_minutes)))
    return w.join(due.select("market_id"), "market_id", "left_semi")


def result_settlement_job(spark: SparkSession, folder: str,
                          as_of: dt.datetime | None = None,
                          root: str | None = None) -> DataFrame:
    """Settle races, predictions and bets whose results have arrived by
    ``as_of`` (default: the latest landing in the price book), together.
    Rows settled by an earlier run never change."""
    d = Landed(spark, folder).materialize()
    as_of = as_of or d.book_keys.agg(F.max("landed_time")).first()[0]
    root = root or output_root(spark, folder, "settlement")
    store = TableSet(spark, root)
    winners = results_as_of(d, as_of, d.config.result_wait_minutes)
    old = store.read("bets")
    ledger = first_write_wins(d.ledger.select(*LEDGER_COLUMNS),
                              old.select(*LEDGER_COLUMNS) if old is not None else None, ["market_id"])
    fresh = _settle_ledger(ledger, winners)
    if old is not None:
        kept = old.filter(F.col("won").isNotNull())
        fresh = kept.unionByName(fresh.join(kept.select("market_id"), "market_id", "left_anti"))
    preds = _settled_prediction_table(d.conformed, winners)
    old_p = store.read("predictions")
    if old_p is not None:
        kept_p = old_p.filter(F.col("won").isNotNull())
        preds = kept_p.unionByName(
            preds.join(kept_p.select("market_id", "selection_id"),
                       ["market_id", "selection_id"], "left_anti"))
    race_rows = settlement.settle_races(d.facts, winners)
    old_r = store.read("races")
    if old_r is not None:
        kept_r = old_r.filter(F.col("winner_selection_id").isNotNull())
        race_rows = kept_r.unionByName(race_rows.join(kept_r.select("market_id"), "market_id",
                                                      "left_anti"))
    store.publish({"bets": fresh, "predictions": preds, "races": race_rows})
    return store.read("bets").select("market_id", "bet_id", "won", "returns", "profit")


def price_store_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Add newly landed price snapshots to the price history, and report what
    each of its days holds."""
    history = PriceHistory(spark, root or output_root(spark, folder, "price_history"))
    history.load(Landed(spark, folder).raw_book)
    return history.days()


LOGS = ["races_json", "runners_json", "predictions_json", "bets_json", "predictions_csv",
        "bets_csv"]


def export_logs(spark: SparkSession, folder: str, out: str | None = None,
                landed: Landed | None = None) -> DataFrame:
    """Write the races, runners, predictions and bets logs as JSON Lines and
    predictions and bets as CSV with a header; empty logs are skipped.

    Returns (log, rows) counted from the files read back with the source
    schema, so the count is of what was written.
    """
    d = landed or Landed(spark, folder).materialize()
    out = out or f"{output_root(spark, folder, 'logs')}"
    bets = d.settled_bets.select(*SETTLED_BET_COLUMNS)
    sources = {
        "races_json": d.settled_races,
        "runners_json": races.flatten_runners(d.runners, d.header, d.config),
        "predictions_json": d.records,
        "bets_json": bets,
        "predictions_csv": d.records,
        "bets_csv": bets,
    }
    # One job counts the four distinct sources; empty logs are not written.
    distinct = {"races": sources["races_json"], "runners": sources["runners_json"],
                "predictions": d.records, "bets": bets}
    sizes = None
    for name, df in distinct.items():
        c = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("source"), "n")
        sizes = c if sizes is None else sizes.unionByName(c)
    size = {r["source"]: r["n"] for r in sizes.collect()}
    counts = []
    for log in LOGS:
        df = sources[log]
        if size[log.rsplit("_", 1)[0]] == 0:
            continue
        path = f"{out}/{log}"
        if log.endswith("_json"):
            write_json_lines(df, path)
            back = read_json_lines(spark, path, df.schema)
        else:
            write_csv(df, path)
            back = read_csv(spark, path, df.schema)
        counts.append(back.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(log).alias("log"), "rows"))
    if not counts:
        return spark.createDataFrame([], "log string, rows bigint")
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


# Strategy rules carried in every race document.
RULES_TEXT = ("Top pick by calibrated probability. Mid-range: odds 5-10 and p >= 0.35, stake 10 "
              "(preferred grades HC, A6, A7, D3, A3, A5, A1, A9 change only the label). "
              "Longshot: odds above 10 up to 20, p >= 0.30 high or >= 0.25 medium, stake 5.")


def race_documents(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One nested JSON document per decided race, with its file-style name.

    Runners are gathered per race with ``collect_list`` (a race has at most a
    handful) and sorted by catalogue position; the documents are written as
    JSON Lines, one document per line.
    """
    d = Landed(spark, folder).materialize()
    pos = d.runners.select("market_id", "selection_id", "runner_pos")
    runner_rows = d.records.join(pos, ["market_id", "selection_id"], "left").groupBy(
        "market_id").agg(F.sort_array(F.collect_list(F.struct(
            "runner_pos", "selection_id", "runner_name", "trap", "odds", "win_probability",
            "win_probability_raw"))).alias("runners"))
    opp = d.opportunities.groupBy("market_id").agg(
        F.collect_list(F.struct(*[c for c in d.opportunities.columns if c != "market_id"]))
        .alias("opportunities"))
    bet = d.settled_bets.groupBy("market_id").agg(
        F.collect_list(F.struct("bet_id", "selection_id", "stake", "runner_odds", "status",
                                "strategy_subtype", "won", "returns", "profit"))
        .alias("bets"))
    info = d.header.select("market_id", F.struct(*d.header.columns).alias("race_info"),
                           "venue", "race_time")
    res = d.winners.select("market_id", F.struct("winner_selection_id", "winner_name",
                                                 "winner_odds", "result_time").alias("result"))
    j = (d.race_decisions.select("market_id").join(info, "market_id", "left")
         .join(runner_rows, "market_id", "left").join(opp, "market_id", "left")
         .join(bet, "market_id", "left").join(res, "market_id", "left"))
    has_bet = F.coalesce(F.size("bets"), F.lit(0)) > 0
    name = F.concat(
        F.lit("gb_race_"), F.translate(F.col("venue"), " /", "__"), F.lit("_"),
        F.date_format("race_time", "HHmm"), F.lit("_"), F.col("market_id"),
        F.when(has_bet, F.lit("_BET")).otherwise(F.lit("")),
        F.when(F.col("result").isNotNull(), F.lit("_RESULT")).otherwise(F.lit("")),
        F.lit(".json"))
    def or_empty(c):
        return F.coalesce(F.col(c), F.array().cast(j.schema[c].dataType)).alias(c)
    doc = F.to_json(F.struct(
        "race_info", or_empty("runners"), F.lit(RULES_TEXT).alias("rules"),
        or_empty("opportunities"), or_empty("bets"), "result"),
        {"ignoreNullFields": "false"})
    docs = j.select("market_id", name.alias("document_name"), doc.alias("document"))
    out = out or output_root(spark, folder, "race_documents")
    docs.write.mode("overwrite").json(out)
    return spark.read.schema(docs.schema).json(out)
