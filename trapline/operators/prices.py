"""Price-book operators: the as-of decision snapshot, runner prices at that
snapshot, and race winners.

The price book is the largest table, and one abandoned market may hold a
large share of its rows.  So no per-market choice uses a window over book
rows: each is an aggregate keyed by the market, whose partial aggregation
collapses a hot market's rows before the shuffle.  Reports that need only
snapshot times read the keys (the Parquet scan prunes the nested runners);
the runner-level pipeline fetches the runners of the chosen snapshots, in
``market_summary``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapline.functions.sieve import sieve
from trapline.functions.skew import salted_join
from trapline.session import shared_dir
from trapline.sources.landing import first_per_selection


def _minutes(n) -> F.Column:
    return F.make_dt_interval(mins=F.lit(int(n)))


def decision_snapshot(book_keys: DataFrame, header: DataFrame, target_minutes: int = 1,
                      landed_lateness_minutes: int | None = None) -> DataFrame:
    """The snapshot in force ``target_minutes`` before each start.

    The latest snapshot at or before the cut-off; failing that, the earliest
    one before the start.  With ``landed_lateness_minutes`` only snapshots
    that had landed by the cut-off plus that lateness count, and a market
    with none of those falls back to its earliest snapshot before the start.
    """
    races = header.filter(F.col("race_time").isNotNull()).select(
        "market_id", "race_time",
        (F.col("race_time") - _minutes(target_minutes)).alias("cutoff"))
    k = salted_join(book_keys, races, ["market_id"], "inner", F.col("snapshot_time"))
    st, cutoff, rt = F.col("snapshot_time"), F.col("cutoff"), F.col("race_time")
    snap = F.struct(st.alias("t"), F.col("market_status").alias("s"))
    if landed_lateness_minutes is None:
        timely = F.lit(True)
    else:
        timely = F.col("landed_time") <= cutoff + _minutes(landed_lateness_minutes)
    agg = k.groupBy("market_id", "race_time").agg(
        F.max(F.when(timely & (st <= cutoff), snap)).alias("before_cutoff"),
        F.min(F.when(timely & (st < rt), snap)).alias("first_before_start"),
        F.min(F.when(st < rt, snap)).alias("first_any"),
    )
    pick = F.coalesce("before_cutoff", "first_before_start",
                      *([] if landed_lateness_minutes is None else ["first_any"]))
    return agg.select("market_id", "race_time", pick.alias("p")).filter(
        F.col("p").isNotNull()).select(
        "market_id", "race_time", F.col("p.t").alias("snapshot_time"),
        F.col("p.s").alias("market_status"))


def slim_runners(runners: F.Column) -> F.Column:
    """Book entries reduced to what is read downstream: selection, status and
    best back price (first ladder entry, NULL when the ladder is empty)."""
    return F.transform(runners, lambda r: F.struct(
        r["selectionId"].alias("selection_id"), r["status"].alias("runner_status"),
        F.get(r["ex"]["availableToBack"], 0)["price"].alias("odds")))


def market_summary(raw_book: DataFrame, race_times: DataFrame, target_minutes: int = 1
                   ) -> DataFrame:
    """Per market, the latest status, the decision snapshot and the opening
    snapshot (with their runners) and the first CLOSED snapshot (with its
    runners).

    The times of these snapshots are chosen from the snapshot keys, by an
    aggregate of plain times that is combined before it is shuffled.  The runners
    are then fetched by market and time.  Most other snapshots are dropped where
    they are read, so what moves grows with the races, not with the polls.  The
    times are computed at once and checkpointed, as both steps need them.
    """
    r = race_times.select("market_id", "race_time",
                          (F.col("race_time") - _minutes(target_minutes)).alias("cutoff"))
    raw_book = raw_book.where("marketId is not null")
    keys = raw_book.select(F.col("marketId").alias("market_id"), "snapshot_time",
                           (F.col("status") == "CLOSED").alias("closed"))
    st = F.col("snapshot_time")
    shared_dir(raw_book.sparkSession)
    times = salted_join(keys, r, ["market_id"], "left", st).groupBy("market_id").agg(
        F.max("race_time").alias("race_time"), F.max(st).alias("latest_at"),
        F.max(F.when(st <= F.col("cutoff"), st)).alias("before_cutoff"),
        F.min(F.when(st < F.col("race_time"), st)).alias("opening_at"),
        F.min(F.when(F.col("closed"), st)).alias("closed_at"),
    ).withColumn("decision_at", F.coalesce("before_cutoff", "opening_at")).drop("before_cutoff").checkpoint()
    chosen = F.array_distinct(F.array_compact(F.array("latest_at", "decision_at", "opening_at", "closed_at")))
    # One column, so that all uses of the summary move the same rows and share them.
    snap = F.struct(F.col("snapshot_time").alias("t"), F.col("status").alias("s"), slim_runners(F.col("runners")).alias("r"))
    book = raw_book.select(F.col("marketId").alias("market_id"), "snapshot_time", snap.alias("snap"))
    wanted = times.withColumn("snapshot_time", F.explode_outer(chosen))
    found = wanted.hint("merge").join(sieve(book, wanted, ["market_id", "snapshot_time"]), ["market_id", "snapshot_time"], "left")

    def at(time: str) -> F.Column:
        return F.any_value(F.when(st == F.col(time), F.col("snap")), True)
    return found.groupBy("market_id").agg(
        F.any_value("race_time").alias("race_time"), at("latest_at").alias("latest"), at("decision_at").alias("decision"),
        at("opening_at").alias("opening"), at("closed_at").alias("first_closed")) \
        .select("market_id", "race_time", F.col("latest.s").alias("status"), "decision", "opening", "first_closed")


def summary_decisions(summary: DataFrame) -> DataFrame:
    """decision_snapshot rows from the market summary."""
    return summary.filter(F.col("decision").isNotNull()).select(
        "market_id", "race_time", F.col("decision.t").alias("snapshot_time"),
        F.col("decision.s").alias("market_status"))


def summary_entries(summary: DataFrame) -> DataFrame:
    """Runner entries of each market's decision snapshot, first listing of a
    selection kept."""
    e = summary.filter(F.col("decision").isNotNull()).select(
        "market_id", F.explode(first_per_selection(F.col("decision.r"))).alias("e"))
    return e.select("market_id", "e.selection_id", "e.runner_status", "e.odds")


def snapshot_entries(raw_book: DataFrame, times: DataFrame) -> DataFrame:
    """Runner entries of the snapshots chosen by ``times`` (market_id,
    snapshot_time), first listing of a selection kept.  Repeated rows of a
    snapshot count once, the first landed."""
    b = raw_book.select(F.col("marketId").alias("market_id"), "snapshot_time", "landed_time", "runners")
    keys = ["market_id", "snapshot_time"]
    kept = sieve(b, times, keys).join(times.select(*keys), keys, "left_semi") \
        .groupBy("market_id").agg(F.min_by(slim_runners(F.col("runners")), "landed_time").alias("r"))
    e = kept.select("market_id", F.explode(first_per_selection(F.col("r"))).alias("e"))
    return e.select("market_id", "e.selection_id", "e.runner_status", "e.odds")


def summary_opening_entries(summary: DataFrame) -> DataFrame:
    """Runner entries of each market's opening snapshot (its earliest before
    the start), first listing of a selection kept."""
    e = summary.filter(F.col("opening").isNotNull()).select(
        "market_id", F.explode(first_per_selection(F.col("opening.r"))).alias("e"))
    return e.select("market_id", "e.selection_id", F.col("e.odds").alias("opening_odds"))


def summary_closed(summary: DataFrame) -> DataFrame:
    """first_closed rows (result time and runners) from the market summary."""
    return summary.filter(F.col("first_closed").isNotNull()).select(
        "market_id", F.col("first_closed.t").alias("result_time"),
        F.col("first_closed.r").alias("runners"))


def runner_prices(runners: DataFrame, entries: DataFrame) -> DataFrame:
    """Catalogue runners matched to their entry in the decision snapshot.
    Unmatched runners drop out; withdrawn ones stay."""
    return runners.join(entries, ["market_id", "selection_id"]).select(
        "market_id", "selection_id", "runner_pos", "runner_name", "trap",
        "runner_status", "odds")


def first_closed(raw_book: DataFrame) -> DataFrame:
    """Each market's earliest CLOSED snapshot with its runners.

    The status filter reaches the Parquet scan, and the pick is a min-by
    aggregate carrying one array per market per map task into the shuffle.
    """
    closed = raw_book.filter(F.col("status") == "CLOSED").select(
        F.col("marketId").alias("market_id"), "snapshot_time",
        slim_runners(F.col("runners")).alias("runners"))
    return closed.groupBy("market_id").agg(
        F.min_by(F.struct("snapshot_time", "runners"), F.col("snapshot_time")).alias("c")
    ).select("market_id", F.col("c.snapshot_time").alias("result_time"),
             F.col("c.runners").alias("runners"))


def summary_winners(summary: DataFrame, runners: DataFrame) -> DataFrame:
    """``race_winners`` from the market summary alone: it holds the winner's
    price at decision time too, so prices need not be joined."""
    won = F.get(F.filter("first_closed.r", lambda r: r["runner_status"] == "WINNER"), 0)["selection_id"]
    w = summary.select("market_id", "decision", F.col("first_closed.t").alias("result_time"), won.alias("winner_selection_id")) \
        .where("winner_selection_id is not null")
    price = F.get(F.filter("decision.r", lambda r: r["selection_id"] == F.col("winner_selection_id")), 0)["odds"]
    names = runners.select("market_id", F.col("selection_id").alias("winner_selection_id"),
                           F.col("runner_name").alias("winner_name"), F.lit(True).alias("listed"))
    return w.select("market_id", "winner_selection_id", price.alias("price"), "result_time") \
        .join(names, ["market_id", "winner_selection_id"], "left") \
        .select("market_id", "winner_selection_id", "winner_name", F.when(F.col("listed"), F.col("price")).alias("winner_odds"),
                "result_time")


def race_winners(closed: DataFrame, runners: DataFrame, prices: DataFrame) -> DataFrame:
    """First WINNER of each market's first closed snapshot (a dead heat's
    second winner is ignored), named from the catalogue and priced at
    decision time."""
    w = closed.select(
        "market_id", "result_time",
        F.get(F.filter("runners", lambda r: r["runner_status"] == "WINNER"), 0)
        .getField("selection_id").alias("winner_selection_id"),
    ).filter(F.col("winner_selection_id").isNotNull())
    names = runners.select("market_id", F.col("selection_id").alias("winner_selection_id"),
                           F.col("runner_name").alias("winner_name"))
    odds = prices.select("market_id", F.col("selection_id").alias("winner_selection_id"),
                         F.col("odds").alias("winner_odds"))
    return (w.join(names, ["market_id", "winner_selection_id"], "left")
            .join(odds, ["market_id", "winner_selection_id"], "left")
            .select("market_id", "winner_selection_id", "winner_name", "winner_odds",
                    "result_time"))
