"""Readers for the landed feed and the betting system's logs.

Every reader applies a declared schema (no inference) and returns typed,
flat rows.  Exact repeats that the feed lands twice are collapsed with
aggregations, which combine map-side before they shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trapline.functions.parsing import iso_instant, naive_utc, nan_to_null
from trapline.functions.skew import salted_join
from trapline.sources import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table, ``{folder}/{name}.parquet``, with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{folder}/{name}.parquet")


def catalogue_rows(raw: DataFrame) -> DataFrame:
    """Typed catalogue rows (one per landed row, repeats not yet collapsed).

    Keeps the runners array for the runner-level operators; ``race_time`` is
    the start time parsed as an ISO 8601 instant, NULL when unparseable.
    """
    return raw.select(
        F.col("marketId").alias("market_id"),
        "seen_time",
        F.col("marketName").alias("market_name"),
        F.col("event.name").alias("event_name"),
        F.col("event.venue").alias("venue"),
        F.col("event.countryCode").alias("country_code"),
        F.col("marketStartTime").alias("start_text"),
        iso_instant(F.col("marketStartTime")).alias("race_time"),
        F.size("runners").cast("int").alias("num_runners"),
        F.col("eventTypeId").alias("event_type_id"),
        F.col("marketType").alias("market_type"),
        "runners",
    )


CATALOGUE_COLUMNS = ["market_id", "seen_time", "market_name", "event_name", "venue",
                     "country_code", "start_text", "race_time", "num_runners",
                     "event_type_id", "market_type"]


def read_catalogue(rows: DataFrame) -> DataFrame:
    """One row per (market_id, seen_time); exact repeats collapse."""
    flat = rows.select(*CATALOGUE_COLUMNS)
    return flat.groupBy("market_id", "seen_time").agg(
        *[F.any_value(c).alias(c) for c in CATALOGUE_COLUMNS[2:]]
    ).select(*CATALOGUE_COLUMNS)


def unparsed_start_times(catalogue: DataFrame) -> DataFrame:
    """Catalogue rows whose start time is missing or not an ISO instant."""
    return catalogue.filter(F.col("race_time").isNull())


def book_keys(raw_book: DataFrame) -> DataFrame:
    """Snapshot-level columns only: the nested runners are never read here,
    so the Parquet scan prunes them."""
    return raw_book.select(
        F.col("marketId").alias("market_id"),
        "snapshot_time",
        F.col("status").alias("market_status"),
        "inplay",
        "landed_time",
    )


def first_per_selection(entries: Column) -> Column:
    """A snapshot's runner entries without later listings of a selection (a
    snapshot lists at most a handful of runners)."""
    return F.filter(entries, lambda x, i: F.forall(
        F.slice(entries, 1, i), lambda y: ~y["selection_id"].eqNullSafe(x["selection_id"])))


def book_entries(runners: Column) -> Column:
    """A snapshot's runner entries in book order, with each price ladder reduced
    to its best price and depth."""
    return F.transform(runners, lambda r, i: F.struct(
        (i + 1).cast("int").alias("book_pos"), r["selectionId"].alias("selection_id"),
        r["status"].alias("runner_status"), F.get(r["ex"]["availableToBack"], F.lit(0))["price"].alias("best_back"),
        F.coalesce(F.size(r["ex"]["availableToBack"]), F.lit(0)).cast("int").alias("ladder_depth")))


def read_market_book(raw_book: DataFrame) -> DataFrame:
    """One row per runner entry per distinct snapshot.

    Repeats of a snapshot collapse before its runners are exploded, so one row
    per snapshot moves, with each price ladder reduced to its best price and
    depth.  The key includes the snapshot time, so a market polled far more
    often than others does not skew it.  Snapshots are dealt out before they are
    grouped: few repeat, and grouping first would sort each input file whole.
    """
    snapshot = F.struct("landed_time", F.col("status").alias("market_status"), "inplay", book_entries(F.col("runners")).alias("runners"))
    landed_first = F.struct(F.col("landed_time").isNull(), "landed_time")
    first = raw_book.select(F.col("marketId").alias("market_id"), "snapshot_time", landed_first.alias("landed"), snapshot.alias("s")) \
        .repartition("market_id", "snapshot_time").groupBy("market_id", "snapshot_time").agg(F.min_by("s", "landed").alias("s"))
    return first.select("market_id", "snapshot_time", "s.landed_time", "s.market_status", "s.inplay",
                        F.explode(first_per_selection(F.col("s.runners"))).alias("r")) \
        .select("market_id", "snapshot_time", "r.selection_id", "landed_time", "market_status", "inplay",
                "r.book_pos", "r.runner_status", "r.best_back", "r.ladder_depth")


def prediction_rows(raw: DataFrame) -> DataFrame:
    """Typed prediction log rows: UTC prediction time, NaN read as NULL."""
    return raw.select(
        "dump_name", "market_id", "selection_id", "session_id", "system",
        nan_to_null(F.col("win_probability")).alias("win_probability"),
        nan_to_null(F.col("win_probability_raw")).alias("win_probability_raw"),
        naive_utc(F.col("prediction_time")).alias("prediction_time"),
    )


_PREDICTION_VALUES = ["session_id", "win_probability", "win_probability_raw",
                      "prediction_time", "dump_name"]


def _pick_by_dump(rows: DataFrame, latest: bool) -> DataFrame:
    pick = F.max_by if latest else F.min_by
    agg = rows.groupBy("market_id", "selection_id").agg(
        pick(F.struct(*_PREDICTION_VALUES), F.col("dump_name")).alias("p"))
    return agg.select("market_id", "selection_id", *[f"p.{c}" for c in _PREDICTION_VALUES])


def ingest_prediction_logs(rows: DataFrame) -> DataFrame:
    """Latest version of each runner's prediction across cumulative dumps.

    Dumps of a session sort in time order by name, so the greatest dump name
    holds the latest score.  A hash aggregate, not a window: a runner
    repeated in thousands of dumps is combined map-side.
    """
    return _pick_by_dump(rows, latest=True)


def first_write_predictions(rows: DataFrame) -> DataFrame:
    """The first written version of each runner's prediction."""
    return _pick_by_dump(rows, latest=False)


def ingest_bet_logs(raw: DataFrame) -> DataFrame:
    """Each session's last cumulative bet dump, which holds all its bets.

    The per-session maximum is one row per session, joined back with a
    salted semi-join, so a session whose last dump holds most bets is spread
    over many tasks.
    """
    last = raw.groupBy("session_id").agg(F.max("dump_name").alias("dump_name"))
    kept = salted_join(raw, last, ["session_id", "dump_name"], "left_semi",
                       F.concat_ws("|", "bet_id", "market_id", "placed_time"))
    return kept.select(
        "session_id", "dump_name", "bet_id", "market_id", "selection_id",
        nan_to_null(F.col("runner_odds")).alias("runner_odds"),
        "stake", "status",
        naive_utc(F.col("placed_time")).alias("placed_time"),
        nan_to_null(F.col("win_probability")).alias("win_probability"),
    )
