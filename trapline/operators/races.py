"""Race-level operators: headers, grades, distances, traps, calendars,
sport and country filters and the track dimension.

Each takes and returns DataFrames.  The catalogue is small next to the price
book (about 1.6 rows per market), and every per-market pick here is a hash
aggregate, so no market's repeats are ever gathered in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapline.config import DEFAULT_CONFIG, StrategyConfig
from trapline.functions import parsing

HEADER_COLUMNS = ["market_id", "market_name", "event_name", "venue", "country_code",
                  "race_time", "num_runners", "status", "fetch_time"]


def latest_catalogue(rows: DataFrame) -> DataFrame:
    """The latest catalogue scan of each market (greatest seen_time), runners
    included.  ``rows`` are typed catalogue rows, repeats allowed."""
    cols = [c for c in rows.columns if c != "market_id"]
    agg = rows.groupBy("market_id").agg(
        F.max_by(F.struct(*cols), F.col("seen_time")).alias("c"))
    return agg.select("market_id", *[F.col(f"c.{c}").alias(c) for c in cols])


def latest_status(book_keys: DataFrame) -> DataFrame:
    """Market status of each market's latest snapshot."""
    return book_keys.groupBy("market_id").agg(
        F.max_by("market_status", "snapshot_time").alias("status"))


def race_header(latest: DataFrame, status: DataFrame) -> DataFrame:
    """One flat header per market: defaults only for NULLs, status from the
    latest price snapshot or 'UNKNOWN'."""
    return latest.join(status, "market_id", "left").select(
        "market_id",
        F.coalesce("market_name", F.lit("")).alias("market_name"),
        "event_name",
        F.coalesce("venue", F.lit("Unknown")).alias("venue"),
        F.coalesce("country_code", F.lit("GB")).alias("country_code"),
        "race_time", "num_runners",
        F.coalesce("status", F.lit("UNKNOWN")).alias("status"),
        F.col("seen_time").alias("fetch_time"),
    )


def extract_distance(header: DataFrame) -> DataFrame:
    return header.select("market_id", "market_name",
                         parsing.extract_distance(F.col("market_name")).alias("distance"))


def classify_grade(header: DataFrame) -> DataFrame:
    return header.select("market_id", parsing.classify_grade(
        F.col("market_name"), F.col("event_name")).alias("race_grade"))


def race_calendar(header: DataFrame) -> DataFrame:
    """UTC date, hour, weekday (Monday 0) and weekend flag of each start."""
    rt = F.col("race_time")
    dow = F.weekday(rt)
    return header.select(
        "market_id", "race_time",
        F.to_date(rt).alias("race_date"),
        F.hour(rt).alias("race_hour"),
        dow.alias("race_day_of_week"),
        (dow >= 5).alias("is_weekend"),
    )


def race_facts(header: DataFrame) -> DataFrame:
    """Header plus grade, distance and calendar: the race attributes every
    downstream operator reads, computed in one projection."""
    rt = F.col("race_time")
    return header.select(
        "*",
        parsing.extract_distance(F.col("market_name")).alias("distance"),
        parsing.classify_grade(F.col("market_name"), F.col("event_name")).alias("race_grade"),
        F.to_date(rt).alias("race_date"),
        F.hour(rt).alias("race_hour"),
        F.weekday(rt).alias("race_day_of_week"),
        (F.weekday(rt) >= 5).alias("is_weekend"),
    )


def resolve_trap(latest: DataFrame) -> DataFrame:
    """One row per runner of each market's latest catalogue scan, with its
    1-based position, trap and clean name."""
    r = latest.select("market_id", F.posexplode("runners").alias("pos0", "r"))
    trap, name = parsing.resolve_trap(F.col("r.metadata"), F.col("r.runnerName"))
    return r.select(
        "market_id",
        F.col("r.selectionId").alias("selection_id"),
        (F.col("pos0") + 1).cast("int").alias("runner_pos"),
        trap.alias("trap"),
        name.alias("runner_name"),
    )


def flatten_runners(runners: DataFrame, header: DataFrame,
                    config: StrategyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every catalogue runner with its race's venue, start and field size."""
    return runners.join(header.select("market_id", "venue", "race_time", "num_runners"),
                        "market_id").select(
        "market_id", "runner_pos", "selection_id", "runner_name", "trap",
        "venue", "race_time", "num_runners", F.lit(config.system).alias("system"))


def racing_type(event_types: DataFrame) -> DataFrame:
    """The greyhound racing event type: the first listed name containing
    'Greyhound'.  At most one row, from a fixed dimension table."""
    return (event_types.filter(F.col("type_name").contains("Greyhound"))
            .agg(F.min_by("type_id", "list_pos").alias("event_type_id"))
            .filter(F.col("event_type_id").isNotNull()))


def sport_markets(latest: DataFrame, event_types: DataFrame) -> DataFrame:
    """Markets whose latest scan has the racing event type.  The type is one
    row, so it is broadcast."""
    return latest.join(F.broadcast(racing_type(event_types)), "event_type_id",
                       "left_semi").select("market_id", "event_type_id")


def track_lookup(header: DataFrame, tracks: DataFrame) -> DataFrame:
    """Track geometry by venue name with spaces removed; exact otherwise.

    The track table is a fixed dimension of a few dozen rows: broadcast."""
    t = tracks.select("track_name", "track_id", "runup_index",
                      "first_bend_tightness_index", "width_first_bend_index")
    h = header.select("market_id", "venue", parsing.venue_key(F.col("venue")).alias("track_name"))
    return h.join(F.broadcast(t), "track_name", "left").select(
        "market_id", "venue", "track_id", "runup_index",
        "first_bend_tightness_index", "width_first_bend_index")


def upcoming_races(header: DataFrame, latest: DataFrame, event_types: DataFrame,
                   as_of: dt.datetime, hours: float = 24,
                   countries=("GB",), limit: int | None = None) -> DataFrame:
    """Greyhound WIN races in the given countries starting within
    ``[as_of, as_of + hours]``; NULL start times never qualify."""
    win = sport_markets(latest.filter(F.col("market_type") == "WIN"), event_types)
    start = F.lit(as_of).cast("timestamp")
    end = start + F.make_dt_interval(secs=F.lit(float(hours) * 3600.0))
    out = header.join(win.select("market_id"), "market_id", "left_semi").filter(
        F.col("country_code").isin(list(countries))
        & F.col("race_time").between(start, end)
    ).select("market_id", "market_name", "venue", "country_code", "race_time", "num_runners")
    if limit is not None:
        out = out.orderBy("race_time", "market_id").limit(limit)
    return out
