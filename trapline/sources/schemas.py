"""Declared schemas of every landed table.

Nothing is inferred: market ids look numeric (``1.220004321``) and must stay
text, and start times arrive in several ISO 8601 spellings that are parsed
explicitly downstream.
"""

from pyspark.sql import types as T

EVENT_TYPES = T.StructType([
    T.StructField("type_id", T.StringType()),
    T.StructField("type_name", T.StringType()),
    T.StructField("list_pos", T.IntegerType()),
])

TRACKS = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("runup_index", T.DoubleType()),
    T.StructField("first_bend_tightness_index", T.DoubleType()),
    T.StructField("width_first_bend_index", T.DoubleType()),
])

RUN_SESSIONS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("dry_run", T.BooleanType()),
    T.StructField("scan_interval_minutes", T.IntegerType()),
    T.StructField("target_minutes_before_race", T.IntegerType()),
    T.StructField("system", T.StringType()),
    T.StructField("system_version", T.StringType()),
    T.StructField("runtime_version", T.StringType()),
    T.StructField("deployment_env", T.StringType()),
])

CATALOGUE_RUNNER = T.StructType([
    T.StructField("selectionId", T.LongType()),
    T.StructField("runnerName", T.StringType()),
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
])

MARKET_CATALOGUE = T.StructType([
    T.StructField("marketId", T.StringType()),
    T.StructField("marketName", T.StringType()),
    T.StructField("marketStartTime", T.StringType()),
    T.StructField("event", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("venue", T.StringType()),
        T.StructField("countryCode", T.StringType()),
    ])),
    T.StructField("runners", T.ArrayType(CATALOGUE_RUNNER)),
    T.StructField("eventTypeId", T.StringType()),
    T.StructField("marketType", T.StringType()),
    T.StructField("seen_time", T.TimestampType()),
])

PRICE = T.StructType([
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.DoubleType()),
])

BOOK_RUNNER = T.StructType([
    T.StructField("selectionId", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("ex", T.StructType([
        T.StructField("availableToBack", T.ArrayType(PRICE)),
    ])),
])

MARKET_BOOK = T.StructType([
    T.StructField("marketId", T.StringType()),
    T.StructField("snapshot_time", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("inplay", T.BooleanType()),
    T.StructField("runners", T.ArrayType(BOOK_RUNNER)),
    T.StructField("landed_time", T.TimestampType()),
])

PREDICTION_LOG = T.StructType([
    T.StructField("dump_name", T.StringType()),
    T.StructField("market_id", T.StringType()),
    T.StructField("selection_id", T.LongType()),
    T.StructField("win_probability", T.DoubleType()),
    T.StructField("win_probability_raw", T.DoubleType()),
    T.StructField("prediction_time", T.StringType()),
    T.StructField("system", T.StringType()),
    T.StructField("session_id", T.StringType()),
])

BET_LOG = T.StructType([
    T.StructField("dump_name", T.StringType()),
    T.StructField("bet_id", T.StringType()),
    T.StructField("market_id", T.StringType()),
    T.StructField("selection_id", T.LongType()),
    T.StructField("runner_name", T.StringType()),
    T.StructField("runner_odds", T.DoubleType()),
    T.StructField("stake", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("placed_time", T.StringType()),
    T.StructField("system", T.StringType()),
    T.StructField("strategy", T.StringType()),
    T.StructField("win_probability", T.DoubleType()),
    T.StructField("session_id", T.StringType()),
])

TABLES = {
    "event_types": EVENT_TYPES,
    "tracks": TRACKS,
    "run_sessions": RUN_SESSIONS,
    "market_catalogue": MARKET_CATALOGUE,
    "market_book": MARKET_BOOK,
    "prediction_log": PREDICTION_LOG,
    "bet_log": BET_LOG,
}
