"""The price history: every snapshot once, kept in folders by day.

A load reads only landed files that it has not loaded before, and compares the
snapshots in them with the stored ones of the same days.  New snapshots become
further files of their day.  No stored file is ever rewritten, so days without
new snapshots keep their files as they are, and the cost of a load follows what
has landed since the last one.

The list of loaded files is written last.  A load that is cut short is repeated
by the next one, which finds the snapshots that were already written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from trapline.sources.landing import book_entries, first_per_selection
from trapline.sources.sinks import is_missing_path

KEYS = ["snapshot_date", "market_id", "snapshot_time"]
STORED = ("market_id string, snapshot_time timestamp, landed_time timestamp, market_status string, inplay boolean, "
          "runners array<struct<book_pos:int,selection_id:bigint,runner_status:string,best_back:double,ladder_depth:int>>, "
          "runner_rows int, priced_rows int, snapshot_date date")


class PriceHistory:
    """The store under ``root``; several loads must not run at once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException as e:
            if not is_missing_path(e):
                raise
            return self.spark.createDataFrame([], schema)

    def snapshots(self) -> DataFrame:
        """All stored snapshots, with their runner entries and how many of these
        there are (``runner_rows``) and have a price (``priced_rows``).  A filter
        on ``snapshot_date`` reads only the folders of those days."""
        return self._read("snapshots", STORED)

    def load(self, book: DataFrame) -> None:
        """Add the snapshots of landed price book files that are not yet stored.

        A file counts as loaded by its path, size and time of change.  Of several
        rows of a snapshot in one load, the first landed is kept.  Rows without
        a snapshot time are passed over.
        """
        file = ["file_path", "file_size", "file_modification_time"]
        files = book.select(*[F.col(f"_metadata.{c}").alias(c) for c in file]).distinct() \
            .join(self._read("loaded_files", "file_path string, file_size bigint, file_modification_time timestamp"),
                  file, "left_anti")
        # One row per landed file that is new since the last load.
        new = files.collect()
        if not new:
            return
        rows = book.where(F.col("_metadata.file_path").isin([f["file_path"] for f in new]) & F.col("snapshot_time").isNotNull()) \
            .withColumn("snapshot_date", F.to_date("snapshot_time"))
        days = [r[0] for r in rows.select("snapshot_date").distinct().collect()]
        entries = first_per_selection(book_entries(F.col("runners")))
        slim = rows.select("snapshot_date", F.col("marketId").alias("market_id"), "snapshot_time", F.struct(
            "landed_time", F.col("status").alias("market_status"), "inplay", entries.alias("runners")).alias("s"))
        stored = self.snapshots().where(F.col("snapshot_date").isin(days)).select(*KEYS)
        first_landed = F.struct(F.col("s.landed_time").isNull(), "s.landed_time")
        fresh = slim.join(stored, KEYS, "left_anti").groupBy(*KEYS).agg(F.min_by("s", first_landed).alias("s")) \
            .select(*KEYS, "s.*") \
            .withColumn("runner_rows", F.greatest(F.size("runners"), F.lit(0))) \
            .withColumn("priced_rows", F.greatest(F.size(F.filter("runners", lambda r: r["best_back"].isNotNull())), F.lit(0)))
        # Even files per day, whatever share of the snapshots a day has.
        fresh.hint("rebalance", "snapshot_date").write.mode("append").partitionBy("snapshot_date") \
            .parquet(f"{self.root}/snapshots")
        self.spark.createDataFrame(new, files.schema).coalesce(1).write.mode("append").parquet(f"{self.root}/loaded_files")

    def days(self, late_minutes: int = 2) -> DataFrame:
        """What each day holds: snapshots, markets, snapshots that landed more than
        ``late_minutes`` after they were taken, runner entries and those priced.

        Counts are added up per market first, so that a market polled all day
        is one row per task when markets are counted."""
        late = F.col("landed_time") > F.col("snapshot_time") + F.make_dt_interval(mins=F.lit(late_minutes))
        markets = self.snapshots().groupBy("snapshot_date", "market_id").agg(
            F.count("*").alias("snapshots"), F.count_if(late).alias("late_snapshots"),
            F.sum("runner_rows").alias("runner_rows"), F.sum("priced_rows").alias("priced_rows"))
        return markets.groupBy("snapshot_date").agg(
            F.sum("snapshots").alias("snapshots"), F.count("*").alias("markets"),
            *[F.sum(c).alias(c) for c in ("late_snapshots", "runner_rows", "priced_rows")])
