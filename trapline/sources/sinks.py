"""Writers: quarantines, JSON Lines and CSV logs, and versioned tables.

Tables are never rewritten in place.  A change writes each table to a new
version folder, then appends one manifest row naming the versions; readers
follow the newest manifest row, so tables changed together appear together,
and a rerun that finds nothing new publishes identical content.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from trapline.session import output_root


def is_missing_path(e: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written there yet."""
    return e.getCondition() == "PATH_NOT_FOUND"


def write_quarantine(spark: SparkSession, source_folder: str, name: str, rows: DataFrame) -> str:
    """Write offending rows of one rule to ``.../quarantine/{name}`` (replacing
    the previous quarantine of that rule over the same input)."""
    path = f"{output_root(spark, source_folder, 'quarantine')}/{name}"
    rows.write.mode("overwrite").parquet(path)
    return path


# Timestamps keep their microseconds in text logs (Spark's default text format
# stops at milliseconds).
TEXT_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_json_lines(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("timestampFormat", TEXT_TIMESTAMP).json(path)


def read_json_lines(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", TEXT_TIMESTAMP).json(path)


# CSV keeps spaces around values (runner names can end in spaces), and a header.
CSV_OPTIONS = {"header": "true", "timestampFormat": TEXT_TIMESTAMP,
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict,
               mode: str = "append", batch_size: int = 10000) -> None:
    """Append a table to a relational database through the user's own JDBC
    driver (on the cluster's class path).  Each partition writes in batches
    over its own connection; merge rules (first write wins) are applied
    before, with ``first_write_wins`` against the rows already there."""
    df.write.mode(mode).option("batchsize", batch_size).jdbc(url, table, properties=properties)


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableSet:
    """A folder of tables that change together.

    ``read(name)`` returns the published version of a table or None;
    ``publish({name: df})`` writes new versions and commits them with one
    manifest row.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("version string, name string, path string").json(
                f"{self.root}/_manifest")
        except AnalysisException as e:
            if not is_missing_path(e):
                raise
            return None

    def current_paths(self) -> dict:
        m = self._manifest()
        if m is None:
            return {}
        latest = m.agg(F.max("version").alias("v"))
        # The manifest holds a handful of rows per commit; this reads one commit.
        rows = m.join(latest, m.version == latest.v).select("name", "path").collect()
        return {r["name"]: r["path"] for r in rows}

    def read(self, name: str) -> DataFrame | None:
        p = self.current_paths().get(name)
        return self.spark.read.parquet(p) if p else None

    def publish(self, tables: dict) -> dict:
        version = _new_version()
        paths = dict(self.current_paths())
        for name, df in tables.items():
            path = f"{self.root}/{name}/v={version}"
            df.write.mode("errorifexists").parquet(path)
            paths[name] = path
        rows = [(version, n, p) for n, p in sorted(paths.items())]
        self.spark.createDataFrame(rows, "version string, name string, path string") \
            .coalesce(1).write.mode("append").json(f"{self.root}/_manifest")
        return paths


def first_write_wins(new: DataFrame, existing: DataFrame | None, keys: list) -> DataFrame:
    """Rows of ``existing`` plus the rows of ``new`` whose key it lacks.

    Within ``new`` one row per key is kept; an anti-join on the key then
    leaves existing rows untouched, so replaying a batch changes nothing.
    """
    fresh = new.dropDuplicates(keys)
    if existing is None:
        return fresh
    return existing.unionByName(fresh.join(existing.select(*keys), keys, "left_anti"))
