"""Session construction and the shared output folder.

All written tables, quarantines, stream checkpoints and lineage cuts live
under the folder the cluster names in ``spark.checkpoint.dir``.  Only when
that setting is absent (a laptop or a test) do we create a private folder and
register it as the checkpoint directory.
"""

from __future__ import annotations

import hashlib
import re
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "trapline",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the plans rely on.

    UTC session time zone (all feed times are UTC), adaptive execution with
    partition coalescing and skew-join splitting (one abandoned market holds
    a large share of price snapshots), Arrow for the few pandas paths, and no
    web UI.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for tables and checkpoints.

    Read from the session's ``spark.checkpoint.dir``.  When that is unset on a
    local master, make a private folder and set it, so later calls agree; on a
    cluster, whose executors could not share such a folder, raise an error.
    """
    sc = spark.sparkContext
    d = (spark.conf.get("spark.checkpoint.dir", None)
         or sc.getConf().get("spark.checkpoint.dir", None)
         or sc.getCheckpointDir())
    if not d:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        d = tempfile.mkdtemp(prefix="trapline-")
        spark.conf.set("spark.checkpoint.dir", d)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def output_root(spark: SparkSession, source_dir: str, job: str) -> str:
    """Folder for one job's outputs over one input folder, under shared_dir.

    It depends on the input's path alone: stores, first writes and stream
    progress stay in place as the landed tables grow."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/trapline/{tag}/{job}"
