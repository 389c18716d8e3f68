"""Run-level settings: the load clock and the shared storage folder."""

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession

from tickflow.functions.time import utc_ts


def load_clock(ingest_ts=None) -> Column:
    """One load-time literal for the whole run (``ingest_ts`` column)."""
    if ingest_ts is None:
        ingest_ts = datetime.now(timezone.utc)
    return utc_ts(ingest_ts)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, taken from ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor reaches.  Only
    a local-mode session without the setting gets a fresh folder of its own,
    which is then registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        configured = jdir.get() if jdir.isDefined() else None
    if configured:
        if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="tickflow-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    return os.path.join(shared_dir(spark), "runs", f"{label}-{uuid.uuid4().hex[:12]}")


def prepare_writes(spark: SparkSession) -> None:
    """Write Parquet timestamps as TIMESTAMP_MICROS so scans can prune on
    event-time statistics."""
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
