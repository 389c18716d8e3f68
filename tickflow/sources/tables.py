"""Batch and streaming readers with declared schemas.

A dataset named ``name`` lives at ``<base_dir>/<name>.parquet``: either a
single Parquet file or a directory of Parquet files.  Batch reads pass the
declared schema and then check that every declared column is present in the
files, so a renamed or missing column fails instead of reading as nulls.
Streaming reads watch the folder of the dataset.
"""

import os
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from tickflow import schemas

DATASETS = {
    "frame_log": schemas.FRAME_LOG,
    "topic_log": schemas.TOPIC_LOG,
    "frame_log_next": schemas.FRAME_LOG,
    "topic_log_next": schemas.TOPIC_LOG,
    "symbols": schemas.SYMBOLS,
    "exchange_listings": schemas.EXCHANGE_LISTINGS,
    "watchlists": schemas.WATCHLISTS,
    "quote_snapshot": schemas.QUOTE_SNAPSHOT,
    "bar_history": schemas.BAR_HISTORY,
}


def dataset_path(base_dir: str, name: str) -> str:
    """Location of dataset ``name`` in ``base_dir``."""
    return base_dir.rstrip("/") + "/" + name + ".parquet"


@lru_cache(maxsize=256)
def _file_columns(spark: SparkSession, path: str) -> frozenset:
    """Column names stored in the files at ``path`` (read from footers once
    per process and path)."""
    return frozenset(spark.read.parquet(path).schema.fieldNames())


def read_dataset(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read dataset ``name`` with its declared schema; fail when a declared
    column is missing from the files."""
    schema = DATASETS[name]
    path = dataset_path(base_dir, name)
    found = _file_columns(spark, path)
    missing = [f.name for f in schema.fields if f.name not in found]
    if missing:
        raise ValueError(f"{path} lacks declared columns {missing}")
    return spark.read.schema(schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows round-robin over the session's parallelism when the scan
    yields fewer splits than that.  JSON decoding is CPU-bound, and a log
    stored as a few large row groups would otherwise decode on a few cores;
    a large log already has many more splits than cores and is left as is."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def read_frame_log(spark: SparkSession, base_dir: str, name: str = "frame_log") -> DataFrame:
    """A captured frame log, spread over the cores when its scan is narrow."""
    return spread(read_dataset(spark, base_dir, name))


def read_topic_log(spark: SparkSession, base_dir: str, name: str = "topic_log") -> DataFrame:
    """A topic log, spread over the cores when its scan is narrow."""
    return spread(read_dataset(spark, base_dir, name))


def read_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """The symbol reference table."""
    return read_dataset(spark, base_dir, "symbols")


def read_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exchange listing snapshots."""
    return read_dataset(spark, base_dir, "exchange_listings")


def read_watchlists(spark: SparkSession, base_dir: str) -> DataFrame:
    """The subscription settings."""
    return read_dataset(spark, base_dir, "watchlists")


def read_quote_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest-quote snapshot stored by an earlier load."""
    return read_dataset(spark, base_dir, "quote_snapshot")


def read_bar_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The one-minute bars stored by an earlier load."""
    return read_dataset(spark, base_dir, "bar_history")


def stream_dataset(spark: SparkSession, base_dir: str, name: str,
                   max_files_per_trigger: int = 0) -> DataFrame:
    """Streaming read of dataset ``name`` with its declared schema.

    A dataset stored as one file is watched through its folder with a file
    name filter, since a file stream cannot take a single file as its path.
    One stored as a folder is named by a pattern: a stream that is restarted on
    another dataset looks up its last files, which a plain path would reject.
    """
    schema = DATASETS[name]
    path = dataset_path(base_dir, name)
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    # A missing dataset keeps its plain path, which the reader reports.
    if fs.exists(hpath):
        if fs.getFileStatus(hpath).isFile():
            reader = reader.option("pathGlobFilter", os.path.basename(path))
            path = os.path.dirname(path)
        else:
            path = dataset_path(base_dir, f"{{{name}}}")
    return reader.load(path)


def read_kafka_topics(spark: SparkSession, options: dict, streaming: bool = False) -> DataFrame:
    """Topic rows from Kafka in the topic-log shape.  ``options`` are Kafka
    source options such as kafka.bootstrap.servers, subscribe and
    startingOffsets ('earliest' to replay).  Needs the Kafka connector on the
    cluster's class path."""
    reader = spark.readStream if streaming else spark.read
    raw = reader.format("kafka").options(**options).load()
    return raw.select(
        "topic", raw["partition"].alias("log_partition"), raw["offset"].alias("log_offset"),
        raw["timestamp"].alias("log_ts"), "key", "value")
