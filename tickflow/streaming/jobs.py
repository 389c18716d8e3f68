"""Streaming jobs: continuous ingestion, topic tailing, live counts, the
latest-quote snapshot, connection rates, reject counts, de-duplication, the
continuous table loader and watermarked minute bars.

Stateful work that must never drop late data keeps its state in tables
(anti-joins against stored keys of the touched dates) rather than in
streaming state with a watermark; every micro-batch writes into partitions
named by its batch id, so a retried batch overwrites its own output.
"""

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow import schemas
from tickflow.config import BOOK_TOPIC, RATE_WINDOW_SECONDS, TRADE_TOPIC
from tickflow.functions.time import MICROS_PER_SECOND, floor_ts, utc_date, utc_ts
from tickflow.operators import frames as fr
from tickflow.operators import market, quality, records
from tickflow.plans import storage
from tickflow.plans import tables as tb
from tickflow.plans.feed import route_frames
from tickflow.plans.runtime import load_clock, new_run_dir, prepare_writes
from tickflow.sources.tables import read_symbols, spread, stream_dataset
from tickflow.streaming.runner import batch_writer, checkpoint_of, run_to_end

# ------------------------------------------------------------ frame journal

JOURNAL_COLUMNS = ["frame_id", "vendor", "kind", "shard", "recv_ts", "status", "accepted",
                   "reject_reason", "raw", "recv_date", "batch_id"]
# Declared, since a micro-batch without frames leaves no file to infer it from.
JOURNAL_SCHEMA = ("frame_id bigint, vendor string, kind string, shard string, recv_ts timestamp, status string, "
                  "accepted boolean, reject_reason string, raw string, recv_date date, batch_id bigint")


def journal_frames(spark: SparkSession, batch: DataFrame, batch_id: int, journal: str) -> DataFrame:
    """Add the batch's frames not seen in earlier batches to the frame
    journal (partitioned by receive date and batch id) and return them.
    Copies of a frame share its receive date, so only the touched dates of
    earlier batches are read."""
    classified = fr.classify(spread(batch)).withColumn(
        "accepted", F.when(F.col("status") == "frame", F.col("accepted")))
    rows = (classified.select(
        "frame_id", "vendor", "kind", "shard", "recv_ts", "status", "accepted", "reject_reason",
        F.when(F.col("accepted") == F.lit(False), F.col("raw")).alias("raw"),
        utc_date(F.col("recv_ts")).alias("recv_date"), F.lit(batch_id).alias("batch_id"))
        .dropDuplicates(["frame_id"]))
    rows = rows.checkpoint(eager=True)
    dates = storage.touched_values(rows, "recv_date")
    if storage.exists(spark, journal) and dates:
        seen = (spark.read.schema(JOURNAL_SCHEMA).parquet(journal).where(F.col("recv_date").isin(dates)
                                                  & (F.col("batch_id") < batch_id)).select("frame_id"))
        # Scan the journal against this batch's ids rather than shuffling it.
        known = seen.join(rows.select("frame_id"), "frame_id", "left_semi")
        rows = rows.join(known, "frame_id", "left_anti")
    (rows.select(*JOURNAL_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("recv_date", "batch_id").parquet(journal))
    return spark.read.schema(JOURNAL_SCHEMA).parquet(journal).where(F.col("batch_id") == batch_id)


def publish_frames(spark: SparkSession, batch: DataFrame, batch_id: int, run: str, kinds: dict,
                   kafka_options: dict = None) -> DataFrame:
    """Publish the accepted frames of a micro-batch that no earlier one held,
    each kind to its topic, and return their records.  The frame journal keeps
    the rejected ones.  Repeating a batch replaces its records."""
    fresh = journal_frames(spark, batch.where(F.col("kind").isin(list(kinds))), batch_id, os.path.join(run, "journal"))
    ids = fresh.where(F.col("accepted")).select("frame_id")
    frames = batch.join(ids, "frame_id", "left_semi").dropDuplicates(["frame_id"])
    columns = schemas.PUBLISHED_TABLE.fieldNames()
    routed = reduce(DataFrame.unionByName, [
        route_frames(fr.classify(frames.where(F.col("kind") == kind)), kind, topic).select(*columns) for kind, topic in kinds.items()])
    path = published_path(run)
    parts = storage.replace_batch(spark, routed, path, schemas.PUBLISHED_TABLE, "topic", str(batch_id))
    published = storage.read_parts(spark, path, schemas.PUBLISHED_TABLE, parts)
    if kafka_options:
        published.select("topic", "key", "value").write.format("kafka").options(**kafka_options).save()
    return published


def published_path(run: str) -> str:
    """Table of the records that a run published."""
    return os.path.join(run, "topics")


def ingest_stream_frames(spark: SparkSession, base_dir: str, enable_book: bool = False,
                         max_files_per_trigger: int = 0, run_dir: str = None,
                         kafka_options: dict = None) -> DataFrame:
    """Continuous ingestion: frames stream in, are decoded and normalized,
    published to the trade topic and, when enabled, the quote topic, and
    rejected frames are quarantined.  A frame repeated in a later
    micro-batch is published once.  Records always land in the run's topic
    table, and also in Kafka when ``kafka_options`` are given."""
    run = run_dir or new_run_dir(spark, "ingest-stream")
    kinds = {"trade": TRADE_TOPIC} | ({"book": BOOK_TOPIC} if enable_book else {})
    # Live totals per micro-batch, reported in the query progress.
    stream = stream_dataset(spark, base_dir, "frame_log", max_files_per_trigger).observe(
        "ingest_counters",
        F.count_if(F.col("status") == "frame").alias("frames_received"),
        F.count_if(F.col("status") == "disconnect").alias("connection_failures"))
    run_to_end(lambda: stream.writeStream.foreachBatch(
        batch_writer(lambda batch, i: publish_frames(spark, batch, i, run, kinds, kafka_options))), checkpoint_of(run, "ingest"))
    return storage.read_table(spark, published_path(run), schemas.PUBLISHED_TABLE).select("frame_id", "topic", "key", "value")


def stream_reject_counts(spark: SparkSession, base_dir: str,
                         max_files_per_trigger: int = 0, run_dir: str = None) -> DataFrame:
    """Running count of quarantined frames per kind, connection and reason.
    Rejected frames with their text stay in the journal as the quarantine."""
    run = run_dir or new_run_dir(spark, "rejects-stream")
    journal = os.path.join(run, "journal")
    stream = stream_dataset(spark, base_dir, "frame_log", max_files_per_trigger)
    run_to_end(lambda: stream.writeStream.foreachBatch(
        batch_writer(lambda b, i: journal_frames(spark, b, i, journal))), checkpoint_of(run, "rejects"))
    rows = spark.read.schema(JOURNAL_SCHEMA).parquet(journal) if storage.exists(spark, journal) else None
    if rows is None:
        return spark.createDataFrame([], "kind string, shard string, reject_reason string, rejected bigint")
    return (rows.where((F.col("status") == "frame") & ~F.col("accepted"))
            .groupBy("kind", "shard", "reject_reason").agg(F.count(F.lit(1)).alias("rejected")))


def stream_shard_rates(spark: SparkSession, base_dir: str, width_seconds: int = RATE_WINDOW_SECONDS,
                       max_files_per_trigger: int = 0, run_dir: str = None) -> DataFrame:
    """Per-connection rates over fixed windows, updated every micro-batch:
    each batch re-emits the windows its new frames touch, computed from the
    frame journal, so late frames are never dropped."""
    run = run_dir or new_run_dir(spark, "rates-stream")
    journal, emitted = os.path.join(run, "journal"), os.path.join(run, "rates")
    width_us = width_seconds * MICROS_PER_SECOND

    def update(batch: DataFrame, batch_id: int) -> None:
        fresh = journal_frames(spark, batch, batch_id, journal)
        touched = fresh.select("vendor", "shard", floor_ts(F.col("recv_ts"), width_us).alias("window_start"),
                               "recv_date").distinct()
        dates = storage.touched_values(touched, "recv_date")
        if not dates:
            return
        frames = (spark.read.schema(JOURNAL_SCHEMA).parquet(journal).where(F.col("recv_date").isin(dates))
                  .withColumn("window_start", floor_ts(F.col("recv_ts"), width_us))
                  .join(touched.drop("recv_date"), ["vendor", "shard", "window_start"], "left_semi"))
        from tickflow.operators import feed
        rates = feed.shard_rates(frames, width_seconds).withColumn("batch_id", F.lit(batch_id))
        (rates.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(emitted))

    stream = stream_dataset(spark, base_dir, "frame_log", max_files_per_trigger)
    run_to_end(lambda: stream.writeStream.foreachBatch(batch_writer(update)), checkpoint_of(run, "rates"))
    if not storage.exists(spark, emitted):
        return spark.createDataFrame([], "vendor string, shard string, window_start timestamp, "
                                         "received_per_s double, published_per_s double, failures_per_s double")
    return market.latest_by(spark.read.parquet(emitted), ["vendor", "shard", "window_start"], ["batch_id"],
                            ["received_per_s", "published_per_s", "failures_per_s"])


# -------------------------------------------------------------- topic log

def tail_topic_records(spark: SparkSession, base_dir: str, from_ts="2026-02-06T00:00:00Z",
                       topics=(TRADE_TOPIC, BOOK_TOPIC),
                       max_files_per_trigger: int = 0, run_dir: str = None) -> DataFrame:
    """Follow the topic log from ``from_ts``, decoding the selected topics
    into a file sink; the sink's commit log makes each record appear once."""
    run = run_dir or new_run_dir(spark, "tail")
    sink = os.path.join(run, "records")
    log = stream_dataset(spark, base_dir, "topic_log", max_files_per_trigger)
    selected = log.where(F.col("topic").isin(list(topics)) & (F.col("log_ts") >= utc_ts(from_ts)))
    decoded = records.decode_records(selected)
    run_to_end(lambda: decoded.writeStream.format("parquet").option("path", sink), checkpoint_of(run, "tail"))
    return spark.read.schema(decoded.schema).parquet(sink)


def stream_symbol_counts(spark: SparkSession, base_dir: str,
                         max_files_per_trigger: int = 0, run_dir: str = None) -> DataFrame:
    """Live message count per topic and key: a streaming aggregate in update
    mode whose changed counts are appended per trigger to a change log; the
    current count of a key is its latest logged value."""
    run = run_dir or new_run_dir(spark, "counts-stream")
    changes = os.path.join(run, "changes")
    log = stream_dataset(spark, base_dir, "topic_log", max_files_per_trigger)
    counts = log.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(changes))

    run_to_end(lambda: counts.writeStream.outputMode("update").foreachBatch(batch_writer(emit)),
               checkpoint_of(run, "counts"))
    if not storage.exists(spark, changes):
        return spark.createDataFrame([], "topic string, key binary, records bigint")
    return market.latest_by(spark.read.parquet(changes), ["topic", "key"], ["batch_id"], ["records"])


def _load_stream(spark: SparkSession, base_dir: str, label: str, trades: bool, quotes: bool,
                 bars: bool, snapshot: bool, max_files_per_trigger: int, run_dir: str = None):
    prepare_writes(spark)
    tables = tb.MarketTables(run_dir) if run_dir else tb.new_tables(spark, label)
    symbols = read_symbols(spark, base_dir)

    def load(batch: DataFrame, batch_id: int) -> None:
        tb.load_batch(spark, tables, spread(batch), symbols, load_clock(), str(batch_id), trades=trades,
                      quotes=quotes, bars=bars, snapshot=snapshot)

    log = stream_dataset(spark, base_dir, "topic_log", max_files_per_trigger)
    run_to_end(lambda: log.writeStream.foreachBatch(batch_writer(load)), checkpoint_of(tables.root, label))
    return tables


def stream_market_tables(spark: SparkSession, base_dir: str,
                         max_files_per_trigger: int = 0, run_dir: str = None) -> DataFrame:
    """Continuous loader of the raw tables, bars and snapshot from the topic
    log; returns the stored bars."""
    tables = _load_stream(spark, base_dir, "market-stream", True, True, True, True, max_files_per_trigger,
                          run_dir)
    return tb.read_bars(spark, tables)


def stream_dedup_ticks(spark: SparkSession, base_dir: str,
                       max_files_per_trigger: int = 0, run_dir: str = None) -> DataFrame:
    """Streaming de-duplication of valid trades on the table key; the stored
    table is the set of seen keys."""
    tables = _load_stream(spark, base_dir, "dedup-stream", True, False, False, False, max_files_per_trigger,
                          run_dir)
    return tb.read_trades(spark, tables).drop("ingest_ts")


def stream_latest_quotes(spark: SparkSession, base_dir: str,
                         max_files_per_trigger: int = 0, run_dir: str = None) -> DataFrame:
    """Latest best bid and ask per vendor and symbol kept current from the
    quote stream; an older late quote never replaces a newer one."""
    tables = _load_stream(spark, base_dir, "latest-stream", False, True, False, True, max_files_per_trigger,
                          run_dir)
    return tb.read_snapshot(spark, tables).select(
        "vendor", "symbol", "event_ts", "update_id", "bid_price", "bid_qty", "ask_price", "ask_qty")


def stream_minute_bars(spark: SparkSession, base_dir: str, lateness: str = "2 minutes",
                       max_files_per_trigger: int = 0, run_dir: str = None) -> DataFrame:
    """One-minute bars emitted once their minute closes under a lateness
    bound (append mode).  Duplicate trades count once; trades behind the
    watermark are left to the table loader, which has no watermark."""
    run = run_dir or new_run_dir(spark, "bars-stream")
    sink = os.path.join(run, "bars")
    log = stream_dataset(spark, base_dir, "topic_log", max_files_per_trigger)
    trades = quality.valid_trades(records.conform_trade_ticks(log, load_clock()), read_symbols(spark, base_dir))
    bars = (trades.withWatermark("event_ts", lateness)
            .dropDuplicatesWithinWatermark(quality.TRADE_KEY)
            .groupBy("vendor", "symbol", F.window("event_ts", "1 minute").alias("w"))
            .agg(*market.ohlcv())
            .select("vendor", "symbol", F.col("w.start").alias("bucket_minute"), *market.BAR_VALUES))
    run_to_end(lambda: bars.writeStream.outputMode("append").format("parquet").option("path", sink),
               checkpoint_of(run, "bars"))
    return spark.read.schema(bars.schema).parquet(sink)
