"""Streams that keep stored tables current while they run: a loader with a
source and trigger of the caller's choice, the whole path from captured frames
to tables, and live running counts.

All state is in stored tables.  A micro-batch that stopped halfway is repeated
by the next run and changes nothing twice.
"""

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow import schemas
from tickflow.config import BOOK_TOPIC, TRADE_TOPIC
from tickflow.functions.time import utc_date
from tickflow.operators.topics import key_counts, running_key_counts
from tickflow.plans import storage, tables as tb
from tickflow.plans.runtime import load_clock, new_run_dir, prepare_writes
from tickflow.sources.tables import read_symbols, spread, stream_dataset
from tickflow.streaming.jobs import publish_frames
from tickflow.streaming.runner import batch_writer, checkpoint_of, run_to_end

# ----------------------------------------------------------- running loader

def _account(spark: SparkSession, tables: tb.MarketTables, loaded: tb.Loaded) -> DataFrame:
    """Records of a load per delivery, topic and outcome.  A record counts as
    stored when the raw table names it as the origin of a tick, so a repeated
    batch gives the same account."""
    counts = []
    for topic, path, schema in ((TRADE_TOPIC, tables.trades, schemas.TRADES_TABLE), (BOOK_TOPIC, tables.quotes, schemas.BOOK_TABLE)):
        rows = loaded.staged[topic]
        dates = storage.touched_values(rows.where(F.col("reason").isNull()).select(utc_date(F.col("event_ts")).alias("day")), "day")
        origin = storage.read_table(spark, path, schema, dates).select("log_partition", "log_offset", F.lit("stored").alias("stored"))
        outcome = F.coalesce("reason", "stored", F.lit("duplicate")).alias("outcome")
        counts.append(rows.select("delivery", "log_partition", "log_offset", "reason").join(origin, ["log_partition", "log_offset"], "left")
                      .groupBy("delivery", outcome).agg(F.count(F.lit(1)).alias("records")).withColumn("topic", F.lit(topic)))
    return reduce(DataFrame.unionByName, counts)


def start_loader(spark: SparkSession, tables: tb.MarketTables, source: DataFrame, symbols: DataFrame,
                 trigger: dict = None) -> StreamingQuery:
    """Keep the stored tables current from a stream of topic records, until the
    caller stops the returned query.

    ``source`` has the columns of the topic log, for example from
    ``read_kafka_topics(..., streaming=True)``, and may have an integer
    ``delivery`` that its account is kept by.  ``trigger`` has the arguments of
    ``DataStreamWriter.trigger``; without it, a batch starts when the last one
    is done.  :func:`read_account` tells at any time what became of the records.
    """
    prepare_writes(spark)
    if "delivery" not in source.columns:
        source = source.withColumn("delivery", F.lit(0))

    def load(batch: DataFrame, batch_id: int) -> None:
        loaded = tb.load_batch(spark, tables, spread(batch), symbols, load_clock(), str(batch_id), carried=("delivery",))
        storage.replace_batch(spark, _account(spark, tables, loaded), account_path(tables), schemas.ACCOUNT_TABLE, "topic", str(batch_id))

    writer = source.writeStream.foreachBatch(batch_writer(load)).option("checkpointLocation", checkpoint_of(tables.root, "loader"))
    return (writer.trigger(**trigger) if trigger else writer).start()


def account_path(tables: tb.MarketTables) -> str:
    """Table of what became of the loaded records."""
    return os.path.join(tables.root, "account")


def read_account(spark: SparkSession, tables: tb.MarketTables) -> DataFrame:
    """Records per delivery, topic and outcome: stored, duplicate, or the
    reason for their quarantine."""
    rows = storage.read_table(spark, account_path(tables), schemas.ACCOUNT_TABLE)
    return rows.groupBy("delivery", "topic", "outcome").agg(F.sum("records").alias("records"))


# --------------------------------------------------------- frames to tables

def live_feed_load(spark: SparkSession, base_dir: str, max_files_per_trigger: int = 0, run_dir: str = None) -> DataFrame:
    """Captured frames to stored tables in one stream: each micro-batch
    publishes the records of its frames and loads them.  The first capture is
    followed by a stop, a restart and the next capture.  Returns all stored
    ticks; price and size of a quote are those of its bid."""
    prepare_writes(spark)
    run = run_dir or new_run_dir(spark, "live-feed")
    tables, symbols = tb.MarketTables(run), read_symbols(spark, base_dir)

    def load(batch: DataFrame, batch_id: int) -> None:
        published = publish_frames(spark, spread(batch), batch_id, run, {"trade": TRADE_TOPIC, "book": BOOK_TOPIC})
        # Frames arrive in the order in which they were received.
        log = published.select("topic", F.lit(0).alias("log_partition"), F.col("frame_id").alias("log_offset"),
                               F.col("recv_ts").alias("log_ts"), "key", "value")
        tb.load_batch(spark, tables, spread(log), symbols, load_clock(), str(batch_id))

    for capture in ("frame_log", "frame_log_next"):
        stream = stream_dataset(spark, base_dir, capture, max_files_per_trigger)
        run_to_end(lambda: stream.writeStream.foreachBatch(batch_writer(load)), checkpoint_of(run, "feed"), runs=1)
    trades = tb.read_trades(spark, tables).select(
        F.lit("trade").alias("kind"), "vendor", "symbol", "event_ts", F.col("trade_id").alias("tick_id"), "price", "qty")
    return trades.unionByName(tb.read_quotes(spark, tables).select(
        F.lit("book").alias("kind"), "vendor", "symbol", "event_ts", F.col("update_id").alias("tick_id"),
        F.col("bid_price").alias("price"), F.col("bid_qty").alias("qty")))


# ------------------------------------------------------------ running counts

def update_running_counts(spark: SparkSession, run: str, batch: DataFrame, batch_id: int, every: int) -> None:
    """Add the blocks of ``every`` records that a micro-batch finishes, going on
    from the stored counts per key.  These are replaced last, together with the
    number of the batch they include."""
    seen, emitted = os.path.join(run, "seen"), os.path.join(run, "counts")
    if storage.notes(spark, seen).get("batch", -1) >= batch_id:
        return
    before = storage.read_table(spark, seen, schemas.KEY_COUNTS_TABLE)
    # Topics are few: with a file open for each, the many counts need no sort.
    batch.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", "8")
    blocks = running_key_counts(batch, every, before)
    storage.replace_batch(spark, blocks, emitted, schemas.RUNNING_COUNTS_TABLE, "topic", str(batch_id))
    totals = before.unionByName(key_counts(batch)).groupBy("topic", "key").agg(F.sum("records").alias("records"))
    storage.replace_table(spark, totals, seen, schemas.KEY_COUNTS_TABLE, batch=batch_id)


def live_running_counts(spark: SparkSession, base_dir: str, every: int = 50, max_files_per_trigger: int = 0,
                        run_dir: str = None) -> DataFrame:
    """While records stream in, the count of each key after every ``every``-th
    record of a topic.  The first log is followed by a stop, a restart and the
    next log, which goes on with the open block.  Records of different
    micro-batches count in the order of these."""
    prepare_writes(spark)
    run = run_dir or new_run_dir(spark, "live-counts")
    for name in ("topic_log", "topic_log_next"):
        stream = stream_dataset(spark, base_dir, name, max_files_per_trigger)
        run_to_end(lambda: stream.writeStream.foreachBatch(
            batch_writer(lambda batch, i: update_running_counts(spark, run, batch, i, every))), checkpoint_of(run, "counts"), runs=1)
    return storage.read_table(spark, os.path.join(run, "counts"), schemas.RUNNING_COUNTS_TABLE).select(
        "topic", "records_seen", "key", "count")
