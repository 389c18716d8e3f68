"""Load jobs that keep the stored market tables current.

A load batch of topic records is conformed, checked and reference-checked;
rejected records go to a quarantine table with their reasons.  Valid trades
and quotes are de-duplicated within the batch and appended only when their
key is new, so replaying a batch adds nothing.  The minutes the batch's
valid trades touch are recomputed from the stored trades (taken before
known keys are dropped, so a retried batch repairs stale bars), and the
batch's quotes are merged into the stored latest quotes.
"""

import os
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow import schemas
from tickflow.config import BOOK_TOPIC, RETENTION_HOURS, TRADE_TOPIC
from tickflow.functions.time import MICROS_PER_MINUTE, floor_ts, utc_date, utc_ts
from tickflow.operators import market, quality, records
from tickflow.plans import storage
from tickflow.plans.runtime import load_clock, new_run_dir, prepare_writes
from tickflow.sources.tables import (read_bar_history, read_quote_snapshot, read_symbols,
                                     read_topic_log)

# Order of rows within the files of a date.
TICK_ORDER = ["symbol", "event_ts"]
BAR_ORDER = ["symbol", "bucket_minute"]


@dataclass(frozen=True)
class MarketTables:
    """Folders of the stored tables under one root."""

    root: str

    @property
    def trades(self) -> str:
        return os.path.join(self.root, "trades_raw")

    @property
    def quotes(self) -> str:
        return os.path.join(self.root, "book_ticker_raw")

    @property
    def bars(self) -> str:
        return os.path.join(self.root, "trades_1m_bar")

    @property
    def snapshots(self) -> str:
        return os.path.join(self.root, "book_ticker_latest")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "quarantine")


def new_tables(spark: SparkSession, label: str) -> MarketTables:
    """Stored tables under a new run folder of the shared folder."""
    prepare_writes(spark)
    return MarketTables(new_run_dir(spark, label))


# ---------------------------------------------------------------- staging

def stage_records(conformed: DataFrame, violations, symbols: DataFrame, expired: Column = None) -> DataFrame:
    """Rows of one topic, undecodable ones included, with ``violations``
    and their first quarantine ``reason`` (null when valid); only rejected
    ones keep ``key`` and ``value``.  Materialized once in the shared folder,
    since both the quarantine and the tables read it.  Ticks that are
    ``expired`` on arrival are rejected: their minute's other trades may be
    gone, so its bar must stay as it is."""
    flagged = quality.with_reference_flags(conformed.withColumn("violations", violations), symbols)
    reason = (F.when(~F.col("decodable"), F.lit("undecodable"))
              .when(F.size("violations") > 0, F.lit("violation"))
              .when(F.col("missing_vendor") | F.col("missing_symbol"), F.lit("unknown_reference"))
              .when(F.lit(False) if expired is None else expired, F.lit("expired")))
    staged = flagged.withColumn("reason", reason)
    for column in {"key", "value"} & set(staged.columns):
        staged = staged.withColumn(column, F.when(F.col("reason").isNotNull(), F.col(column)))
    return staged.checkpoint(eager=True)


def _rejected(staged: DataFrame, topic: str) -> DataFrame:
    return (staged.where(F.col("reason").isNotNull())
            .withColumn("topic", F.lit(topic))
            .withColumn("violations", F.when(F.col("decodable"), F.col("violations")))
            .select(*schemas.QUARANTINE_TABLE.fieldNames()))


def _valid_ticks(staged: DataFrame, key: list, schema) -> DataFrame:
    """One row per table key, the earliest arrival winning."""
    valid = staged.where(F.col("reason").isNull())
    cols = [c for c in schema.fieldNames() if c != "event_date"] + ["log_ts"]
    return (quality.earliest_per_key(valid, key, quality.ARRIVAL, cols)
            .withColumn("event_date", utc_date(F.col("event_ts"))).checkpoint(eager=True))


# ------------------------------------------------------------------ tables

def refresh_bars(spark: SparkSession, tables: MarketTables, touched: DataFrame) -> None:
    """Recompute the bars of the touched (vendor, symbol, bucket_minute)
    from the stored trades and rewrite only the dates holding them,
    carrying forward the other bars of those dates."""
    touched = touched.select("vendor", "symbol", "bucket_minute").distinct().withColumn(
        "bar_date", utc_date(F.col("bucket_minute")))
    dates = storage.touched_values(touched, "bar_date")
    if not dates:
        return
    trades = (storage.read_table(spark, tables.trades, schemas.TRADES_TABLE, dates)
              .withColumn("bucket_minute", floor_ts(F.col("event_ts"), MICROS_PER_MINUTE)))
    fresh = market.minute_bars(trades.join(touched, ["vendor", "symbol", "bucket_minute"], "left_semi"))
    kept = (storage.read_table(spark, tables.bars, schemas.BARS_TABLE, dates)
            .join(touched, ["vendor", "symbol", "bucket_minute"], "left_anti"))
    rows = fresh.withColumn("bar_date", utc_date(F.col("bucket_minute"))).select(
        *schemas.BARS_TABLE.fieldNames()).unionByName(kept)
    # Range partitioning reads its input twice.
    storage.replace_values(spark, rows.checkpoint(eager=True), tables.bars, schemas.BARS_TABLE, "bar_date", dates, BAR_ORDER)


def merge_snapshot(snapshot: DataFrame, quotes: DataFrame, ingest_ts) -> DataFrame:
    """Upsert: per (vendor, symbol) the row with the greatest (event_ts,
    update_id); on a tie the stored row stays.  ``quotes`` are valid quotes;
    new rows take ``ingest_ts``."""
    fields = schemas.LATEST_TABLE.fieldNames()
    stored = snapshot.select(*fields, F.lit(1).alias("_stored"))
    fresh = market.latest_quotes(quotes).withColumn("ingest_ts", ingest_ts).select(
        *fields, F.lit(0).alias("_stored"))
    return market.latest_by(stored.unionByName(fresh), ["vendor", "symbol"],
                            ["event_ts", "update_id", "_stored"],
                            [f for f in fields if f not in ("vendor", "symbol")]).select(*fields)


def update_snapshot(spark: SparkSession, tables: MarketTables, quotes: DataFrame, clock) -> None:
    """Merge valid quotes into the stored latest quotes."""
    merged = merge_snapshot(read_snapshot(spark, tables), quotes, clock)
    storage.replace_table(spark, merged, tables.snapshots, schemas.LATEST_TABLE)


@dataclass(frozen=True)
class Loaded:
    """What a load made of each topic's records: all of them with their
    ``reason`` (null when valid), and the parts of the raw tables it added."""

    staged: dict
    parts: dict


def load_batch(spark: SparkSession, tables: MarketTables, log: DataFrame, symbols: DataFrame,
               clock, batch: str, trades: bool = True, quotes: bool = True, bars: bool = True,
               snapshot: bool = True, carried: tuple = (), settles: Callable = None) -> Loaded:
    """Load one batch of topic records into the stored tables.

    Repeating a batch, also one that stopped halfway, adds nothing: known keys
    stay as they are, bars and latest quotes are computed anew, and the
    batch's rejected records, written last, replace those of its earlier try
    and the quarantined parts that it ``settles``.
    """
    carried = ("key", "value", *carried)
    staged, parts, rejected = {}, {}, []
    if trades:
        closed = F.timestamp_micros(F.lit(expired_until(spark, tables.trades)))
        expired = floor_ts(F.col("event_ts"), MICROS_PER_MINUTE) <= closed
        rows = stage_records(records.conform_trade_ticks(log, clock, keep_undecodable=True, carried=carried),
                             quality.trade_violations(), symbols, expired)
        valid = _valid_ticks(rows, quality.TRADE_KEY, schemas.TRADES_TABLE)
        parts[TRADE_TOPIC] = storage.append_new_keys(spark, valid, tables.trades, schemas.TRADES_TABLE,
                                                     quality.TRADE_KEY, "event_date", TICK_ORDER)
        if bars:
            refresh_bars(spark, tables, valid.withColumn("bucket_minute", floor_ts(F.col("event_ts"), MICROS_PER_MINUTE)))
        staged[TRADE_TOPIC] = rows
        rejected.append(_rejected(rows, TRADE_TOPIC))
    if quotes:
        expired = F.col("event_ts") <= F.timestamp_micros(F.lit(expired_until(spark, tables.quotes)))
        quotes_in = records.conform_book_ticks(log, clock, keep_undecodable=True, carried=carried)
        rows = stage_records(quotes_in.withColumn("untimed", F.lit(False)),
                             quality.book_violations(), symbols, expired)
        valid = _valid_ticks(rows, quality.BOOK_KEY, schemas.BOOK_TABLE)
        parts[BOOK_TOPIC] = storage.append_new_keys(spark, valid, tables.quotes, schemas.BOOK_TABLE,
                                                    quality.BOOK_KEY, "event_date", TICK_ORDER)
        if snapshot:
            update_snapshot(spark, tables, valid, clock)
        staged[BOOK_TOPIC] = rows
        rejected.append(_rejected(rows, BOOK_TOPIC))
    storage.replace_batch(spark, reduce(DataFrame.unionByName, rejected), tables.quarantine,
                          schemas.QUARANTINE_TABLE, "reason", batch, settles)
    return Loaded(staged, parts)


def expired_until(spark: SparkSession, path: str) -> int:
    """Epoch microseconds up to which a raw table's ticks have expired."""
    return storage.notes(spark, path).get("expired_us", -(1 << 62))


def read_trades(spark: SparkSession, tables: MarketTables) -> DataFrame:
    """The stored raw trade table without its upkeep columns."""
    return storage.read_table(spark, tables.trades, schemas.TRADES_TABLE).select(*schemas.TRADE_COLUMNS)


def read_quotes(spark: SparkSession, tables: MarketTables) -> DataFrame:
    """The stored raw quote table without its upkeep columns."""
    return storage.read_table(spark, tables.quotes, schemas.BOOK_TABLE).select(*schemas.BOOK_COLUMNS)


def read_bars(spark: SparkSession, tables: MarketTables) -> DataFrame:
    """The stored one-minute bars without their partition column."""
    return storage.read_table(spark, tables.bars, schemas.BARS_TABLE).select(*schemas.BAR_COLUMNS)


def read_snapshot(spark: SparkSession, tables: MarketTables) -> DataFrame:
    """The stored latest quote per vendor and symbol."""
    return storage.read_table(spark, tables.snapshots, schemas.LATEST_TABLE)


def read_quarantine(spark: SparkSession, tables: MarketTables, reasons: list = None) -> DataFrame:
    """Records set aside, with key, value and reason."""
    return storage.read_table(spark, tables.quarantine, schemas.QUARANTINE_TABLE, reasons)


# -------------------------------------------------------------------- jobs

def load_trade_table(spark: SparkSession, base_dir: str, tables: MarketTables = None) -> DataFrame:
    """Replay the trade topic into the raw trade table; returns the table."""
    tables = tables or new_tables(spark, "trades")
    load_batch(spark, tables, read_topic_log(spark, base_dir), read_symbols(spark, base_dir),
               load_clock(), "full", quotes=False, bars=False)
    return read_trades(spark, tables)


def load_book_table(spark: SparkSession, base_dir: str, tables: MarketTables = None) -> DataFrame:
    """Replay the quote topic into the raw quote table; returns the table."""
    tables = tables or new_tables(spark, "quotes")
    load_batch(spark, tables, read_topic_log(spark, base_dir), read_symbols(spark, base_dir),
               load_clock(), "full", trades=False, snapshot=False)
    return read_quotes(spark, tables)


def load_market_tables(spark: SparkSession, base_dir: str, tables: MarketTables = None) -> DataFrame:
    """Load the whole topic log into raw tables, bars and the snapshot;
    returns the stored bars."""
    tables = tables or new_tables(spark, "market")
    load_batch(spark, tables, read_topic_log(spark, base_dir), read_symbols(spark, base_dir),
               load_clock(), "full")
    return read_bars(spark, tables)


def append_new_ticks(spark: SparkSession, base_dir: str, split_ts="2026-02-06T00:00:00Z") -> DataFrame:
    """Store the trades logged before ``split_ts``, then append the later
    ones twice; the second append adds nothing."""
    tables = new_tables(spark, "append")
    log, symbols, clock = read_topic_log(spark, base_dir), read_symbols(spark, base_dir), load_clock()
    split = utc_ts(split_ts)
    load_batch(spark, tables, log.where(F.col("log_ts") < split), symbols, clock, "before",
               quotes=False, bars=False)
    for attempt in ("after", "after-again"):
        load_batch(spark, tables, log.where(F.col("log_ts") >= split), symbols, clock, attempt,
                   quotes=False, bars=False)
    return read_trades(spark, tables)


def refresh_minute_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start from the stored bar history, load all valid trades and
    recompute exactly the minutes they touch."""
    tables = new_tables(spark, "refresh")
    history = read_bar_history(spark, base_dir).dropDuplicates(["vendor", "symbol", "bucket_minute"])
    history = history.withColumn("bar_date", utc_date(F.col("bucket_minute")))
    storage.commit(spark, tables.bars, added=storage.write_parts(
        spark, history, tables.bars, schemas.BARS_TABLE, "bar_date", BAR_ORDER))
    load_batch(spark, tables, read_topic_log(spark, base_dir), read_symbols(spark, base_dir),
               load_clock(), "full", quotes=False)
    return read_bars(spark, tables)


def merge_latest_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the stored snapshot with the valid quotes; written to a new
    folder, leaving the input snapshot intact."""
    tables = new_tables(spark, "merge")
    stored = read_quote_snapshot(spark, base_dir).dropDuplicates(["vendor", "symbol"])
    storage.replace_table(spark, stored, tables.snapshots, schemas.LATEST_TABLE)
    load_batch(spark, tables, read_topic_log(spark, base_dir), read_symbols(spark, base_dir),
               load_clock(), "full", trades=False)
    return read_snapshot(spark, tables)


def expire_tables(spark: SparkSession, tables: MarketTables, as_of, hours: int = RETENTION_HOURS) -> list:
    """Expire raw ticks with event_ts + hours <= as_of, in tables of any run.

    Each table loses them in one step, which also stores the cutoff, so no
    later load brings back such ticks or changes the bar of a minute that may
    have lost trades.  Only the date that the cutoff cuts is rewritten.  Bars
    and the latest quotes stay.  Files that this run wrote are removed;
    returns the folders of other runs that no table needs any more.
    """
    cutoff = quality.retention_cutoff(as_of, hours)
    cutoff_us, day = spark.range(1).select(F.unix_micros(cutoff), utc_date(cutoff).cast("string")).first()
    left = []
    for path, schema in ((tables.trades, schemas.TRADES_TABLE), (tables.quotes, schemas.BOOK_TABLE)):
        kept = quality.unexpired(storage.read_table(spark, path, schema, [day]), as_of, hours)
        parts = storage.write_parts(spark, kept, path, schema, "event_date", TICK_ORDER)
        storage.commit(spark, path, lambda p: p.value > day, parts, expired_us=max(cutoff_us, expired_until(spark, path)))
        left += storage.reclaim(spark, path)
    return left


def expire_raw_ticks(spark: SparkSession, base_dir: str, as_of="2026-02-11T00:00:00Z",
                     hours: int = RETENTION_HOURS) -> DataFrame:
    """Load the raw tables, expire them as of ``as_of`` and list what is
    kept of both."""
    tables = new_tables(spark, "expire")
    load_batch(spark, tables, read_topic_log(spark, base_dir), read_symbols(spark, base_dir),
               load_clock(), "full")
    expire_tables(spark, tables, as_of, hours)
    trades = read_trades(spark, tables).select(
        F.lit("trade").alias("kind"), "vendor", "symbol", F.col("trade_id").alias("tick_id"), "event_ts")
    quotes = read_quotes(spark, tables).select(
        F.lit("book").alias("kind"), "vendor", "symbol", F.col("update_id").alias("tick_id"), "event_ts")
    return trades.unionByName(quotes)


def log_days(log: DataFrame) -> list:
    """UTC days of log time present in the log, in order (a short list)."""
    return sorted(storage.touched_values(log.select(utc_date(F.col("log_ts")).alias("d")), "d"))


def on_day(log: DataFrame, day) -> DataFrame:
    """Records logged on a UTC day, by a range that reaches the scan."""
    start, end = (utc_ts(f"{d}T00:00:00Z") for d in (day, day + timedelta(days=1)))
    return log.where((F.col("log_ts") >= start) & (F.col("log_ts") < end))


def batch_replay_load(spark: SparkSession, base_dir: str, stop_after: int = 3) -> DataFrame:
    """Load the log day by day; after ``stop_after`` batches the job stops,
    restarts from the stored tables alone and loads the last batch again.
    Returns the final trade table."""
    tables = new_tables(spark, "replay")
    log, symbols = read_topic_log(spark, base_dir), read_symbols(spark, base_dir)
    days = log_days(log)

    def run(from_index: int, to_index: int) -> None:
        clock = load_clock()
        for i in range(from_index, to_index):
            load_batch(spark, tables, on_day(log, days[i]), symbols, clock, str(days[i]))

    run(0, min(stop_after, len(days)))
    # Restart: a new run keeps nothing in memory and repeats the last batch.
    restart_at = max(min(stop_after, len(days)) - 1, 0)
    run(restart_at, len(days))
    return read_trades(spark, tables)


def daily_incremental_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep bars day by day as trades arrive; late trades correct the bars
    of earlier days.  Returns the bars after the last day."""
    tables = new_tables(spark, "daily")
    log, symbols, clock = read_topic_log(spark, base_dir), read_symbols(spark, base_dir), load_clock()
    for day in log_days(log):
        load_batch(spark, tables, on_day(log, day), symbols, clock, str(day),
                   quotes=False)
    return read_bars(spark, tables)
