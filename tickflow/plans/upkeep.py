"""Upkeep of the stored market tables: retention between loads, repair of
quarantined records, merging of small files, and scheduled loads that go on
where the last one ended."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow import schemas
from tickflow.config import BOOK_TOPIC, RETENTION_HOURS, TRADE_TOPIC
from tickflow.functions.time import epoch_millis, millis_to_ts, utc_date
from tickflow.operators import quality, records
from tickflow.plans import storage, tables as tb
from tickflow.plans.runtime import load_clock
from tickflow.plans.symbols import seed_symbol_dimension
from tickflow.sources.tables import read_symbols, read_topic_log


def retention_cycle_load(spark: SparkSession, base_dir: str, as_of="2026-02-15T00:00:00Z",
                         hours: int = RETENTION_HOURS, tables: tb.MarketTables = None) -> DataFrame:
    """Load the topic log, expire raw ticks as of ``as_of``, then load the next
    log.  Late trades of expired minutes are quarantined, as the bars of such
    minutes could no longer be recomputed.  Returns the stored bars."""
    tables = tables or tb.new_tables(spark, "cycle")
    symbols = read_symbols(spark, base_dir)
    tb.load_batch(spark, tables, read_topic_log(spark, base_dir), symbols, load_clock(), "first")
    tb.expire_tables(spark, tables, as_of, hours)
    tb.load_batch(spark, tables, read_topic_log(spark, base_dir, "topic_log_next"), symbols, load_clock(), "next")
    return tb.read_bars(spark, tables)


# ------------------------------------------------------------------- repairs

def reload_quarantined(spark: SparkSession, tables: tb.MarketTables, symbols: DataFrame, clock) -> DataFrame:
    """Judge again the records that were set aside for an unknown vendor or
    symbol, and load those that are known by now.  The others stay in
    quarantine.  Returns the ticks added; running it again adds none."""
    waiting = tb.read_quarantine(spark, tables, ["unknown_reference"])
    loaded = tb.load_batch(spark, tables, waiting, symbols, clock, f"reload-{uuid.uuid4().hex}",
                           settles=lambda part: part.value == "unknown_reference")
    added = []
    for topic, path, schema, tick_id in ((TRADE_TOPIC, tables.trades, schemas.TRADES_TABLE, "trade_id"),
                                         (BOOK_TOPIC, tables.quotes, schemas.BOOK_TABLE, "update_id")):
        rows = storage.read_parts(spark, path, schema, loaded.parts[topic])
        added.append(rows.select(F.lit(topic).alias("topic"), "vendor", "symbol", "event_ts",
                                 F.col(tick_id).alias("tick_id"), "log_partition", "log_offset"))
    return reduce(DataFrame.unionByName, added)


def reload_quarantined_ticks(spark: SparkSession, base_dir: str, tables: tb.MarketTables = None) -> DataFrame:
    """Load the topic log, extend the symbol table by the newest exchange
    listing, and load the quarantined ticks that only lacked their symbol.
    Returns these ticks with the record each came from."""
    tables = tables or tb.new_tables(spark, "reload")
    tb.load_batch(spark, tables, read_topic_log(spark, base_dir), read_symbols(spark, base_dir), load_clock(), "full")
    return reload_quarantined(spark, tables, seed_symbol_dimension(spark, base_dir), load_clock())


def load_untimed(spark: SparkSession, tables: tb.MarketTables, symbols: DataFrame, clock) -> None:
    """Store quarantined quotes that lack only their event time under the time
    at which they reached the topic.  A quote whose update is already stored
    stays out, and so do later copies of an added one."""
    waiting = tb.read_quarantine(spark, tables, ["violation"]).where(
        (F.col("topic") == BOOK_TOPIC) & F.array_contains("violations", "not_null_event_time_ms"))
    timed = records.conform_book_ticks(waiting, clock, keep_undecodable=True, carried=("key", "value")).withColumns({
        "event_time_ms": epoch_millis(F.col("log_ts")), "event_ts": millis_to_ts(epoch_millis(F.col("log_ts"))), "untimed": F.lit(True)})
    closed = F.timestamp_micros(F.lit(tb.expired_until(spark, tables.quotes)))
    judged = tb.stage_records(timed, quality.book_violations(), symbols, F.col("event_ts") <= closed)
    update = ["vendor", "symbol", "update_id"]
    columns = [c for c in schemas.BOOK_TABLE.fieldNames() if c != "event_date"]
    first = quality.earliest_per_key(judged.where(F.col("reason").isNull()), update, quality.ARRIVAL, columns)
    stored = storage.read_table(spark, tables.quotes, schemas.BOOK_TABLE).select(*update)
    added = (first.join(stored.join(first.select(*update), update, "left_semi"), update, "left_anti")
             .withColumn("event_date", utc_date(F.col("event_ts"))).checkpoint(eager=True))
    storage.append_new_keys(spark, added, tables.quotes, schemas.BOOK_TABLE, quality.BOOK_KEY, "event_date", tb.TICK_ORDER)
    tb.update_snapshot(spark, tables, added, clock)
    solved = added.select(F.lit(BOOK_TOPIC).alias("topic"), "log_partition", "log_offset")
    left = tb.read_quarantine(spark, tables, ["violation"]).join(solved, solved.columns, "left_anti")
    storage.replace_values(spark, left, tables.quarantine, schemas.QUARANTINE_TABLE, "reason", ["violation"])


def load_untimed_quotes(spark: SparkSession, base_dir: str, tables: tb.MarketTables = None) -> DataFrame:
    """Load the quote topic, then the quotes that the exchange sent without an
    event time, which also correct the latest quotes.  Returns the stored
    quotes; ``untimed`` marks those of the second step."""
    tables = tables or tb.new_tables(spark, "untimed")
    symbols = read_symbols(spark, base_dir)
    tb.load_batch(spark, tables, read_topic_log(spark, base_dir), symbols, load_clock(), "full", trades=False)
    load_untimed(spark, tables, symbols, load_clock())
    return storage.read_table(spark, tables.quotes, schemas.BOOK_TABLE).select(
        "vendor", "symbol", "update_id", "event_time_ms", "event_ts", "bid_price", "bid_qty", "ask_price", "ask_qty", "untimed")


# ---------------------------------------------------------------- compaction

def compact_tables(spark: SparkSession, tables: tb.MarketTables, file_bytes: int = 128 << 20) -> DataFrame:
    """Merge small files within each date of the raw tables and bars, and drop
    superseded files, old latest-quote snapshots among them.

    Readers see either the old or the merged files of a table.  Call it when no
    DataFrame from before is still needed, as files that this run wrote go.
    Returns per table and date the rows and data files.
    """
    upkeep = (("trades_raw", tables.trades, schemas.TRADES_TABLE, "event_date", tb.TICK_ORDER),
              ("book_ticker_raw", tables.quotes, schemas.BOOK_TABLE, "event_date", tb.TICK_ORDER),
              ("trades_1m_bar", tables.bars, schemas.BARS_TABLE, "bar_date", tb.BAR_ORDER))
    files, counts = [], []
    for name, path, schema, column, order in upkeep:
        files += [(name, *change) for change in storage.compact(spark, path, schema, column, order, file_bytes)]
        rows = storage.read_table(spark, path, schema).groupBy(F.col(column).alias("event_date")).agg(F.count(F.lit(1)).alias("rows"))
        counts.append(rows.select(F.lit(name).alias("table_name"), "event_date", "rows"))
    for path in (tables.trades, tables.quotes, tables.bars, tables.snapshots, tables.quarantine):
        storage.reclaim(spark, path)
    kept = spark.createDataFrame(files, "table_name string, day string, files_before long, files_after long")
    kept = kept.withColumn("event_date", F.col("day").cast("date")).drop("day")
    return reduce(DataFrame.unionByName, counts).join(kept, ["table_name", "event_date"])


def compact_market_tables(spark: SparkSession, base_dir: str, tables: tb.MarketTables = None) -> DataFrame:
    """Load the topic log in one batch per UTC day, then merge the many small
    files; returns rows and data files per table and date."""
    tables = tables or tb.new_tables(spark, "compact")
    log, symbols, clock = read_topic_log(spark, base_dir), read_symbols(spark, base_dir), load_clock()
    for day in tb.log_days(log):
        tb.load_batch(spark, tables, tb.on_day(log, day), symbols, clock, str(day))
    return compact_tables(spark, tables)


# ------------------------------------------------------------ scheduled loads

LOADS_SCHEMA = "load_no int, topic string, log_partition int, first_offset long, last_offset long, records long"


def new_records(log: DataFrame, loads: DataFrame) -> DataFrame:
    """Records behind the committed position of their partition; all of a
    partition without one.  The condition names each partition, a short list,
    so that it reaches the scan."""
    positions = loads.groupBy("topic", "log_partition").agg(F.max("last_offset").alias("at")).collect()
    old = F.lit(False)
    for p in positions:
        old = old | ((F.col("topic") == p.topic) & (F.col("log_partition") == p.log_partition) & (F.col("log_offset") <= p["at"]))
    return log.where(~old)


def load_new_records(spark: SparkSession, tables: tb.MarketTables, log: DataFrame, symbols: DataFrame,
                     stop_before_commit: bool = False) -> None:
    """Load what the log has gained since the last committed load, then commit
    the positions reached.  A load that stopped before its commit is repeated
    by the next one and changes nothing twice."""
    schema = spark.createDataFrame([], LOADS_SCHEMA).schema
    path = f"{tables.root}/loads"
    loads = storage.read_table(spark, path, schema)
    fresh = new_records(log, loads)
    read = fresh.groupBy("topic", "log_partition").agg(
        F.min("log_offset").alias("first_offset"), F.max("log_offset").alias("last_offset"), F.count(F.lit(1)).alias("records"))
    read = read.checkpoint(eager=True)
    if read.isEmpty():
        return
    number = (loads.agg(F.max("load_no")).first()[0] or 0) + 1
    tb.load_batch(spark, tables, fresh, symbols, load_clock(), f"load-{number}")
    if not stop_before_commit:
        storage.commit(spark, path, added=storage.write_parts(spark, read.withColumn("load_no", F.lit(number)), path, schema))


def load_report(spark: SparkSession, tables: tb.MarketTables) -> DataFrame:
    """Per committed load and partition: the records read and the ticks that
    the raw tables hold of them."""
    loads = storage.read_table(spark, f"{tables.root}/loads", spark.createDataFrame([], LOADS_SCHEMA).schema)
    ticks = reduce(DataFrame.unionByName, [
        storage.read_table(spark, path, schema).select(F.lit(topic).alias("topic"), "log_partition", "log_offset")
        for topic, path, schema in ((TRADE_TOPIC, tables.trades, schemas.TRADES_TABLE), (BOOK_TOPIC, tables.quotes, schemas.BOOK_TABLE))])
    spans = loads.select("load_no", "topic", "log_partition", "first_offset", "last_offset")
    counts = (ticks.join(spans, ["topic", "log_partition"]).where("log_offset between first_offset and last_offset")
              .groupBy("load_no", "topic", "log_partition").agg(F.count(F.lit(1)).alias("ticks")))
    return loads.join(counts, ["load_no", "topic", "log_partition"], "left").select(
        "load_no", "topic", "log_partition", "first_offset", "last_offset", "records", F.coalesce("ticks", F.lit(0)).cast("long").alias("ticks"))


def resume_topic_load(spark: SparkSession, base_dir: str, tables: tb.MarketTables = None) -> DataFrame:
    """Load a growing topic log on schedule: first one file, then two, where
    the second load stops before its commit and is run again, and once more
    with nothing new.  Returns what each committed load read and stored."""
    tables = tables or tb.new_tables(spark, "resume")
    symbols = read_symbols(spark, base_dir)
    log = read_topic_log(spark, base_dir)
    load_new_records(spark, tables, log, symbols)
    log = log.unionByName(read_topic_log(spark, base_dir, "topic_log_next"))
    for stops in (True, False, False):
        load_new_records(spark, tables, log, symbols, stop_before_commit=stops)
    return load_report(spark, tables)
