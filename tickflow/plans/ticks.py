"""Jobs over the topic log: replay, conform, check, de-duplicate and the
market aggregates built on valid trades and quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.config import BOOK_TOPIC, TRADE_TOPIC
from tickflow.functions.time import utc_ts
from tickflow.operators import correlation, market, quality, records
from tickflow.plans.runtime import load_clock
from tickflow.sources.tables import read_symbols, read_topic_log


def replay_topic_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every topic row from the earliest record, with typed fields."""
    return records.decode_records(read_topic_log(spark, base_dir))


def conformed_trades(spark: SparkSession, base_dir: str, ingest_ts=None) -> DataFrame:
    """Conformed trade rows of the topic log, with one load time for the run."""
    return records.conform_trade_ticks(read_topic_log(spark, base_dir), load_clock(ingest_ts))


def conformed_quotes(spark: SparkSession, base_dir: str, ingest_ts=None) -> DataFrame:
    """Conformed quote rows of the topic log, with one load time for the run."""
    return records.conform_book_ticks(read_topic_log(spark, base_dir), load_clock(ingest_ts))


def conform_trade_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trade records as trade-table rows (nothing dropped)."""
    return conformed_trades(spark, base_dir)


def conform_book_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quote records as quote-table rows (nothing dropped)."""
    return conformed_quotes(spark, base_dir)


def check_trade_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violated trade-table rules for every conformed trade row."""
    return quality.check_trade_ticks(conformed_trades(spark, base_dir)).select(
        "log_partition", "log_offset", "violations")


def check_book_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violated quote-table rules for every conformed quote row."""
    return quality.check_book_ticks(conformed_quotes(spark, base_dir)).select(
        "log_partition", "log_offset", "violations")


def check_tick_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trade and quote rows whose vendor or symbol is not in its dimension."""
    symbols = read_symbols(spark, base_dir)
    cols = ["log_partition", "log_offset", "vendor", "symbol"]
    ticks = (
        conformed_trades(spark, base_dir).select(F.lit(TRADE_TOPIC).alias("topic"), *cols)
        .unionByName(conformed_quotes(spark, base_dir).select(F.lit(BOOK_TOPIC).alias("topic"), *cols))
        .where(F.col("vendor").isNotNull() & F.col("symbol").isNotNull())
    )
    flagged = quality.with_reference_flags(ticks, symbols)
    return flagged.where(F.col("missing_vendor") | F.col("missing_symbol")).select(
        "topic", "log_partition", "log_offset", "symbol", "missing_vendor", "missing_symbol")


def valid_trades(spark: SparkSession, base_dir: str, ingest_ts=None, extra=()) -> DataFrame:
    """Rows of the trade table: valid, known references, one per key."""
    return quality.dedup_trade_ticks(
        conformed_trades(spark, base_dir, ingest_ts), read_symbols(spark, base_dir), extra)


def valid_quotes(spark: SparkSession, base_dir: str, ingest_ts=None, extra=()) -> DataFrame:
    """Rows of the quote table: valid, known references, one per key."""
    return quality.dedup_book_ticks(
        conformed_quotes(spark, base_dir, ingest_ts), read_symbols(spark, base_dir), extra)


def dedup_trade_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """One valid trade per table key, the earliest arrival winning."""
    return valid_trades(spark, base_dir)


def dedup_book_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """One valid quote per table key, the earliest arrival winning."""
    return valid_quotes(spark, base_dir)


def minute_ohlcv_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute OHLCV bars per vendor and symbol."""
    return market.minute_bars(valid_trades(spark, base_dir))


def hourly_ohlcv_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-hour OHLCV bars per vendor and symbol."""
    return market.hourly_bars(valid_trades(spark, base_dir))


def latest_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current best bid and ask per vendor and symbol."""
    return market.latest_quotes(valid_quotes(spark, base_dir))


def latest_trade_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last traded price and size per vendor and symbol."""
    return market.latest_trade_prices(valid_trades(spark, base_dir))


def daily_symbol_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol and UTC day: counts, volume and OHLC."""
    return market.daily_symbol_summary(valid_trades(spark, base_dir))


def crossed_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol, crossed quotes out of all valid quotes."""
    return market.crossed_quotes(valid_quotes(spark, base_dir))


def quote_updates_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid quote updates per symbol and UTC hour."""
    return market.updates_per_hour(valid_quotes(spark, base_dir))


def recent_trades_topk(spark: SparkSession, base_dir: str, start="2026-02-05T00:00:00Z",
                       end="2026-02-06T00:00:00Z", k: int = 5, symbols=None) -> DataFrame:
    """The newest k trades per symbol in [start, end), newest first."""
    trades = market.in_range(valid_trades(spark, base_dir), utc_ts(start), utc_ts(end))
    if symbols is not None:
        trades = trades.where(F.col("symbol").isin(list(symbols)))
    return market.newest_first(trades, "trade_id", k).select(
        "vendor", "symbol", "rank", "trade_id", "event_ts", "price", "qty")


def recent_quotes_window(spark: SparkSession, base_dir: str, start="2026-02-05T12:00:00Z",
                         end="2026-02-05T13:00:00Z", symbols=None) -> DataFrame:
    """Every quote per symbol in [start, end), numbered newest first."""
    quotes = market.in_range(valid_quotes(spark, base_dir), utc_ts(start), utc_ts(end))
    if symbols is not None:
        quotes = quotes.where(F.col("symbol").isin(list(symbols)))
    return market.newest_first(quotes, "update_id").select(
        "vendor", "symbol", "rank", "update_id", "event_ts", "bid_price", "bid_qty",
        "ask_price", "ask_qty")


def trade_prevailing_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid trade with the best bid and ask in force at its event time,
    to judge execution prices against the book."""
    return market.prevailing_quotes(valid_trades(spark, base_dir), valid_quotes(spark, base_dir))


def approx_trade_size_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of trade size per symbol; the rank
    error is at most 1/accuracy of the symbol's trade count, and the sketch
    merges map-side, so a busy symbol is not gathered in one task."""
    q = F.percentile_approx(F.col("qty").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return valid_trades(spark, base_dir).groupBy("vendor", "symbol").agg(
        F.count(F.lit(1)).alias("trades"), q.alias("_q")).select(
        "vendor", "symbol", "trades", F.col("_q")[0].alias("qty_p50"),
        F.col("_q")[1].alias("qty_p90"), F.col("_q")[2].alias("qty_p99"))


def approx_distinct_trade_ids(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct trade ids per symbol and UTC day (HyperLogLog++
    with relative standard deviation ``rsd``)."""
    from tickflow.functions.time import utc_date
    return (valid_trades(spark, base_dir).withColumn("trade_date", utc_date(F.col("event_ts")))
            .groupBy("vendor", "symbol", "trade_date")
            .agg(F.approx_count_distinct("trade_id", rsd).cast("double").alias("est_trade_ids")))


def hourly_return_correlations(spark: SparkSession, base_dir: str, min_hours: int = 24) -> DataFrame:
    """Which symbols move together: the correlation of hourly returns for every
    pair of symbols with at least ``min_hours`` common hours."""
    return correlation.return_correlations(correlation.hourly_returns(hourly_ohlcv_bars(spark, base_dir)), min_hours)


def bar_history_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reconcile the stored one-minute bars with bars recomputed from the
    topic log: minutes missing on either side or with different values,
    over the stored bars' symbols and time span."""
    from tickflow.sources.tables import read_bar_history
    stored = read_bar_history(spark, base_dir).dropDuplicates(["vendor", "symbol", "bucket_minute"])
    return market.bar_drift(stored, minute_ohlcv_bars(spark, base_dir))
