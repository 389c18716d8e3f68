"""Jobs over subscription settings, exchange listings and dimensions."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow import schemas
from tickflow.config import DEFAULT_VENDOR
from tickflow.functions.time import utc_ts
from tickflow.operators import market, records
from tickflow.operators import symbols as sym
from tickflow.plans import ticks
from tickflow.plans.runtime import new_run_dir
from tickflow.sources.tables import (read_frame_log, read_listings, read_symbols, read_topic_log,
                                     read_watchlists)


def parse_watchlists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered, distinct, lower-case symbols of every subscription setting."""
    return sym.parse_watchlists(read_watchlists(spark, base_dir))


def _watchlist(spark: SparkSession, base_dir: str, config_id: int) -> DataFrame:
    return parse_watchlists(spark, base_dir).where(F.col("config_id") == config_id)


def filter_watchlist_ticks(spark: SparkSession, base_dir: str, config_id: int = 1000) -> DataFrame:
    """Valid trades of the symbols subscribed in one watchlist."""
    trades = ticks.valid_trades(spark, base_dir)
    return sym.subscribed(trades, _watchlist(spark, base_dir, config_id)).select(
        "vendor", "symbol", "trade_id", "event_ts", "price", "qty", "is_buyer_maker")


def watchlist_bars(spark: SparkSession, base_dir: str, config_id: int = 1000) -> DataFrame:
    """One-minute bars of the symbols subscribed in one watchlist."""
    trades = sym.subscribed(ticks.valid_trades(spark, base_dir), _watchlist(spark, base_dir, config_id))
    return market.minute_bars(trades)


def silent_watchlist_symbols(spark: SparkSession, base_dir: str, start="2026-02-02T00:00:00Z",
                             end="2026-02-11T00:00:00Z") -> DataFrame:
    """Subscribed symbols without a valid trade or quote in [start, end)."""
    lo, hi = utc_ts(start), utc_ts(end)
    active = (market.in_range(ticks.valid_trades(spark, base_dir), lo, hi).select("symbol")
              .unionByName(market.in_range(ticks.valid_quotes(spark, base_dir), lo, hi).select("symbol")))
    return sym.silent_symbols(parse_watchlists(spark, base_dir), active)


def select_trading_universe(spark: SparkSession, base_dir: str, n: int = 100,
                            match_base: bool = False, quote: str = "USDT") -> DataFrame:
    """First n trading, non-leveraged USDT symbols of each listing."""
    return sym.trading_universe(read_listings(spark, base_dir), quote, n, match_base)


def universe_tick_counts(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """Valid trade counts of each symbol in the latest trading universe."""
    listings = sym.latest_snapshot(read_listings(spark, base_dir))
    universe = sym.trading_universe(listings, n=n)
    counts = ticks.valid_trades(spark, base_dir).groupBy("symbol").agg(F.count(F.lit(1)).alias("trades"))
    return (universe.join(counts, "symbol", "left")
            .select("rank", "symbol", F.coalesce("trades", F.lit(0)).cast("long").alias("trades")))


def universe_day_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    """24-hour ticker of every symbol in each day's trading universe, at the
    time of its listing."""
    fetched = read_listings(spark, base_dir).select("snapshot_id", "fetched_ts")
    universe = select_trading_universe(spark, base_dir).join(fetched, "snapshot_id")
    return market.day_tickers(universe, ticks.valid_trades(spark, base_dir))


def listing_status_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status changes, listings and delistings between snapshots."""
    return sym.status_changes(read_listings(spark, base_dir))


def insert_missing(spark: SparkSession, table_dir: str, candidates: DataFrame, key: str,
                   schema) -> DataFrame:
    """Append candidate rows whose key the stored table lacks; an existing
    row wins and re-running adds nothing.  Returns the table read back."""
    from tickflow.plans.storage import read_folder
    current = read_folder(spark, table_dir, schema)
    fresh = sym.missing_dimension_rows(current, candidates.dropDuplicates([key]), key)
    fresh.select(*schema.fieldNames()).write.mode("append").parquet(table_dir)
    return read_folder(spark, table_dir, schema)


def seed_symbol_dimension(spark: SparkSession, base_dir: str, table_dir: str = None) -> DataFrame:
    """Symbol table plus the latest listing's symbols it lacks."""
    table_dir = table_dir or os.path.join(new_run_dir(spark, "symbols"), "symbols")
    insert_missing(spark, table_dir, read_symbols(spark, base_dir), "symbol", schemas.SYMBOLS)
    listed = sym.listed_symbols(read_listings(spark, base_dir))
    return insert_missing(spark, table_dir, listed, "symbol", schemas.SYMBOLS)


def seed_vendor_dimension(spark: SparkSession, base_dir: str, table_dir: str = None) -> DataFrame:
    """Vendor table from the default vendor and every vendor seen."""
    table_dir = table_dir or os.path.join(new_run_dir(spark, "vendors"), "vendors")
    seen = (read_frame_log(spark, base_dir).select("vendor")
            .unionByName(records.decode_records(read_topic_log(spark, base_dir))
                         .where(F.col("decodable")).select("vendor"))
            .where(F.col("vendor").isNotNull()).distinct())
    insert_missing(spark, table_dir, spark.createDataFrame([(DEFAULT_VENDOR,)], schemas.VENDORS_TABLE),
                   "vendor", schemas.VENDORS_TABLE)
    return insert_missing(spark, table_dir, seen, "vendor", schemas.VENDORS_TABLE)


# DuckDB statements of what some of these jobs return, over the datasets
# registered as views under their names; the tests compare the jobs with them.

SELECT_TRADING_UNIVERSE_SQL = """
WITH e AS (SELECT snapshot_id, unnest(symbols) AS s FROM exchange_listings),
k AS (
  SELECT DISTINCT snapshot_id, s.symbol AS symbol FROM e
  WHERE s.status = 'TRADING' AND s.quoteAsset = 'USDT' AND s.symbol IS NOT NULL
    AND NOT regexp_matches(s.symbol, '(UP|DOWN)$')
), r AS (
  SELECT snapshot_id, row_number() OVER (PARTITION BY snapshot_id ORDER BY symbol) AS rank, symbol
  FROM k
)
SELECT snapshot_id, rank::INTEGER AS rank, symbol FROM r WHERE rank <= 100
"""

LISTING_STATUS_CHANGES_SQL = """
WITH e AS (
  SELECT snapshot_id, unnest(symbols) AS s, unnest(generate_series(1, len(symbols))) AS pos
  FROM exchange_listings
), st AS (
  SELECT snapshot_id, s.symbol AS symbol, arg_min_null(s.status, pos) AS status
  FROM e WHERE s.symbol IS NOT NULL GROUP BY snapshot_id, s.symbol
), o AS (
  SELECT snapshot_id, lag(snapshot_id) OVER (ORDER BY fetched_ts, snapshot_id) AS prev_id
  FROM exchange_listings
), new AS (
  SELECT o.snapshot_id, st.symbol, st.status FROM o JOIN st USING (snapshot_id)
  WHERE o.prev_id IS NOT NULL
), old AS (
  SELECT o.snapshot_id, st.symbol, st.status FROM o JOIN st ON st.snapshot_id = o.prev_id
)
SELECT coalesce(new.snapshot_id, old.snapshot_id) AS snapshot_id,
       coalesce(new.symbol, old.symbol) AS symbol,
       old.status AS old_status, new.status AS new_status
FROM new FULL OUTER JOIN old ON new.snapshot_id = old.snapshot_id AND new.symbol = old.symbol
WHERE old.status IS DISTINCT FROM new.status
"""
