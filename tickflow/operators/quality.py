"""Table constraints as operators: per-row violation lists, reference checks
against the vendor and symbol dimensions, and primary-key de-duplication.

Violations are reported, not raised, so one bad row never fails a batch.
Checks run before de-duplication, so an invalid row cannot displace a valid
one of the same key.
"""

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.config import DEFAULT_VENDOR

TRADE_NOT_NULL = ["vendor", "symbol", "trade_id", "event_time_ms", "event_ts",
                  "price", "qty", "is_buyer_maker"]
BOOK_NOT_NULL = ["vendor", "symbol", "update_id", "event_time_ms", "event_ts",
                 "bid_price", "bid_qty", "ask_price", "ask_qty"]

TRADE_KEY = ["vendor", "symbol", "event_ts", "trade_id"]
BOOK_KEY = ["vendor", "symbol", "event_ts", "update_id"]

# Arrival order of topic records; the earliest arrival of a key wins.
ARRIVAL = ["log_ts", "log_partition", "log_offset"]


def _violations(not_null: list, checks: list):
    """Sorted names of failed rules.  A check fails only when its condition
    is false; a null condition leaves it to the not-null rules."""
    flags = [F.when(F.col(c).isNull(), F.lit("not_null_" + c)) for c in not_null]
    flags += [F.when(~cond, F.lit(name)) for name, cond in checks]
    return F.array_sort(F.array_compact(F.array(*flags)))


@lru_cache(maxsize=None)
def trade_violations():
    """Sorted names of the trade-table rules a row fails."""
    return _violations(TRADE_NOT_NULL, [
        ("chk_trades_price_positive", F.col("price") > 0),
        ("chk_trades_qty_positive", F.col("qty") > 0),
        ("chk_trades_event_time_ms", F.col("event_time_ms") > 0),
    ])


@lru_cache(maxsize=None)
def book_violations():
    """Sorted names of the quote-table rules a row fails."""
    return _violations(BOOK_NOT_NULL, [
        ("chk_book_bid_positive", (F.col("bid_price") > 0) & (F.col("bid_qty") >= 0)),
        ("chk_book_ask_positive", (F.col("ask_price") > 0) & (F.col("ask_qty") >= 0)),
        ("chk_book_event_ms", F.col("event_time_ms") > 0),
    ])


def check_trade_ticks(ticks: DataFrame) -> DataFrame:
    """Add ``violations``, the sorted list of failed trade-table rules."""
    return ticks.withColumn("violations", trade_violations())


def check_book_ticks(ticks: DataFrame) -> DataFrame:
    """Add ``violations``, the sorted list of failed quote-table rules."""
    return ticks.withColumn("violations", book_violations())


def with_reference_flags(ticks: DataFrame, symbols: DataFrame,
                         vendors=(DEFAULT_VENDOR,)) -> DataFrame:
    """Add ``missing_vendor`` and ``missing_symbol`` (null when the value is
    null).  Matching is exact.  The symbol dimension is joined on its key;
    Spark broadcasts it when its measured size is under the broadcast
    threshold and shuffles otherwise."""
    dim = symbols.select(F.col("symbol").alias("_ref_symbol")).where(
        F.col("_ref_symbol").isNotNull()).distinct()
    joined = ticks.join(dim, ticks["symbol"] == dim["_ref_symbol"], "left")
    return (
        joined.withColumn("missing_vendor", ~F.col("vendor").isin(list(vendors)))
        .withColumn(
            "missing_symbol",
            F.when(F.col("symbol").isNotNull(), F.col("_ref_symbol").isNull()),
        )
        .drop("_ref_symbol")
    )


def known_references(ticks: DataFrame, symbols: DataFrame,
                     vendors=(DEFAULT_VENDOR,)) -> DataFrame:
    """Rows whose vendor and symbol are both in their dimensions."""
    dim = symbols.select("symbol").where(F.col("symbol").isNotNull())
    return ticks.where(F.col("vendor").isin(list(vendors))).join(dim, "symbol", "left_semi")


def earliest_per_key(rows: DataFrame, key: list, order: list, columns: list) -> DataFrame:
    """One row per ``key``: the row with the least ``order``.  Runs as a
    partial aggregate, so repeated keys collapse before the shuffle."""
    keep = [c for c in columns if c not in key]
    best = F.min_by(F.struct(*[F.col(c) for c in keep]), F.struct(*[F.col(c) for c in order]))
    return rows.groupBy(*key).agg(best.alias("_best")).select(
        *key, *[F.col("_best." + c).alias(c) for c in keep]
    )


def valid_trades(conformed: DataFrame, symbols: DataFrame) -> DataFrame:
    """Conformed trade rows with no violation and known references."""
    checked = conformed.where(F.size(trade_violations()) == 0)
    return known_references(checked, symbols)


def valid_quotes(conformed: DataFrame, symbols: DataFrame) -> DataFrame:
    """Conformed quote rows with no violation and known references."""
    checked = conformed.where(F.size(book_violations()) == 0)
    return known_references(checked, symbols)


DEDUP_TRADE_COLUMNS = ["vendor", "symbol", "trade_id", "event_time_ms", "event_ts", "price",
                       "qty", "is_buyer_maker", "log_partition", "log_offset"]
DEDUP_BOOK_COLUMNS = ["vendor", "symbol", "update_id", "event_time_ms", "event_ts", "bid_price",
                      "bid_qty", "ask_price", "ask_qty", "log_partition", "log_offset"]


def dedup_trade_ticks(conformed: DataFrame, symbols: DataFrame, extra: list = ()) -> DataFrame:
    """One valid trade per (vendor, symbol, event_ts, trade_id), the earliest
    arrival winning."""
    cols = DEDUP_TRADE_COLUMNS + list(extra)
    out = earliest_per_key(valid_trades(conformed, symbols), TRADE_KEY, ARRIVAL, cols)
    return out.select(*cols)


def dedup_book_ticks(conformed: DataFrame, symbols: DataFrame, extra: list = ()) -> DataFrame:
    """One valid quote per (vendor, symbol, event_ts, update_id), the
    earliest arrival winning."""
    cols = DEDUP_BOOK_COLUMNS + list(extra)
    out = earliest_per_key(valid_quotes(conformed, symbols), BOOK_KEY, ARRIVAL, cols)
    return out.select(*cols)


def retention_cutoff(as_of, hours: int):
    """Instant at or before which a tick of ``hours`` retention is expired."""
    from tickflow.functions.time import utc_ts
    return utc_ts(as_of) - F.make_dt_interval(F.lit(0), F.lit(hours))


def unexpired(ticks: DataFrame, as_of, hours: int) -> DataFrame:
    """Ticks kept by retention: a tick expires when event_ts + hours <=
    as_of.  The bare column is compared with a constant, so the predicate
    reaches the Parquet scan."""
    return ticks.where(F.col("event_ts") > retention_cutoff(as_of, hours))
