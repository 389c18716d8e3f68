"""Market aggregates over valid, de-duplicated ticks: OHLCV bars, latest
quotes and trades, daily summaries and per-hour activity.

All are single-shuffle partial aggregates: open and close are ``min_by`` /
``max_by`` on (event_ts, id), so a busy symbol collapses to one partial row
per task before the exchange.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE, floor_ts, utc_date
from tickflow.operators.sequences import last_before, number_rows

BAR_VALUES = ["open_price", "high_price", "low_price", "close_price", "volume"]


def ohlcv(price="price", qty="qty", order=("event_ts", "trade_id")) -> list:
    """Open, high, low, close and exact summed volume aggregates."""
    at = F.struct(*[F.col(c) for c in order])
    return [
        F.min_by(F.col(price), at).alias("open_price"),
        F.max(price).alias("high_price"),
        F.min(price).alias("low_price"),
        F.max_by(F.col(price), at).alias("close_price"),
        F.try_sum(qty).alias("volume"),
    ]


def ohlcv_bars(trades: DataFrame, width_micros: int = MICROS_PER_MINUTE,
               bucket_col: str = "bucket_minute") -> DataFrame:
    """Bars per vendor, symbol and half-open, epoch-aligned bucket labelled
    by its start.  Buckets without a trade have no row."""
    return (
        trades.withColumn(bucket_col, floor_ts(F.col("event_ts"), width_micros))
        .groupBy("vendor", "symbol", bucket_col)
        .agg(*ohlcv())
    )


def minute_bars(trades: DataFrame) -> DataFrame:
    """One-minute OHLCV bars labelled ``bucket_minute``."""
    return ohlcv_bars(trades, MICROS_PER_MINUTE, "bucket_minute")


def hourly_bars(trades: DataFrame) -> DataFrame:
    """One-hour OHLCV bars labelled ``bucket_hour``."""
    return ohlcv_bars(trades, MICROS_PER_HOUR, "bucket_hour")


def roll_up_bars(bars: DataFrame, width_micros: int, bucket_col: str,
                 source_col: str = "bucket_minute") -> DataFrame:
    """Roll finer bars up to a wider bucket: first open, last close, max
    high, min low, summed volume."""
    return (
        bars.withColumn(bucket_col, floor_ts(F.col(source_col), width_micros))
        .groupBy("vendor", "symbol", bucket_col)
        .agg(
            F.min_by("open_price", source_col).alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", source_col).alias("close_price"),
            F.try_sum("volume").alias("volume"),
        )
    )


QUOTE_FIELDS = ["event_ts", "update_id", "bid_price", "bid_qty", "ask_price", "ask_qty"]
TRADE_FIELDS = ["trade_id", "event_ts", "price", "qty", "is_buyer_maker"]


def latest_by(rows: DataFrame, key: list, order: list, fields: list) -> DataFrame:
    """Per key, every field taken from the one row with the greatest order."""
    pick = F.max_by(F.struct(*[F.col(c) for c in fields]), F.struct(*[F.col(c) for c in order]))
    return rows.groupBy(*key).agg(pick.alias("_last")).select(
        *key, *[F.col("_last." + c).alias(c) for c in fields]
    )


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Current best bid and ask per vendor and symbol, all from one quote."""
    return latest_by(quotes, ["vendor", "symbol"], ["event_ts", "update_id"], QUOTE_FIELDS)


def latest_trade_prices(trades: DataFrame) -> DataFrame:
    """Last trade per vendor and symbol by (event_ts, trade_id)."""
    return latest_by(trades, ["vendor", "symbol"], ["event_ts", "trade_id"], TRADE_FIELDS)


def daily_symbol_summary(trades: DataFrame) -> DataFrame:
    """Per vendor, symbol and UTC day: counts, volume and OHLC."""
    return (
        trades.withColumn("trade_date", utc_date(F.col("event_ts")))
        .groupBy("vendor", "symbol", "trade_date")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.count_if(F.col("is_buyer_maker")).alias("maker_trades"),
            *ohlcv(),
        )
        .select("vendor", "symbol", "trade_date", "trades", "maker_trades", "volume",
                "open_price", "high_price", "low_price", "close_price")
    )


def crossed_quotes(quotes: DataFrame) -> DataFrame:
    """Per vendor and symbol: quotes with bid above ask, out of all quotes;
    only symbols with at least one crossed quote."""
    return (
        quotes.groupBy("vendor", "symbol")
        .agg(
            F.count_if(F.col("bid_price") > F.col("ask_price")).alias("crossed"),
            F.count(F.lit(1)).alias("quotes"),
        )
        .where(F.col("crossed") >= 1)
    )


def updates_per_hour(quotes: DataFrame) -> DataFrame:
    """Quote updates per vendor, symbol and UTC hour of event time."""
    return (
        quotes.withColumn("hour_start", floor_ts(F.col("event_ts"), MICROS_PER_HOUR))
        .groupBy("vendor", "symbol", "hour_start")
        .agg(F.count(F.lit(1)).alias("updates"))
    )


def in_range(rows: DataFrame, start, end, ts_col: str = "event_ts") -> DataFrame:
    """Rows with start <= ts < end; either bound may be None."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(ts_col) >= start)
    if end is not None:
        cond = cond & (F.col(ts_col) < end)
    return rows.where(cond)


def newest_first(rows: DataFrame, id_col: str, k: int = None) -> DataFrame:
    """Number each symbol's rows newest first by (event_ts, id) descending.

    With ``k``, keep the first k: Spark runs a per-task top-k before the
    shuffle, so a busy symbol ships at most k rows per task.  Without ``k``
    every row is numbered; the rows are range-partitioned so a busy symbol
    spans many tasks (see :func:`sequences.number_rows`)."""
    if k is not None:
        w = Window.partitionBy("vendor", "symbol").orderBy(
            F.col("event_ts").desc(), F.col(id_col).desc())
        return rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    numbered = number_rows(rows, ["vendor", "symbol"], [F.col("event_ts").desc(), F.col(id_col).desc()],
                           out="rank")
    return numbered.withColumn("rank", F.col("rank").cast("int"))


def day_tickers(universe: DataFrame, trades: DataFrame) -> DataFrame:
    """24-hour ticker of each (snapshot_id, rank, symbol, fetched_ts) over the
    trades later than a day before ``fetched_ts`` and not later than it.  The
    day falls on two UTC dates, by which trades are joined; symbols without a
    trade keep their row."""
    until = F.col("fetched_ts")
    since = until - F.make_dt_interval(F.lit(1))
    windows = universe.select("snapshot_id", "rank", "symbol", since.alias("since"), until.alias("until"),
                              F.explode(F.array_distinct(F.array(utc_date(since), utc_date(until)))).alias("date"))
    price, qty = F.col("price").cast("double"), F.col("qty").cast("double")
    open_, high, low, last, volume = ohlcv()
    found = (trades.withColumn("date", utc_date(F.col("event_ts"))).join(windows, ["symbol", "date"])
             .where((F.col("event_ts") > F.col("since")) & (F.col("event_ts") <= F.col("until")))
             .groupBy("snapshot_id", "rank")
             .agg(F.count(F.lit(1)).alias("trades"), open_, high, low, last.alias("last_price"), volume, F.sum(price * qty).alias("turnover")))
    first = F.col("open_price").cast("double")
    return universe.join(found, ["snapshot_id", "rank"], "left").select(
        "snapshot_id", "rank", "symbol", F.coalesce("trades", F.lit(0)).cast("long").alias("trades"),
        "open_price", "high_price", "low_price", "last_price", "volume", "turnover",
        (F.col("turnover") / F.col("volume").cast("double")).alias("average_price"),
        (100 * (F.col("last_price").cast("double") - first) / first).alias("change_percent"))


PREVAILING = ["quote_ts", "update_id", "bid_price", "ask_price"]


def prevailing_quotes(trades: DataFrame, quotes: DataFrame, span_micros: int = MICROS_PER_HOUR // 4) -> DataFrame:
    """Each trade with the latest quote of its vendor and symbol at or before
    its event time, by (event_ts, update_id); null where there is none.

    Trades and quotes are laid out on one time line per symbol, cut into spans,
    and the last quote is carried forward; so no task holds a whole symbol and
    no trade meets more than one quote.
    """
    from tickflow.plans.runtime import shared_dir
    shared_dir(trades.sparkSession)
    trade_fields = ["trade_id", "price", "is_buyer_maker"]
    quote = F.struct(F.col("event_ts").alias("quote_ts"), *PREVAILING[1:])
    key = ["vendor", "symbol", "event_ts"]
    line = quotes.select(*key, F.struct(F.lit(0).alias("kind"), F.col("update_id").alias("id")).alias("turn"),
                         quote.alias("quote"), F.lit(None).cast(trades.select(F.struct(*trade_fields)).schema[0].dataType).alias("trade"))
    line = line.unionByName(trades.select(
        *key, F.struct(F.lit(1).alias("kind"), F.col("trade_id").alias("id")).alias("turn"),
        F.lit(None).cast(line.schema["quote"].dataType).alias("quote"), F.struct(*trade_fields).alias("trade")))
    line = line.checkpoint(eager=True)
    found = last_before(line, ["vendor", "symbol"], floor_ts(F.col("event_ts"), span_micros), ["event_ts", "turn"], "quote", "last")
    return found.where(F.col("trade").isNotNull()).select(*key, "trade.*", *[F.col(f"last.{c}").alias(c) for c in PREVAILING]).select(
        "vendor", "symbol", "event_ts", *trade_fields, *PREVAILING)


def bar_drift(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Stored bars that disagree with recomputed ones, over the stored
    bars' symbols and minute span: 'only_stored', 'only_recomputed' or
    'differs' (any of the five values), with both sides' values.  Equal
    bars are not listed."""
    key = ["vendor", "symbol", "bucket_minute"]
    span = stored.groupBy("vendor", "symbol").agg(
        F.min("bucket_minute").alias("_lo"), F.max("bucket_minute").alias("_hi"))
    fresh = (recomputed.join(span, ["vendor", "symbol"])
             .where(F.col("bucket_minute").between(F.col("_lo"), F.col("_hi"))).drop("_lo", "_hi"))
    left = stored.select(*key, *[F.col(c).alias("stored_" + c) for c in BAR_VALUES], F.lit(True).alias("_s"))
    right = fresh.select(*key, *[F.col(c).alias("recomputed_" + c) for c in BAR_VALUES], F.lit(True).alias("_r"))
    both = left.join(right, key, "full_outer")
    same = F.lit(True)
    for c in BAR_VALUES:
        same = same & F.col("stored_" + c).eqNullSafe(F.col("recomputed_" + c))
    status = (F.when(F.col("_r").isNull(), F.lit("only_stored"))
              .when(F.col("_s").isNull(), F.lit("only_recomputed"))
              .when(~same, F.lit("differs")))
    return both.withColumn("status", status).where(F.col("status").isNotNull()).select(
        *key, "status", *["stored_" + c for c in BAR_VALUES], *["recomputed_" + c for c in BAR_VALUES])
