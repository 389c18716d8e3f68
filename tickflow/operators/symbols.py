"""Symbol universe: watchlists, exchange listing selection and status
changes, and idempotent dimension seeding."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.config import DEFAULT_WATCHLIST
from tickflow.operators.topics import fold


def parse_watchlists(settings: DataFrame, default: str = DEFAULT_WATCHLIST) -> DataFrame:
    """(config_id, position, symbol): each setting's items trimmed, lower-cased,
    blanks and repeats dropped, numbered from 1 in their first order.  An
    absent setting gives the default list."""
    csv = F.coalesce(F.col("symbols_csv"), F.lit(default))
    items = settings.select("config_id", F.posexplode(F.split(csv, ",")).alias("pos", "raw"))
    items = items.withColumn("symbol", fold(F.col("raw"))).where(F.length("symbol") > 0)
    first = items.groupBy("config_id", "symbol").agg(F.min("pos").alias("pos"))
    order = Window.partitionBy("config_id").orderBy("pos")
    return first.select("config_id", F.row_number().over(order).cast("int").alias("position"), "symbol")


def subscribed(rows: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Rows whose lower-cased symbol is on the watchlist; symbols are kept
    as stored."""
    items = watchlist.select(F.col("symbol").alias("_item")).distinct()
    return rows.join(items, F.lower(rows["symbol"]) == items["_item"], "left_semi")


def silent_symbols(watchlists: DataFrame, ticks: DataFrame) -> DataFrame:
    """(config_id, symbol) items with no tick whose lower-cased symbol matches."""
    active = ticks.select(F.lower("symbol").alias("symbol")).distinct()
    return watchlists.join(active, "symbol", "left_anti").select("config_id", "symbol")


def listing_entries(listings: DataFrame) -> DataFrame:
    """One row per listed entry with its position in the snapshot array."""
    return listings.select(
        "snapshot_id", "fetched_ts", F.posexplode("symbols").alias("pos", "e")
    ).select("snapshot_id", "fetched_ts", "pos", "e.symbol", "e.status", "e.baseAsset", "e.quoteAsset")


def first_entries(entries: DataFrame) -> DataFrame:
    """Per snapshot and symbol, the fields of its first entry."""
    pick = F.min_by(F.struct("status", "baseAsset", "quoteAsset"), "pos")
    return (entries.where(F.col("symbol").isNotNull())
            .groupBy("snapshot_id", "symbol").agg(pick.alias("_e"))
            .select("snapshot_id", "symbol", "_e.status", "_e.baseAsset", "_e.quoteAsset"))


LEVERAGED = "(UP|DOWN)$"


def trading_universe(listings: DataFrame, quote: str = "USDT", n: int = 100,
                     match_base: bool = False) -> DataFrame:
    """Per snapshot, the first ``n`` distinct symbols in code-point order
    that are trading against ``quote`` and are not leveraged tokens.  The
    token rule tests the symbol itself, or the base asset with
    ``match_base``."""
    entries = listing_entries(listings).where(
        (F.col("status") == "TRADING") & (F.col("quoteAsset") == quote) & F.col("symbol").isNotNull())
    tested = F.col("baseAsset") if match_base else F.col("symbol")
    kept = entries.where(~F.coalesce(tested.rlike(LEVERAGED), F.lit(False)))
    order = Window.partitionBy("snapshot_id").orderBy("symbol")
    ranked = kept.select("snapshot_id", "symbol").distinct().withColumn(
        "rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= n).select("snapshot_id", "rank", "symbol")


def latest_snapshot(listings: DataFrame) -> DataFrame:
    """The one snapshot with the greatest fetched_ts."""
    newest = listings.agg(F.max_by("snapshot_id", "fetched_ts").alias("snapshot_id"))
    return listings.join(newest, "snapshot_id", "left_semi")


def status_changes(listings: DataFrame) -> DataFrame:
    """Symbols whose status changed, appeared or disappeared between each
    snapshot and the one fetched before it."""
    statuses = first_entries(listing_entries(listings)).select("snapshot_id", "symbol", "status")
    # One row per snapshot: a small table even when entries are many.
    order = Window.orderBy("fetched_ts", "snapshot_id")
    links = listings.select("snapshot_id", "fetched_ts").withColumn(
        "prev_id", F.lag("snapshot_id").over(order)).where(F.col("prev_id").isNotNull())
    new = statuses.join(links.select("snapshot_id"), "snapshot_id").select(
        "snapshot_id", "symbol", F.col("status").alias("new_status"))
    prev = links.select(F.col("snapshot_id").alias("_later"), F.col("prev_id").alias("snapshot_id"))
    old = statuses.join(prev, "snapshot_id").select(
        F.col("_later").alias("snapshot_id"), "symbol", F.col("status").alias("old_status"))
    both = new.join(old, ["snapshot_id", "symbol"], "full_outer")
    return both.where(~F.col("old_status").eqNullSafe(F.col("new_status"))).select(
        "snapshot_id", "symbol", "old_status", "new_status")


def missing_dimension_rows(dim: DataFrame, candidates: DataFrame, key: str) -> DataFrame:
    """Candidate rows whose key is not in ``dim`` (an existing row wins)."""
    return candidates.join(dim.select(key).where(F.col(key).isNotNull()), key, "left_anti")


def listed_symbols(listings: DataFrame) -> DataFrame:
    """Symbols of the latest listing as symbol-table rows, first entry wins."""
    entries = first_entries(listing_entries(latest_snapshot(listings)))
    return entries.select(
        "symbol", F.col("baseAsset").alias("base_asset"), F.col("quoteAsset").alias("quote_asset"),
        F.lit(None).cast("decimal(38,18)").alias("tick_size"),
        F.lit(None).cast("decimal(38,18)").alias("lot_size"))
