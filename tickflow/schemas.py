"""Declared schemas of the inputs, records and stored tables.

Nothing is inferred: every read passes one of these schemas, and a missing
declared column fails the read.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Exact price and size type of the stored tables.
DEC = DecimalType(38, 18)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


FRAME_LOG = _schema(
    ("frame_id", LongType()),
    ("vendor", StringType()),
    ("kind", StringType()),
    ("shard", StringType()),
    ("seq", LongType()),
    ("recv_ts", TimestampType()),
    ("wait_s", DoubleType()),
    ("status", StringType()),
    ("raw", StringType()),
)

TOPIC_LOG = _schema(
    ("topic", StringType()),
    ("log_partition", IntegerType()),
    ("log_offset", LongType()),
    ("log_ts", TimestampType()),
    ("key", BinaryType()),
    ("value", BinaryType()),
)

SYMBOLS = _schema(
    ("symbol", StringType()),
    ("base_asset", StringType()),
    ("quote_asset", StringType()),
    ("tick_size", DEC),
    ("lot_size", DEC),
)

LISTING_ENTRY = _schema(
    ("symbol", StringType()),
    ("status", StringType()),
    ("baseAsset", StringType()),
    ("quoteAsset", StringType()),
)

EXCHANGE_LISTINGS = _schema(
    ("snapshot_id", LongType()),
    ("fetched_ts", TimestampType()),
    ("server_time_ms", LongType()),
    ("symbols", ArrayType(LISTING_ENTRY, True)),
)

WATCHLISTS = _schema(
    ("config_id", LongType()),
    ("set_ts", TimestampType()),
    ("name", StringType()),
    ("symbols_csv", StringType()),
)

QUOTE_SNAPSHOT = _schema(
    ("symbol", StringType()),
    ("vendor", StringType()),
    ("update_id", LongType()),
    ("event_ts", TimestampType()),
    ("bid_price", DEC),
    ("bid_qty", DEC),
    ("ask_price", DEC),
    ("ask_qty", DEC),
    ("ingest_ts", TimestampType()),
)

BAR_HISTORY = _schema(
    ("symbol", StringType()),
    ("vendor", StringType()),
    ("bucket_minute", TimestampType()),
    ("open_price", DEC),
    ("high_price", DEC),
    ("low_price", DEC),
    ("close_price", DEC),
    ("volume", DEC),
)

# Flat records as the feed publishes them (JSON numbers are doubles).
TRADE_RECORD = _schema(
    ("vendor", StringType()),
    ("symbol", StringType()),
    ("event_time", LongType()),
    ("trade_id", LongType()),
    ("price", DoubleType()),
    ("qty", DoubleType()),
    ("is_buyer_maker", BooleanType()),
)

BOOK_RECORD = _schema(
    ("vendor", StringType()),
    ("symbol", StringType()),
    ("event_time", LongType()),
    ("update_id", LongType()),
    ("bid_price", DoubleType()),
    ("bid_qty", DoubleType()),
    ("ask_price", DoubleType()),
    ("ask_qty", DoubleType()),
)

# Stored tables.  event_date (UTC date of event_ts) is the partition column;
# log_partition and log_offset tell which record a tick came from, and untimed
# marks quotes stored under their log time for want of an event time.
TRADES_TABLE = _schema(
    ("vendor", StringType()),
    ("symbol", StringType()),
    ("trade_id", LongType()),
    ("event_time_ms", LongType()),
    ("event_ts", TimestampType()),
    ("price", DEC),
    ("qty", DEC),
    ("is_buyer_maker", BooleanType()),
    ("ingest_ts", TimestampType()),
    ("log_partition", IntegerType()),
    ("log_offset", LongType()),
    ("event_date", DateType()),
)

BOOK_TABLE = _schema(
    ("vendor", StringType()),
    ("symbol", StringType()),
    ("update_id", LongType()),
    ("event_time_ms", LongType()),
    ("event_ts", TimestampType()),
    ("bid_price", DEC),
    ("bid_qty", DEC),
    ("ask_price", DEC),
    ("ask_qty", DEC),
    ("ingest_ts", TimestampType()),
    ("untimed", BooleanType()),
    ("log_partition", IntegerType()),
    ("log_offset", LongType()),
    ("event_date", DateType()),
)

BARS_TABLE = _schema(
    ("vendor", StringType()),
    ("symbol", StringType()),
    ("bucket_minute", TimestampType()),
    ("open_price", DEC),
    ("high_price", DEC),
    ("low_price", DEC),
    ("close_price", DEC),
    ("volume", DEC),
    ("bar_date", DateType()),
)

LATEST_TABLE = _schema(
    ("vendor", StringType()),
    ("symbol", StringType()),
    ("update_id", LongType()),
    ("event_ts", TimestampType()),
    ("bid_price", DEC),
    ("bid_qty", DEC),
    ("ask_price", DEC),
    ("ask_qty", DEC),
    ("ingest_ts", TimestampType()),
)

# Records as the feed publishes them, with the frame each came from.
PUBLISHED_TABLE = _schema(
    ("frame_id", LongType()),
    ("recv_ts", TimestampType()),
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
)

# What became of the records of each delivery.
ACCOUNT_TABLE = _schema(
    ("delivery", IntegerType()),
    ("outcome", StringType()),
    ("records", LongType()),
    ("topic", StringType()),
)

# Records per key so far, and their running counts.
KEY_COUNTS_TABLE = _schema(("topic", StringType()), ("key", BinaryType()), ("records", LongType()))
RUNNING_COUNTS_TABLE = _schema(
    ("records_seen", LongType()),
    ("key", BinaryType()),
    ("count", LongType()),
    ("topic", StringType()),
)

# Receive waits of a connection on one day, as a mergeable quantile sketch.
WAITS_TABLE = _schema(("vendor", StringType()), ("shard", StringType()), ("sketch", BinaryType()), ("day", DateType()))

# Records set aside, whole, so that they can be inspected and judged again.
QUARANTINE_TABLE = _schema(
    ("topic", StringType()),
    ("log_partition", IntegerType()),
    ("log_offset", LongType()),
    ("log_ts", TimestampType()),
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("violations", ArrayType(StringType(), True)),
    ("reason", StringType()),
)

VENDORS_TABLE = _schema(("vendor", StringType()))

_UPKEEP = ("untimed", "log_partition", "log_offset", "event_date")
TRADE_COLUMNS = [f.name for f in TRADES_TABLE.fields if f.name not in _UPKEEP]
BOOK_COLUMNS = [f.name for f in BOOK_TABLE.fields if f.name not in _UPKEEP]
BAR_COLUMNS = [f.name for f in BARS_TABLE.fields if f.name != "bar_date"]
