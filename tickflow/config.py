"""Names and defaults shared by the jobs."""

# Vendor of the captured feed, and the one row of the vendor table.
DEFAULT_VENDOR = "binance"

# Topic names the feed publishes to.
TRADE_TOPIC = "market.trades.raw"
BOOK_TOPIC = "market.book_ticker.raw"

# Raw ticks expire this many hours after their event time.
RETENTION_HOURS = 168

# Upper bounds (seconds) of the receive-wait histogram; +Infinity is appended.
WAIT_BUCKETS = (0.01, 0.05, 0.1, 0.5, 1.0, 5.0, 10.0)

# Width of the per-connection rate windows (the metrics scrape interval).
RATE_WINDOW_SECONDS = 15

# Watchlist used when a subscription setting is absent.
DEFAULT_WATCHLIST = "btcusdt"
