"""tickflow: Spark jobs for crypto market tick data.

Captured exchange frames become typed trade and best bid/ask records, which are
published to two topics, replayed, conformed to exact decimal table rows,
checked against the table constraints, de-duplicated and stored.  From the
stored ticks the library keeps one-minute OHLCV bars and a latest-quote
snapshot current, and it reports feed health per connection.  Every operator is
a plain ``DataFrame -> DataFrame`` function, so the same code runs in batch and
in Structured Streaming.
"""

__version__ = "0.1.0"
