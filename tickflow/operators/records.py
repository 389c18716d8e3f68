"""Topic records: encoding normalized records into (topic, key, value) rows,
replaying them into typed fields, and conforming them to table rows."""

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow import schemas
from tickflow.config import BOOK_TOPIC, TRADE_TOPIC
from tickflow.functions import json as J
from tickflow.functions.time import millis_to_ts

TRADE_FIELDS = schemas.TRADE_RECORD.fieldNames()
BOOK_FIELDS = schemas.BOOK_RECORD.fieldNames()


def symbol_key(symbol_col: str = "symbol"):
    """Message key: UTF-8 bytes of the symbol; null when null or empty."""
    return F.nullif(F.col(symbol_col), F.lit("")).cast("binary")


def finite_or_null(c: Column) -> Column:
    """A double with NaN and infinities replaced by null: JSON has no token
    for them, and Spark would otherwise write them as strings."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def record_json(fields: list, schema) -> Column:
    """UTF-8 JSON bytes of a record's fields, nulls written out."""
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    cols = [finite_or_null(F.col(c)).alias(c) if types.get(c) == "double" else F.col(c) for c in fields]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).cast("binary")


def encode_records(records: DataFrame, topic: str, fields: list, schema) -> DataFrame:
    """Add topic, key and value: the record as UTF-8 JSON with nulls kept."""
    return records.withColumn("topic", F.lit(topic)).withColumn(
        "key", symbol_key()
    ).withColumn("value", record_json(fields, schema))


def encode_trades(records: DataFrame, topic: str = TRADE_TOPIC) -> DataFrame:
    """Trade records as rows of the trade topic."""
    return encode_records(records, topic, TRADE_FIELDS, schemas.TRADE_RECORD)


def encode_book(records: DataFrame, topic: str = BOOK_TOPIC) -> DataFrame:
    """Quote records as rows of the quote topic."""
    return encode_records(records, topic, BOOK_FIELDS, schemas.BOOK_RECORD)


def decode_records(log: DataFrame, trade_topic: str = TRADE_TOPIC,
                   book_topic: str = BOOK_TOPIC) -> DataFrame:
    """Typed fields of every topic row.

    ``decodable`` is true when the value is UTF-8 JSON text of an object.
    Fields are read by exact name; those of the other record kind are null.
    """
    is_trade = (F.col("topic") == trade_topic) & F.col("decodable")
    is_book = (F.col("topic") == book_topic) & F.col("decodable")
    both = F.col("decodable") & ((F.col("topic") == trade_topic) | (F.col("topic") == book_topic))
    rv = F.col("v")
    return (
        J.materialize(parsed_values(log), decodable=J.is_object(F.col("v")))
        .select(
            "topic",
            "log_partition",
            "log_offset",
            "log_ts",
            F.when(F.col("key").isNotNull(), F.col("key").cast("string")).alias("key_text"),
            "decodable",
            F.when(both, J.as_string(rv, "vendor")).alias("vendor"),
            F.when(both, J.as_string(rv, "symbol")).alias("symbol"),
            F.when(both, J.as_long(rv, "event_time")).alias("event_time"),
            F.when(is_trade, J.as_long(rv, "trade_id")).alias("trade_id"),
            F.when(is_book, J.as_long(rv, "update_id")).alias("update_id"),
            F.when(is_trade, J.as_double(rv, "price")).alias("price"),
            F.when(is_trade, J.as_double(rv, "qty")).alias("qty"),
            F.when(is_trade, F.try_variant_get(rv, "$.is_buyer_maker", "boolean")).alias("is_buyer_maker"),
            F.when(is_book, J.as_double(rv, "bid_price")).alias("bid_price"),
            F.when(is_book, J.as_double(rv, "bid_qty")).alias("bid_qty"),
            F.when(is_book, J.as_double(rv, "ask_price")).alias("ask_price"),
            F.when(is_book, J.as_double(rv, "ask_qty")).alias("ask_qty"),
        )
    )


def parsed_values(log: DataFrame) -> DataFrame:
    """Add ``v``, the variant of each record value (null when the value is
    not UTF-8 JSON)."""
    return J.with_parsed(log, F.when(F.is_valid_utf8(F.col("value")), F.col("value").cast("string")), "v")


def _decoded_topic(log: DataFrame, topic: str, keep_undecodable: bool = False) -> DataFrame:
    """Rows of one topic with their variant value and ``decodable`` flag;
    only the decodable ones unless ``keep_undecodable``."""
    parsed = J.materialize(parsed_values(log.where(F.col("topic") == topic)),
                           decodable=J.is_object(F.col("v")))
    return parsed if keep_undecodable else parsed.where(F.col("decodable"))


def _event_columns(v):
    ms = J.as_long(v, "event_time")
    return [ms.alias("event_time_ms"), millis_to_ts(ms).alias("event_ts")]


@lru_cache(maxsize=None)
def _trade_row_columns() -> tuple:
    v = F.col("v")
    return (
        J.as_string(v, "vendor").alias("vendor"),
        J.as_string(v, "symbol").alias("symbol"),
        J.as_long(v, "trade_id").alias("trade_id"),
        *_event_columns(v),
        J.as_decimal(v, "price").alias("price"),
        J.as_decimal(v, "qty").alias("qty"),
        F.try_variant_get(v, "$.is_buyer_maker", "boolean").alias("is_buyer_maker"),
    )


@lru_cache(maxsize=None)
def _book_row_columns() -> tuple:
    v = F.col("v")
    return (
        J.as_string(v, "vendor").alias("vendor"),
        J.as_string(v, "symbol").alias("symbol"),
        J.as_long(v, "update_id").alias("update_id"),
        *_event_columns(v),
        *[J.as_decimal(v, c).alias(c) for c in ("bid_price", "bid_qty", "ask_price", "ask_qty")],
    )


def conform_trade_ticks(log: DataFrame, ingest_ts, topic: str = TRADE_TOPIC,
                        keep_undecodable: bool = False, carried: tuple = ()) -> DataFrame:
    """Trade records as trade-table rows: epoch-ms time and its instant,
    DECIMAL(38,18) price and size taken from the JSON spelling (null when
    null, NaN, infinite or at least 1e20), and the load's start time.
    Nothing is dropped or checked.  With ``keep_undecodable`` the records
    that are not JSON objects stay too, flagged by ``decodable``; columns of
    the log named in ``carried`` are kept."""
    extra = [*carried, *(["decodable"] if keep_undecodable else [])]
    return _decoded_topic(log, topic, keep_undecodable).select(
        "log_partition", "log_offset", "log_ts", *_trade_row_columns(), ingest_ts.alias("ingest_ts"), *extra)


def conform_book_ticks(log: DataFrame, ingest_ts, topic: str = BOOK_TOPIC,
                       keep_undecodable: bool = False, carried: tuple = ()) -> DataFrame:
    """Quote records as quote-table rows, by the rules of
    :func:`conform_trade_ticks`."""
    extra = [*carried, *(["decodable"] if keep_undecodable else [])]
    return _decoded_topic(log, topic, keep_undecodable).select(
        "log_partition", "log_offset", "log_ts", *_book_row_columns(), ingest_ts.alias("ingest_ts"), *extra)


def conform_frame_trades(records: DataFrame) -> DataFrame:
    """Normalized trade records (from frames) as trade-table rows; price and
    size come from the frame's spelled numbers in ``payload``."""
    p = F.col("payload")
    return records.select(
        "*",
        F.col("event_time").alias("event_time_ms"),
        millis_to_ts(F.col("event_time")).alias("event_ts"),
        J.lenient_decimal(p, "p").alias("price_dec"),
        J.lenient_decimal(p, "q").alias("qty_dec"),
    )
