"""Captured frames: de-duplication of capture rows, JSON decoding, payload
unwrapping, normalization into flat records and the reject split.

Each frame is parsed once into a variant column; the normalizers then read
fields by exact key, so ``b`` (bid price) and ``B`` (bid size) stay apart.
"""

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.config import DEFAULT_VENDOR
from tickflow.functions import json as J

# Price and size keys each frame kind needs, in record order.
TRADE_NUMBERS = {"price": "p", "qty": "q"}
BOOK_NUMBERS = {"bid_price": "b", "bid_qty": "B", "ask_price": "a", "ask_qty": "A"}


def distinct_frames(frames: DataFrame) -> DataFrame:
    """One row per frame_id.  Repeated capture rows are identical, so any
    copy may stand for them; the shuffle carries one row per key after the
    map-side partial de-duplication."""
    return frames.dropDuplicates(["frame_id"])


def captured_frames(frames: DataFrame, kind: str = None) -> DataFrame:
    """Rows that hold a frame (not a lost connection), optionally of one kind."""
    cond = F.col("status") == "frame"
    if kind is not None:
        cond = cond & (F.col("kind") == kind)
    return frames.where(cond)


def decode(frames: DataFrame) -> DataFrame:
    """Add ``message`` (variant of raw, null when not JSON), ``payload``
    (the value under 'data' when present, else the message) and
    ``outcome``: 'bad_json', 'bad_payload' or 'ok'.

    The text is parsed exactly once per row: the parsed columns come out of
    a one-row generator, which filters and projections above are not
    rewritten through, so later predicates read the parsed value instead of
    re-parsing the text."""
    parsed = J.with_parsed(frames, F.col("raw"), "message")
    unwrapped = J.materialize(parsed, payload=J.unwrap(F.col("message")))
    return J.materialize(
        unwrapped,
        outcome=F.when(F.col("message").isNull(), F.lit("bad_json"))
        .when(~J.is_object(F.col("payload")), F.lit("bad_payload"))
        .otherwise(F.lit("ok")),
    )


def unwrap_frame_payloads(frames: DataFrame) -> DataFrame:
    """Per captured frame: decode outcome and sorted payload keys."""
    decoded = decode(captured_frames(frames))
    return decoded.select(
        "frame_id",
        "kind",
        "outcome",
        F.when(F.col("outcome") == "ok", J.object_keys(F.col("payload"))).alias("payload_keys"),
    )


@lru_cache(maxsize=None)
def _numbers_ok() -> Column:
    """Whether the payload holds every number its frame kind needs.
    Expressions are immutable, so each is built once per process."""
    kind = F.col("kind")
    p = F.col("payload")
    trade_ok = F.lit(True)
    for key in TRADE_NUMBERS.values():
        trade_ok = trade_ok & J.number_text(p, key).isNotNull()
    book_ok = F.lit(True)
    for key in BOOK_NUMBERS.values():
        book_ok = book_ok & J.number_text(p, key).isNotNull()
    return F.when(kind == "trade", trade_ok).when(kind == "book", book_ok).otherwise(F.lit(False))


@lru_cache(maxsize=None)
def _reject_reason() -> Column:
    return (
        F.when(F.col("outcome") != "ok", F.col("outcome"))
        .when(~_numbers_ok(), F.lit("bad_number"))
    )


def classify(frames: DataFrame) -> DataFrame:
    """Add ``reject_reason`` (first of bad_json, bad_payload, bad_number;
    null when accepted) and ``accepted`` to decoded frames."""
    decoded = decode(frames)
    return J.materialize(decoded, reject_reason=_reject_reason()).withColumn(
        "accepted", F.col("reject_reason").isNull()
    )


def split_frame_rejects(frames: DataFrame) -> DataFrame:
    """One row per captured frame with its reject reason, if any."""
    return classify(captured_frames(frames)).select(
        "frame_id", "kind", "shard", "accepted", "reject_reason"
    )


def split_with_texts(classified: DataFrame) -> DataFrame:
    """Every classified frame with its reject reason; the rejected ones keep
    their text, so that they can be inspected."""
    return classified.select(
        "frame_id", "vendor", "kind", "shard", "recv_ts", "accepted", "reject_reason",
        F.when(~F.col("accepted"), F.col("raw")).alias("raw"))


@lru_cache(maxsize=None)
def _trade_fields(vendor: str) -> tuple:
    return tuple(_build_trade_fields(vendor))


@lru_cache(maxsize=None)
def _book_fields(vendor: str) -> tuple:
    return tuple(_build_book_fields(vendor))


def trade_fields(vendor: str = DEFAULT_VENDOR) -> list:
    """Record columns of an accepted trade frame, from ``payload``."""
    return list(_trade_fields(vendor))


def book_fields(vendor: str = DEFAULT_VENDOR) -> list:
    """Record columns of an accepted book frame, from ``payload``."""
    return list(_book_fields(vendor))


def _build_trade_fields(vendor: str) -> list:
    p = F.col("payload")
    return [
        F.lit(vendor).alias("vendor"),
        J.as_string(p, "s").alias("symbol"),
        J.as_long(p, "E").alias("event_time"),
        J.as_long(p, "t").alias("trade_id"),
        J.lenient_double(p, "p").alias("price"),
        J.lenient_double(p, "q").alias("qty"),
        J.truthy(p, "m").alias("is_buyer_maker"),
    ]


def _build_book_fields(vendor: str) -> list:
    p = F.col("payload")
    return [
        F.lit(vendor).alias("vendor"),
        J.as_string(p, "s").alias("symbol"),
        J.as_long(p, "E").alias("event_time"),
        J.as_long(p, "u").alias("update_id"),
    ] + [J.lenient_double(p, key).alias(name) for name, key in BOOK_NUMBERS.items()]


def normalize_trade_frames(frames: DataFrame, vendor: str = DEFAULT_VENDOR,
                           extra: tuple = ()) -> DataFrame:
    """Accepted trade frames as flat seven-field trade records."""
    accepted = classify(captured_frames(frames, "trade")).where(F.col("accepted"))
    return accepted.select("frame_id", *extra, *trade_fields(vendor))


def normalize_book_frames(frames: DataFrame, vendor: str = DEFAULT_VENDOR,
                          extra: tuple = ()) -> DataFrame:
    """Accepted book frames as flat eight-field best bid/ask records."""
    accepted = classify(captured_frames(frames, "book")).where(F.col("accepted"))
    return accepted.select("frame_id", *extra, *book_fields(vendor))
