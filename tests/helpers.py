"""Builders of small inputs for tests."""

import json
from datetime import datetime, timedelta, timezone

from tickflow import schemas

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
T0_MS = 1704067200000


def frame_rows(raws, kind="trade", shard=None, start_id=1):
    """frame_log rows for raw texts, one per text, in order."""
    rows = []
    for i, raw in enumerate(raws):
        fid = start_id + i
        rows.append((fid, "binance", kind, shard or f"{kind}-1", fid, T0 + timedelta(seconds=fid),
                     0.01 * fid, "frame", raw))
    return rows


def frames_df(spark, raws, kind="trade"):
    return spark.createDataFrame(frame_rows(raws, kind), schemas.FRAME_LOG)


def topic_row(topic, offset, record, log_ms=None, partition=0, raw_value=None):
    """A topic_log row holding ``record`` as JSON (nulls kept)."""
    value = raw_value if raw_value is not None else json.dumps(record).encode()
    symbol = record.get("symbol") if isinstance(record, dict) else None
    key = symbol.encode() if symbol else None
    log_ts = T0 + timedelta(milliseconds=(log_ms if log_ms is not None else offset * 1000))
    return (topic, partition, offset, log_ts, key, value)


def trade(symbol, offset_ms, trade_id, price, qty, maker=False):
    return {"vendor": "binance", "symbol": symbol, "event_time": T0_MS + offset_ms, "trade_id": trade_id,
            "price": price, "qty": qty, "is_buyer_maker": maker}


def quote(symbol, offset_ms, update_id, bid, bid_qty, ask, ask_qty):
    return {"vendor": "binance", "symbol": symbol, "event_time": T0_MS + offset_ms, "update_id": update_id,
            "bid_price": bid, "bid_qty": bid_qty, "ask_price": ask, "ask_qty": ask_qty}


def symbols_df(spark, names):
    return spark.createDataFrame([(n, None, None, None, None) for n in names], schemas.SYMBOLS)


def topic_df(spark, rows):
    return spark.createDataFrame(rows, schemas.TOPIC_LOG)


def write_dataset(spark, df, base_dir, name):
    """Write ``df`` as dataset ``name`` (a folder of Parquet files)."""
    df.coalesce(1).write.mode("overwrite").parquet(f"{base_dir}/{name}.parquet")
