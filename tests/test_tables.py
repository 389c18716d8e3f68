"""Stored-table upkeep: idempotent loads, retention boundary, snapshot
merges, bar refresh and dimension seeding.

Records in these tests are made up for the tests."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tests.conftest import rows_of
from tests.helpers import T0, T0_MS, quote, symbols_df, topic_df, topic_row, trade, write_dataset
from tickflow import schemas
from tickflow.config import BOOK_TOPIC, TRADE_TOPIC
from tickflow.plans import storage, symbols, tables, ticks
from tickflow.plans.runtime import new_run_dir


def _base(spark, tmp_path, rows, extra=None):
    base = str(tmp_path / "base")
    write_dataset(spark, topic_df(spark, rows), base, "topic_log")
    write_dataset(spark, symbols_df(spark, ["BTCUSDT", "ETHUSDT"]), base, "symbols")
    for name, df in (extra or {}).items():
        write_dataset(spark, df, base, name)
    return base


def test_loading_twice_changes_nothing(spark, sf):
    stored = tables.MarketTables(new_run_dir(spark, "twice"))
    first = rows_of(tables.load_trade_table(spark, sf, stored))
    again = tables.load_trade_table(spark, sf, stored)
    assert rows_of(again) == first
    assert rows_of(again.drop("ingest_ts")) == rows_of(ticks.dedup_trade_ticks(spark, sf), again.drop("ingest_ts").columns)


def test_retention_boundary(spark, tmp_path):
    as_of = datetime(2024, 1, 9, tzinfo=timezone.utc)

    def age(ms):
        return int(((as_of - timedelta(hours=168)) - T0).total_seconds() * 1000) + ms

    rows = [topic_row(TRADE_TOPIC, i, trade("BTCUSDT", age(d), i + 1, 1, 1)) for i, d in enumerate((1, 0, -1))]
    rows.append(topic_row(TRADE_TOPIC, 3, trade("BTCUSDT", age(5 * 86_400_000), 9, 1, 1)))
    base = _base(spark, tmp_path, rows)
    kept = tables.expire_raw_ticks(spark, base, as_of=as_of)
    assert sorted(r.tick_id for r in kept.collect()) == [1, 9]


def test_snapshot_keeps_newer_stored_quote(spark, tmp_path):
    stored_ts = datetime(2024, 1, 1, 0, 0, 1, tzinfo=timezone.utc)
    loaded = datetime(2023, 12, 31, tzinfo=timezone.utc)
    snap = spark.createDataFrame(
        [("BTCUSDT", "binance", 8, stored_ts, 1, 1, 2, 1, loaded)],
        "symbol string, vendor string, update_id bigint, event_ts timestamp, bid_price int, bid_qty int, "
        "ask_price int, ask_qty int, ingest_ts timestamp").select(
        *[F.col(f.name).cast(f.dataType) for f in schemas.QUOTE_SNAPSHOT.fields])
    rows = [topic_row(BOOK_TOPIC, 0, quote("BTCUSDT", 1000, 7, 5, 5, 6, 5)),
            topic_row(BOOK_TOPIC, 1, quote("BTCUSDT", 500, 9, 5, 5, 6, 5)),
            topic_row(BOOK_TOPIC, 2, quote("ETHUSDT", 10, 1, 5, 5, 6, 5))]
    base = _base(spark, tmp_path, rows, {"quote_snapshot": snap})
    out = {r.symbol: r for r in tables.merge_latest_quotes(spark, base).collect()}
    assert out["BTCUSDT"].update_id == 8 and out["BTCUSDT"].ingest_ts.year == 2023
    assert out["ETHUSDT"].update_id == 1


def test_refresh_replaces_touched_minutes_only(spark, tmp_path):

    def minute(m):
        return T0 + timedelta(minutes=m)

    history = spark.createDataFrame(
        [("BTCUSDT", "binance", minute(0), 9, 9, 9, 9, 9), ("BTCUSDT", "binance", minute(5), 7, 7, 7, 7, 7)],
        "symbol string, vendor string, bucket_minute timestamp, open_price int, high_price int, "
        "low_price int, close_price int, volume int").select(
        *[F.col(f.name).cast(f.dataType) for f in schemas.BAR_HISTORY.fields])
    rows = [topic_row(TRADE_TOPIC, 0, trade("BTCUSDT", 1000, 1, 2, 1)),
            topic_row(TRADE_TOPIC, 1, trade("BTCUSDT", 120_000, 2, 3, 1))]
    base = _base(spark, tmp_path, rows, {"bar_history": history})
    out = {(r.bucket_minute.timestamp() * 1000 - T0_MS) // 60000: int(r.close_price)
           for r in tables.refresh_minute_bars(spark, base).collect()}
    assert out == {0: 2, 2: 3, 5: 7}


def test_seeding_symbols_twice_adds_nothing(spark, sf):
    table = new_run_dir(spark, "seed") + "/symbols"
    first = rows_of(symbols.seed_symbol_dimension(spark, sf, table))
    assert rows_of(symbols.seed_symbol_dimension(spark, sf, table)) == first
    keys = [r.symbol for r in symbols.seed_symbol_dimension(spark, sf, table).collect()]
    assert len(keys) == len(set(keys))


def test_retention_holds_for_tables_of_an_earlier_process(spark, tmp_path):
    as_of = datetime(2024, 1, 9, tzinfo=timezone.utc)
    old, new = (trade("BTCUSDT", days * 86_400_000 + 5, i, i, 1) for i, days in ((1, 0), (2, 6)))
    base = _base(spark, tmp_path, [topic_row(TRADE_TOPIC, 0, old), topic_row(TRADE_TOPIC, 1, new)])
    stored = tables.MarketTables(new_run_dir(spark, "earlier"))
    bars = rows_of(tables.load_market_tables(spark, base, stored))
    storage._WRITTEN.clear()
    left = tables.expire_tables(spark, stored, as_of)
    assert [r.trade_id for r in tables.read_trades(spark, stored).collect()] == [2]
    assert len(left) == 1 and storage.exists(spark, left[0])  # for its owner to remove
    # A late trade of an expired minute is rejected, and its bar stays.
    late = _base(spark, tmp_path / "late", [topic_row(TRADE_TOPIC, 2, trade("BTCUSDT", 9, 3, 7, 1))])
    assert rows_of(tables.load_market_tables(spark, late, stored)) == bars
    assert [(r.reason, r.log_offset) for r in tables.read_quarantine(spark, stored).collect()] == [("expired", 2)]


def test_unfinished_write_is_ignored(spark, tmp_path):
    path, row = str(tmp_path / "latest"), spark.createDataFrame([("BTCUSDT",)], "symbol string")
    storage.replace_table(spark, row, path, row.schema)
    storage.write_parts(spark, row, path, row.schema)  # a stop before the switch
    assert storage.read_table(spark, path, row.schema).count() == 1
    assert len(storage.superseded(spark, path)) == 1
    assert storage.reclaim(spark, path) == [] == storage.superseded(spark, path)
    assert storage.read_table(spark, path, row.schema).count() == 1
