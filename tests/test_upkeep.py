"""Upkeep of stored tables: each job against loads that do the same at once,
with stops in between.  Small records in these tests are made up."""

import bisect
import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from tests.helpers import T0, quote, symbols_df, topic_df, topic_row, trade, write_dataset
from tickflow.config import BOOK_TOPIC, TRADE_TOPIC
from tickflow.functions.time import utc_ts
from tickflow.operators import market, quality, records
from tickflow.plans import storage, tables, ticks, upkeep
from tickflow.plans.runtime import load_clock
from tickflow.plans.symbols import seed_symbol_dimension
from tickflow.sources.tables import read_symbols, read_topic_log


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def loaded(spark, rows, names=("BTCUSDT",)):
    """New tables holding a few records."""
    stored = tables.new_tables(spark, "test")
    add(spark, stored, rows, names, "first")
    return stored


def add(spark, stored, rows, names, batch):
    return tables.load_batch(spark, stored, topic_df(spark, rows), symbols_df(spark, names), load_clock(), batch)


def state(spark, stored):
    """All stored rows but their load times."""
    return [rows_of(read(spark, stored).drop("ingest_ts")) for read in
            (tables.read_trades, tables.read_quotes, tables.read_bars, tables.read_snapshot, tables.read_quarantine)]


def test_prevailing_quotes(spark, small):
    quotes = {}
    for q in ticks.dedup_book_ticks(spark, small).collect():
        quotes.setdefault((q.vendor, q.symbol), []).append(((q.event_ts, q.update_id), q.bid_price, q.ask_price))
    for line in quotes.values():
        line.sort()
    want, found = {}, 0
    for t in ticks.dedup_trade_ticks(spark, small).collect():
        line = quotes.get((t.vendor, t.symbol), [])
        at = bisect.bisect(line, t.event_ts, key=lambda q: q[0][0]) - 1
        want[t.vendor, t.symbol, t.event_ts, t.trade_id] = (*line[at][0], *line[at][1:]) if at >= 0 else (None,) * 4
        found += at >= 0
    got = ticks.trade_prevailing_quotes(spark, small).collect()
    assert found and len(got) == len(want)
    assert {tuple(r[c] for c in quality.TRADE_KEY): tuple(r[c] for c in market.PREVAILING) for r in got} == want


def test_prevailing_quotes_of_one_busy_symbol(spark):
    """Quotes of the same millisecond count, the last update wins, and a quote
    is carried over spans without any."""
    trades = spark.createDataFrame([("v", "S", T0 + timedelta(seconds=s), i, 1, True) for i, s in enumerate((0, 5, 5, 9000))],
                                   "vendor string, symbol string, event_ts timestamp, trade_id long, price int, is_buyer_maker boolean")
    quotes = spark.createDataFrame([("v", "S", T0 + timedelta(seconds=s), u, u, u) for s, u in ((5, 8), (5, 9), (4, 99), (9001, 1))]
                                   + [("v", "s", T0, 5, 5, 5)],
                                   "vendor string, symbol string, event_ts timestamp, update_id long, bid_price int, ask_price int")
    got = market.prevailing_quotes(trades, quotes, span_micros=1_000_000)
    assert sorted((r.trade_id, r.update_id) for r in got.collect()) == [(0, None), (1, 9), (2, 9), (3, 9)]
    assert got.where("trade_id = 3").first().quote_ts == got.where("trade_id = 1").first().quote_ts


def test_late_trades_leave_cut_minutes_alone(spark):
    """The cutoff falls inside a minute, which loses its first trade."""
    stored = loaded(spark, [topic_row(TRADE_TOPIC, i, trade("BTCUSDT", ms, i, price, 1)) for i, (ms, price) in enumerate([(10_000, 5), (40_000, 6)])])
    bars = rows_of(tables.read_bars(spark, stored))
    storage._WRITTEN.clear()  # as in another process
    tables.expire_tables(spark, stored, T0 + timedelta(hours=1, seconds=30), hours=1)
    late = [topic_row(TRADE_TOPIC, i, trade("BTCUSDT", ms, i, 7, 1)) for i, ms in ((5, 50_000), (6, 60_000))]
    add(spark, stored, late, ["BTCUSDT"], "late")
    assert sorted(r.trade_id for r in tables.read_trades(spark, stored).collect()) == [1, 6]
    assert not bars - rows_of(tables.read_bars(spark, stored)) and tables.read_bars(spark, stored).count() == 2
    assert [(r.reason, r.log_offset) for r in tables.read_quarantine(spark, stored).collect()] == [("expired", 5)]


def test_retention_cycle(spark, small):
    stored = tables.new_tables(spark, "cycle")
    got = rows_of(upkeep.retention_cycle_load(spark, small, tables=stored))
    cutoff, symbols = utc_ts("2026-02-08T00:00:00Z"), read_symbols(spark, small)
    late = quality.dedup_trade_ticks(records.conform_trade_ticks(read_topic_log(spark, small, "topic_log_next"), load_clock()), symbols)
    late = late.where(F.date_trunc("minute", "event_ts") > cutoff)
    first = ticks.dedup_trade_ticks(spark, small)
    both = first.unionByName(late.join(first, quality.TRADE_KEY, "left_anti"))
    assert got == rows_of(market.minute_bars(both))
    for read in (tables.read_trades, tables.read_quotes):
        assert read(spark, stored).where(F.col("event_ts") <= cutoff).isEmpty()
    before = state(spark, stored)
    tables.load_batch(spark, stored, read_topic_log(spark, small, "topic_log_next"), symbols, load_clock(), "next")
    assert state(spark, stored) == before


def test_quarantined_ticks_are_reloaded(spark, small):
    stored = tables.new_tables(spark, "reload")
    added = upkeep.reload_quarantined_ticks(spark, small, stored)
    symbols = seed_symbol_dimension(spark, small)
    assert added.count() and added.join(read_symbols(spark, small), "symbol", "left_semi").isEmpty()
    origin = {(r.topic, r.log_partition, r.log_offset) for r in added.collect()}
    assert not origin & {(r.topic, r.log_partition, r.log_offset) for r in tables.read_quarantine(spark, stored).collect()}
    at_once = tables.new_tables(spark, "at-once")
    tables.load_batch(spark, at_once, read_topic_log(spark, small), symbols, load_clock(), "full")
    before = state(spark, stored)
    assert before == state(spark, at_once)
    assert upkeep.reload_quarantined(spark, stored, symbols, load_clock()).isEmpty()
    assert state(spark, stored) == before


def test_untimed_quotes(spark):
    def untimed(symbol, update_id, price=2):
        return quote(symbol, 0, update_id, price, 1, 3, 1) | {"event_time": None}

    rows = [quote("BTCUSDT", 0, 1, 1, 1, 2, 1), untimed("BTCUSDT", 1), untimed("BTCUSDT", 2), untimed("BTCUSDT", 2, 9),
            untimed("BTCUSDT", 3, -1), untimed("NONE", 4), quote("BTCUSDT", 0, 5, 1, 1, 2, 1) | {"event_time": 0}]
    stored = loaded(spark, [topic_row(BOOK_TOPIC, i, r, log_ms=i * 1000) for i, r in enumerate(rows)])
    for _ in range(2):
        upkeep.load_untimed(spark, stored, symbols_df(spark, ["BTCUSDT"]), load_clock())
        assert sorted((r.update_id, int(r.bid_price), r.event_ts) for r in tables.read_quotes(spark, stored).collect()) == [
            (1, 1, T0.replace(tzinfo=None)), (2, 2, (T0 + timedelta(seconds=2)).replace(tzinfo=None))]
        assert tables.read_snapshot(spark, stored).first().update_id == 2
        assert sorted(r.log_offset for r in tables.read_quarantine(spark, stored).collect()) == [1, 3, 4, 5, 6]


def test_compaction_keeps_every_row(spark, small, monkeypatch):
    stored = tables.new_tables(spark, "compact")
    log, symbols = read_topic_log(spark, small), read_symbols(spark, small)
    for part in range(4):
        tables.load_batch(spark, stored, log.where(F.col("log_offset") % 4 == part), symbols, load_clock(), str(part))
    before = state(spark, stored)
    with monkeypatch.context() as stopped:
        stopped.setattr(storage, "commit", lambda *a, **b: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upkeep.compact_tables(spark, stored)
    assert state(spark, stored) == before
    report = upkeep.compact_tables(spark, stored).collect()
    assert state(spark, stored) == before
    assert all(1 <= r.files_after <= r.files_before for r in report) and sum(r.files_after for r in report) < sum(r.files_before for r in report)
    rows = {n: sum(r.rows for r in report if r.table_name == n) for n in ("trades_raw", "book_ticker_raw", "trades_1m_bar")}
    assert list(rows.values()) == [sum(c.values()) for c in before[:3]]
    assert not storage.superseded(spark, stored.trades) and not storage.superseded(spark, stored.snapshots)
    tables.load_batch(spark, stored, log, symbols, load_clock(), "again")
    assert state(spark, stored)[:4] == before[:4]


def test_loads_resume_at_committed_positions(spark, small):
    stored = tables.new_tables(spark, "resume")
    report = upkeep.resume_topic_load(spark, small, stored).collect()
    logs = [read_topic_log(spark, small), read_topic_log(spark, small, "topic_log_next")]
    want = {}
    for number, log in enumerate(logs, 1):
        for r in log.groupBy("topic", "log_partition").agg(F.min("log_offset"), F.max("log_offset"), F.count("*")).collect():
            want[number, r[0], r[1]] = tuple(r[2:])
    assert {(r.load_no, r.topic, r.log_partition): (r.first_offset, r.last_offset, r.records) for r in report} == want
    at_once = tables.new_tables(spark, "at-once")
    tables.load_batch(spark, at_once, logs[0].unionByName(logs[1]), read_symbols(spark, small), load_clock(), "full")
    got, whole = state(spark, stored), state(spark, at_once)
    assert got == whole
    assert sum(r.ticks for r in report) == sum(got[0].values()) + sum(got[1].values())
