"""Conforming, checking, de-duplicating and aggregating ticks.

Records in the golden cases are made up for the tests."""

from decimal import Decimal

import pytest

from tests import brute
from tests.helpers import T0_MS, quote, symbols_df, topic_df, topic_row, trade
from tickflow.config import BOOK_TOPIC, TRADE_TOPIC
from tickflow.operators import market, quality, records
from tickflow.plans import ticks
from tickflow.plans.runtime import load_clock


def conformed_trades(spark, rows):
    return records.conform_trade_ticks(topic_df(spark, rows), load_clock("2024-02-01T00:00:00Z"))


def test_trade_checks_follow_three_valued_logic(spark):
    rows = [
        topic_row(TRADE_TOPIC, 0, trade("BTCUSDT", 0, 1, 100.5, 0.25)),
        topic_row(TRADE_TOPIC, 1, trade("BTCUSDT", 0, 2, 100.5, 0)),
        topic_row(TRADE_TOPIC, 2, trade("BTCUSDT", 0, 3, -1, 1)),
        topic_row(TRADE_TOPIC, 3, dict(trade("BTCUSDT", 0, 4, 1, 1), event_time=0)),
        topic_row(TRADE_TOPIC, 4, dict(trade("BTCUSDT", 0, 5, 1, 1), price=None)),
        topic_row(TRADE_TOPIC, 5, dict(trade("", 0, 6, 1, 1), trade_id=None)),
        topic_row(TRADE_TOPIC, 6, trade("BTCUSDT", 0, 7, 1e20, 1)),
        topic_row(TRADE_TOPIC, 7, trade("BTCUSDT", 0, 8, 1, 1), raw_value=b'{"vendor":'),
    ]
    out = {r.log_offset: r.violations for r in quality.check_trade_ticks(conformed_trades(spark, rows)).collect()}
    assert out == {
        0: [], 1: ["chk_trades_qty_positive"], 2: ["chk_trades_price_positive"],
        3: ["chk_trades_event_time_ms"], 4: ["not_null_price"], 5: ["not_null_trade_id"],
        6: ["not_null_price"],
    }


def test_book_checks_allow_zero_size_and_crossed_books(spark):
    rows = [topic_row(BOOK_TOPIC, i, q) for i, q in enumerate([
        quote("BTCUSDT", 0, 7, 99, 2, 101, 3), quote("BTCUSDT", 0, 8, 99, 0, 101, 3),
        quote("BTCUSDT", 0, 9, 102, 2, 101, 3), quote("BTCUSDT", 0, 10, 99, -1, 101, 3),
        quote("BTCUSDT", 0, 11, 99, 2, 0, 3), dict(quote("BTCUSDT", 0, 12, 99, 2, 101, 3), event_time=0),
        dict(quote("BTCUSDT", 0, 13, None, -1, 101, 3)), dict(quote("BTCUSDT", 0, 14, None, 1, 101, 3)),
    ])]
    conformed = records.conform_book_ticks(topic_df(spark, rows), load_clock())
    out = {r.log_offset: r.violations for r in quality.check_book_ticks(conformed).collect()}
    assert out == {0: [], 1: [], 2: [], 3: ["chk_book_bid_positive"], 4: ["chk_book_ask_positive"],
                   5: ["chk_book_event_ms"], 6: ["chk_book_bid_positive", "not_null_bid_price"],
                   7: ["not_null_bid_price"]}


def test_conform_keeps_spelled_decimals(spark):
    raw = (b'{"vendor":"binance","symbol":"BTCUSDT","event_time":1704067200000,"trade_id":1,'
           b'"price":0.1234567890123456789,"qty":2.613e-05,"is_buyer_maker":false}')
    row = conformed_trades(spark, [topic_row(TRADE_TOPIC, 0, {}, raw_value=raw)]).first()
    assert row.price == Decimal("0.123456789012345679")
    assert row.qty == Decimal("0.00002613")


def test_bars_golden_case(spark):
    # One symbol in arrival order: a losing tie, the open, a duplicate, a
    # higher id at an earlier time, the close, the next minute, a gap.
    trades = [(11, 0, 101, 2), (10, 0, 100, 1), (10, 0, 100, 1), (14, 30000, 105, 0.5),
              (12, 59999, 99, 0.25), (15, 60000, 102, 3), (16, 180000, 103, 1)]
    rows = [topic_row(TRADE_TOPIC, i, trade("BTCUSDT", off, tid, px, q)) for i, (tid, off, px, q) in enumerate(trades)]
    valid = quality.dedup_trade_ticks(conformed_trades(spark, rows), symbols_df(spark, ["BTCUSDT"]))
    bars = {(r.bucket_minute.timestamp() * 1000 - T0_MS): (r.open_price, r.high_price, r.low_price, r.close_price, r.volume)
            for r in market.minute_bars(valid).collect()}
    d = Decimal
    assert bars == {
        0: (d(100), d(105), d(99), d(99), d("3.75")),
        60000: (d(102), d(102), d(102), d(102), d(3)),
        180000: (d(103), d(103), d(103), d(103), d(1)),
    }


def test_one_trade_id_at_two_times_is_two_rows(spark):
    rows = [topic_row(TRADE_TOPIC, 0, trade("BTCUSDT", 0, 1, 1, 1)),
            topic_row(TRADE_TOPIC, 1, trade("BTCUSDT", 5, 1, 1, 1)),
            topic_row(TRADE_TOPIC, 2, trade("BTCUSDT", 5, 1, 2, 1))]
    out = quality.dedup_trade_ticks(conformed_trades(spark, rows), symbols_df(spark, ["BTCUSDT"])).collect()
    assert sorted((r.event_time_ms - T0_MS, r.log_offset) for r in out) == [(0, 0), (5, 1)]


def test_latest_quote_takes_all_fields_from_one_row(spark):
    rows = [topic_row(BOOK_TOPIC, 0, quote("BTCUSDT", 1000, 8, 10, 1, 11, 1)),
            topic_row(BOOK_TOPIC, 1, quote("BTCUSDT", 1000, 7, 12, 5, 13, 5)),
            topic_row(BOOK_TOPIC, 2, quote("BTCUSDT", 500, 9, 14, 9, 15, 9))]
    conformed = records.conform_book_ticks(topic_df(spark, rows), load_clock())
    valid = quality.dedup_book_ticks(conformed, symbols_df(spark, ["BTCUSDT"]))
    r = market.latest_quotes(valid).first()
    assert (r.update_id, r.bid_price, r.ask_qty) == (8, Decimal(10), Decimal(1))


@pytest.fixture(scope="module")
def expected(sf):
    return brute.valid(sf)


def test_dedup_matches_row_by_row_rules(spark, sf, expected):
    trades, _ = expected
    got = {(r.vendor, r.symbol, r.event_ts, r.trade_id): (r.price, r.qty, r.is_buyer_maker, r.log_partition, r.log_offset)
           for r in ticks.dedup_trade_ticks(spark, sf).collect()}
    want = {(r["vendor"], r["symbol"], r["event_ts"], r["trade_id"]):
            (r["price"], r["qty"], r["is_buyer_maker"], r["log_partition"], r["log_offset"]) for r in trades}
    assert got == want


def test_minute_bars_match_row_by_row_rules(spark, sf, expected):
    got = {(r.vendor, r.symbol, r.bucket_minute): (r.open_price, r.high_price, r.low_price, r.close_price, r.volume)
           for r in ticks.minute_ohlcv_bars(spark, sf).collect()}
    assert got == brute.bars(expected[0])
    for o, h, lo, c, _ in got.values():
        assert lo <= o <= h and lo <= c <= h


def test_hourly_bars_equal_rolled_up_minutes(spark, sf):
    hourly = ticks.hourly_ohlcv_bars(spark, sf)
    rolled = market.roll_up_bars(ticks.minute_ohlcv_bars(spark, sf), 3600 * 10 ** 6, "bucket_hour")
    cols = hourly.columns
    assert sorted(map(tuple, hourly.select(*cols).collect())) == sorted(map(tuple, rolled.select(*cols).collect()))


def test_latest_quotes_match_row_by_row_rules(spark, sf, expected):
    got = {(r.vendor, r.symbol): (r.event_ts, r.update_id, r.bid_price, r.bid_qty, r.ask_price, r.ask_qty)
           for r in ticks.latest_quotes(spark, sf).collect()}
    assert got == brute.latest(expected[1])


def test_recent_trades_topk_is_newest_first(spark, sf, expected):
    got = ticks.recent_trades_topk(spark, sf, k=3).collect()
    lo, hi = brute.EPOCH.replace(year=2026, month=2, day=5), brute.EPOCH.replace(year=2026, month=2, day=6)
    per = {}
    for r in expected[0]:
        if lo <= r["event_ts"] < hi:
            per.setdefault((r["vendor"], r["symbol"]), []).append((r["event_ts"], r["trade_id"]))
    want = {(k[0], k[1], i + 1, tid) for k, v in per.items()
            for i, (_, tid) in enumerate(sorted(v, reverse=True)[:3])}
    assert {(r.vendor, r.symbol, r.rank, r.trade_id) for r in got} == want


def test_bar_history_drift_matches_row_by_row(spark, sf, expected):
    import pyarrow.parquet as pq
    stored = {}
    for r in pq.read_table(f"{sf}/bar_history.parquet").to_pylist():
        k = (r["vendor"], r["symbol"], r["bucket_minute"].replace(tzinfo=None))
        stored[k] = (r["open_price"], r["high_price"], r["low_price"], r["close_price"], r["volume"])
    spans = {}
    for v, s, m in stored:
        lo, hi = spans.get((v, s), (m, m))
        spans[(v, s)] = (min(lo, m), max(hi, m))
    fresh = {k: v for k, v in brute.bars(expected[0]).items()
             if (k[0], k[1]) in spans and spans[(k[0], k[1])][0] <= k[2] <= spans[(k[0], k[1])][1]}
    want = {}
    for k in set(stored) | set(fresh):
        if k not in fresh:
            want[k] = "only_stored"
        elif k not in stored:
            want[k] = "only_recomputed"
        elif stored[k] != fresh[k]:
            want[k] = "differs"
    got = {(r.vendor, r.symbol, r.bucket_minute): r.status for r in ticks.bar_history_drift(spark, sf).collect()}
    assert got == want


def test_odd_rows_follow_the_same_rules(spark, data_root):
    odd = data_root + "/odd"
    trades, quotes = brute.valid(odd)
    got = {(r.vendor, r.symbol, r.event_ts, r.trade_id): (r.price, r.qty, r.log_partition, r.log_offset)
           for r in ticks.dedup_trade_ticks(spark, odd).collect()}
    assert got == {(r["vendor"], r["symbol"], r["event_ts"], r["trade_id"]):
                   (r["price"], r["qty"], r["log_partition"], r["log_offset"]) for r in trades}
    bars = {(r.vendor, r.symbol, r.bucket_minute): (r.open_price, r.high_price, r.low_price, r.close_price, r.volume)
            for r in ticks.minute_ohlcv_bars(spark, odd).collect()}
    assert bars == brute.bars(trades)
    latest = {(r.vendor, r.symbol): (r.event_ts, r.update_id, r.bid_price, r.bid_qty, r.ask_price, r.ask_qty)
              for r in ticks.latest_quotes(spark, odd).collect()}
    assert latest == brute.latest(quotes)
