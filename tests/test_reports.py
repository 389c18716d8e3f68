"""Reports over frames and ticks against row-by-row statements at sf0.01."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests import brute
from tickflow.plans import feed, ticks, topics


@pytest.fixture(scope="module")
def valid(sf):
    return brute.valid(sf)


def test_frame_minute_bars_match_row_by_row(spark, sf):
    got = {(r.vendor, r.symbol, r.bucket_minute): (r.open_price, r.high_price, r.low_price, r.close_price, r.volume)
           for r in feed.frame_minute_bars(spark, sf).collect()}
    assert got == brute.bars(brute.frame_trades(sf))


def test_latest_trade_prices(spark, sf, valid):
    want = {}
    for r in valid[0]:
        k = (r["vendor"], r["symbol"])
        if k not in want or (r["event_ts"], r["trade_id"]) > (want[k]["event_ts"], want[k]["trade_id"]):
            want[k] = r
    got = {(r.vendor, r.symbol): (r.trade_id, r.price, r.qty) for r in ticks.latest_trade_prices(spark, sf).collect()}
    assert got == {k: (r["trade_id"], r["price"], r["qty"]) for k, r in want.items()}


def test_daily_summary(spark, sf, valid):
    groups = defaultdict(list)
    for r in valid[0]:
        groups[(r["vendor"], r["symbol"], r["event_ts"].date())].append(r)
    want = {}
    for k, rs in groups.items():
        rs.sort(key=lambda r: (r["event_ts"], r["trade_id"]))
        want[k] = (len(rs), sum(r["is_buyer_maker"] for r in rs), sum(r["qty"] for r in rs), rs[0]["price"],
                   max(r["price"] for r in rs), min(r["price"] for r in rs), rs[-1]["price"])
    got = {(r.vendor, r.symbol, r.trade_date): (r.trades, r.maker_trades, r.volume, r.open_price, r.high_price,
                                                 r.low_price, r.close_price)
           for r in ticks.daily_symbol_summary(spark, sf).collect()}
    assert got == want


def test_crossed_quotes_and_hourly_updates(spark, sf, valid):
    quotes = valid[1]
    total, crossed = Counter(), Counter()
    hourly = Counter()
    for r in quotes:
        k = (r["vendor"], r["symbol"])
        total[k] += 1
        crossed[k] += r["bid_price"] > r["ask_price"]
        hourly[(r["vendor"], r["symbol"], r["event_ts"].replace(minute=0, second=0, microsecond=0))] += 1
    got = {(r.vendor, r.symbol): (r.crossed, r.quotes) for r in ticks.crossed_quotes(spark, sf).collect()}
    assert got == {k: (crossed[k], total[k]) for k in total if crossed[k] >= 1}
    got = {(r.vendor, r.symbol, r.hour_start): r.updates for r in ticks.quote_updates_per_hour(spark, sf).collect()}
    assert got == dict(hourly)


def test_reference_flags(spark, sf):
    known = {r["symbol"] for r in brute.load(sf, "symbols") if r["symbol"] is not None}
    conformed = brute.conform(sf)
    want = {}
    for topic, rows in conformed.items():
        for r in rows:
            if r["vendor"] is None or r["symbol"] is None:
                continue
            mv, ms = r["vendor"] != "binance", r["symbol"] not in known
            if mv or ms:
                want[(topic, r["log_partition"], r["log_offset"])] = (r["symbol"], mv, ms)
    got = {(r.topic, r.log_partition, r.log_offset): (r.symbol, r.missing_vendor, r.missing_symbol)
           for r in ticks.check_tick_references(spark, sf).collect()}
    assert got == want


def test_orphans_and_late_records(spark, sf):
    known = {r["symbol"] for r in brute.load(sf, "symbols") if r["symbol"] is not None}
    conformed = brute.conform(sf)
    orphans, late = defaultdict(list), Counter()
    for topic, rows in conformed.items():
        for r in rows:
            if r["symbol"] is not None and r["symbol"] not in known:
                orphans[(topic, r["symbol"])].append(r["log_ts"])
            if r["event_time_ms"] is not None:
                hour = r["log_ts"].replace(minute=0, second=0, microsecond=0)
                late[(topic, hour, "all")] += 1
                log_ms = (r["log_ts"] - brute.EPOCH) // timedelta(milliseconds=1)
                late[(topic, hour, "late")] += log_ms - r["event_time_ms"] > 120_000
    got = {(r.topic, r.symbol): (r.records, r.first_log_ts, r.last_log_ts)
           for r in topics.orphan_tick_symbols(spark, sf).collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in orphans.items()}
    got = {(r.topic, r.hour_start): (r.records, r.late_records) for r in topics.late_tick_counts(spark, sf).collect()}
    hours = {(t, h) for t, h, _ in late}
    assert got == {(t, h): (late[(t, h, "all")], late[(t, h, "late")]) for t, h in hours}


def test_quarantine_reasons_add_up(spark, sf, valid):
    report = {(r.topic, r.reason): r.records for r in topics.quarantine_report(spark, sf).collect()}
    rows = Counter(r["topic"] for r in brute.load(sf, "topic_log"))
    stored = {brute.TRADES: len(valid[0]), brute.QUOTES: len(valid[1])}
    for topic in (brute.TRADES, brute.QUOTES):
        rejected = sum(v for (t, _), v in report.items() if t == topic)
        assert rows[topic] - rejected == stored[topic]
