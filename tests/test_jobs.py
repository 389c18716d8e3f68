"""Remaining jobs: approximate statistics within their bounds, publishing,
ingestion, watchlist silence, universe counts, vendor seeding and the
day-by-day loads."""

import math
import os
from collections import Counter, defaultdict

import pytest

from tests import brute
from tests.conftest import rows_of
from tickflow.plans import feed, symbols, tables, ticks


@pytest.fixture(scope="module")
def valid(sf):
    return brute.valid(sf)


def test_approx_trade_sizes_and_distinct_ids(spark, sf, valid):
    sizes, ids = defaultdict(list), defaultdict(set)
    for r in valid[0]:
        sizes[(r["vendor"], r["symbol"])].append(float(r["qty"]))
        ids[(r["vendor"], r["symbol"], r["event_ts"].date())].add(r["trade_id"])
    for r in ticks.approx_trade_size_quantiles(spark, sf).collect():
        values = sorted(sizes[(r.vendor, r.symbol)])
        n = len(values)
        assert r.trades == n
        for q, v in ((0.5, r.qty_p50), (0.9, r.qty_p90), (0.99, r.qty_p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
    got = {(r.vendor, r.symbol, r.trade_date): r.est_trade_ids for r in ticks.approx_distinct_trade_ids(spark, sf).collect()}
    assert set(got) == set(ids)
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in ids.items())


def test_publish_and_ingest_agree_with_normalized_records(spark, sf):
    trades = feed.normalize_trade_frames(spark, sf).collect()
    quotes = feed.normalize_book_frames(spark, sf).collect()
    report = {r.topic: (r.records, r.null_keys, r.distinct_keys) for r in feed.publish_topic_records(spark, sf).collect()}
    for topic, recs in (("market.trades.raw", trades), ("market.book_ticker.raw", quotes)):
        keys = [r.symbol for r in recs]
        assert report[topic] == (len(recs), sum(1 for k in keys if not k), len({k for k in keys if k}))

    def norm(row):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)
    ingested = feed.ingest_trade_frames(spark, sf)
    assert Counter(norm(r) for r in ingested.drop("topic", "key").collect()) == Counter(norm(r) for r in trades)
    assert all(r.key == (r.symbol.encode() if r.symbol else None) for r in ingested.collect())


def test_silent_symbols_and_universe_counts(spark, sf, valid):
    active = {r["symbol"].lower() for r in valid[0] + valid[1]}
    lists = defaultdict(list)
    for r in symbols.parse_watchlists(spark, sf).collect():
        lists[r.config_id].append(r.symbol)
    want = {(c, s) for c, items in lists.items() for s in items if s not in active}
    assert {(r.config_id, r.symbol) for r in symbols.silent_watchlist_symbols(spark, sf).collect()} == want
    counts = Counter(r["symbol"] for r in valid[0])
    rows = symbols.universe_tick_counts(spark, sf).collect()
    assert len(rows) == len({r.rank for r in rows})
    assert all(r.trades == counts.get(r.symbol, 0) for r in rows)


def test_vendor_seed_is_idempotent(spark, sf):
    from tickflow.plans.runtime import new_run_dir
    table = new_run_dir(spark, "vendors") + "/vendors"
    first = rows_of(symbols.seed_vendor_dimension(spark, sf, table))
    assert rows_of(symbols.seed_vendor_dimension(spark, sf, table)) == first
    assert ("binance",) in first


def test_day_by_day_loads_equal_full_loads(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    replayed = tables.batch_replay_load(spark, small).drop("ingest_ts")
    assert rows_of(replayed) == rows_of(ticks.dedup_trade_ticks(spark, small), replayed.columns)
    daily = tables.daily_incremental_bars(spark, small)
    assert rows_of(daily) == rows_of(ticks.minute_ohlcv_bars(spark, small))


def test_rejected_frames_are_stored_with_their_text(spark, sf, tmp_path):
    out = str(tmp_path / "split")
    split = {r.frame_id: r.reject_reason for r in feed.split_frame_rejects(spark, sf, out).collect()}
    stored = spark.read.parquet(out).where("not accepted").collect()
    assert {r.frame_id: r.reject_reason for r in stored} == {i: reason for i, reason in split.items() if reason}
    raw = {r.frame_id: r.raw for r in feed.read_frames(spark, sf).where("status = 'frame'").collect()}
    assert stored and all(r.raw == raw[r.frame_id] for r in stored)
