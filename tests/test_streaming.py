"""Streaming jobs run in several micro-batches with a stop and restart must
end equal to their batch counterparts."""

import os
import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.conftest import rows_of
from tickflow.plans import feed, tables, ticks, topics
from tickflow.streaming import jobs


def _split_by_day(table, ts_col):
    days = pc.strftime(table[ts_col], format="%Y-%m-%d", locale="C")
    return [(d, table.filter(pc.equal(days, d))) for d in sorted(set(days.to_pylist()))]


@pytest.fixture(scope="module")
def staged(tmp_path_factory, data_root):
    """A base folder whose logs are folders of per-day files; the first half
    of the days is present, the rest is added by ``arrive``."""
    src = os.path.join(data_root, "sf0.001")
    base = str(tmp_path_factory.mktemp("stream-base"))
    shutil.copy(os.path.join(src, "symbols.parquet"), os.path.join(base, "symbols.parquet"))
    pending = []
    for name, ts in (("topic_log", "log_ts"), ("frame_log", "recv_ts")):
        parts = _split_by_day(pq.read_table(os.path.join(src, f"{name}.parquet")), ts)
        if name == "frame_log":
            # Capture rows repeated in a later file: copies of the first day.
            parts.append(("zz-repeat", parts[0][1].slice(0, 50)))
        folder = os.path.join(base, f"{name}.parquet")
        os.makedirs(folder)
        half = len(parts) // 2
        for i, (day, part) in enumerate(parts):
            path = os.path.join(folder, f"part-{i:03d}-{day}.parquet")
            (pending.append((path, part)) if i >= half else pq.write_table(part, path))

    def arrive():
        for path, part in pending:
            pq.write_table(part, path)
        pending.clear()

    return base, arrive


def _two_phase(spark, staged, tmp_path, job, **kw):
    base, arrive = staged
    run = str(tmp_path / "run")
    job(spark, base, max_files_per_trigger=3, run_dir=run, **kw)
    arrive()
    return job(spark, base, max_files_per_trigger=3, run_dir=run, **kw)


def test_stream_market_tables_equal_batch_loads(spark, staged, tmp_path):
    base, _ = staged
    bars = _two_phase(spark, staged, tmp_path, jobs.stream_market_tables)
    assert rows_of(bars) == rows_of(ticks.minute_ohlcv_bars(spark, base))
    stored = tables.MarketTables(str(tmp_path / "run"))
    trades = tables.read_trades(spark, stored).drop("ingest_ts")
    assert rows_of(trades) == rows_of(ticks.dedup_trade_ticks(spark, base), trades.columns)
    snap = tables.read_snapshot(spark, stored).drop("ingest_ts")
    assert rows_of(snap) == rows_of(ticks.latest_quotes(spark, base), snap.columns)


def test_stream_symbol_counts_equal_batch_counts(spark, staged, tmp_path):
    base, _ = staged
    got = _two_phase(spark, staged, tmp_path, jobs.stream_symbol_counts)
    assert rows_of(got) == rows_of(topics.topic_symbol_counts(spark, base), got.columns)


def test_ingest_stream_publishes_each_frame_once(spark, staged, tmp_path):
    base, _ = staged
    got = _two_phase(spark, staged, tmp_path, jobs.ingest_stream_frames, enable_book=True)
    ids = Counter(r.frame_id for r in got.select("frame_id").collect())
    assert max(ids.values()) == 1
    assert rows_of(got) == rows_of(feed.encode_topic_records(spark, base), got.columns)


def test_stream_rates_and_rejects_count_repeats_once(spark, staged, tmp_path):
    base, _ = staged
    rates = _two_phase(spark, staged, tmp_path / "rates", jobs.stream_shard_rates)
    assert rows_of(rates) == rows_of(feed.shard_rates(spark, base), rates.columns)
    rejects = _two_phase(spark, staged, tmp_path / "rejects", jobs.stream_reject_counts)
    want = Counter()
    for r in feed.split_frame_rejects(spark, base).collect():
        if not r.accepted:
            want[(r.kind, r.shard, r.reject_reason)] += 1
    assert {(r.kind, r.shard, r.reject_reason): r.rejected for r in rejects.collect()} == dict(want)


def test_tail_starts_at_its_time(spark, staged, tmp_path):
    base, _ = staged
    got = _two_phase(spark, staged, tmp_path, jobs.tail_topic_records, from_ts="2026-02-06T00:00:00Z")
    want = ticks.replay_topic_records(spark, base).where("log_ts >= timestamp'2026-02-06 00:00:00'")
    assert rows_of(got) == rows_of(want, got.columns)


def test_watermarked_bars_are_consistent(spark, staged, tmp_path):
    bars = _two_phase(spark, staged, tmp_path, jobs.stream_minute_bars).collect()
    assert bars
    for b in bars:
        assert b.low_price <= b.open_price <= b.high_price and b.low_price <= b.close_price <= b.high_price


def test_watermarked_bars_equal_batch_bars_for_in_order_trades(spark, data_root, tmp_path):
    """Trades fed in event-time order, then a far-future sentinel trade (made
    up for the test) that closes every earlier minute."""
    import json
    from tests import brute
    src = os.path.join(data_root, "sf0.001")
    base = str(tmp_path / "ordered")
    os.makedirs(base)
    shutil.copy(os.path.join(src, "symbols.parquet"), os.path.join(base, "symbols.parquet"))
    log = pq.read_table(os.path.join(src, "topic_log.parquet"))
    times = {(r["log_partition"], r["log_offset"]): r["event_time_ms"] for r in brute.conform(src)[brute.TRADES]}
    rows = [r for r in log.to_pylist() if r["topic"] == brute.TRADES]
    rows.sort(key=lambda r: times.get((r["log_partition"], r["log_offset"])) or 0)
    known = next(r["symbol"] for r in brute.load(src, "symbols") if r["symbol"])
    sentinel = dict(rows[-1], log_offset=10 ** 9, key=known.encode(), value=json.dumps(
        {"vendor": "binance", "symbol": known, "event_time": 1893456000000, "trade_id": 1, "price": 1,
         "qty": 1, "is_buyer_maker": False}).encode())
    folder = os.path.join(base, "topic_log.parquet")
    os.makedirs(folder)
    chunks = [rows[i:i + max(1, len(rows) // 4)] for i in range(0, len(rows), max(1, len(rows) // 4))]
    for i, chunk in enumerate(chunks + [[sentinel]]):
        pq.write_table(pa.Table.from_pylist(chunk, schema=log.schema), os.path.join(folder, f"part-{i:03d}.parquet"))
    got = jobs.stream_minute_bars(spark, base, max_files_per_trigger=1, run_dir=str(tmp_path / "run"))
    want = ticks.minute_ohlcv_bars(spark, base).where("bucket_minute < timestamp'2029-01-01 00:00:00'")
    assert rows_of(got) == rows_of(want, got.columns)
