"""Streams that go on while input arrives, with stops in between.  Small
records in these tests are made up."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from tests.helpers import quote, symbols_df, topic_df, topic_row, trade
from tickflow import schemas
from tickflow.config import BOOK_TOPIC, TRADE_TOPIC
from tickflow.operators import market, topics
from tickflow.plans import feed, tables
from tickflow.sources.tables import read_frame_log, read_topic_log
from tickflow.streaming import live


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_loader_runs_until_it_is_stopped(spark, tmp_path):
    stored = tables.new_tables(spark, "running")
    inbox = str(tmp_path / "inbox")
    first = [topic_row(TRADE_TOPIC, 0, trade("BTCUSDT", 0, 1, 5, 1)), topic_row(TRADE_TOPIC, 1, trade("BTCUSDT", 0, 1, 5, 1)),
             topic_row(TRADE_TOPIC, 2, None, raw_value=b"{"), topic_row(BOOK_TOPIC, 0, quote("NONE", 0, 1, 1, 1, 2, 1))]
    topic_df(spark, first).write.parquet(inbox)
    loader = live.start_loader(spark, stored, spark.readStream.schema(schemas.TOPIC_LOG).parquet(inbox), symbols_df(spark, ["BTCUSDT"]),
                               trigger={"processingTime": "1 second"})
    try:
        loader.processAllAvailable()
        account = {(r.topic, r.outcome): r.records for r in live.read_account(spark, stored).collect()}
        assert account == {(TRADE_TOPIC, "stored"): 1, (TRADE_TOPIC, "duplicate"): 1, (TRADE_TOPIC, "undecodable"): 1,
                           (BOOK_TOPIC, "unknown_reference"): 1}
        more = [topic_row(TRADE_TOPIC, 3, trade("BTCUSDT", 0, 1, 5, 1)), topic_row(TRADE_TOPIC, 4, trade("BTCUSDT", 1, 2, 0, 1))]
        topic_df(spark, more).write.mode("append").parquet(inbox)
        loader.processAllAvailable()
        assert loader.isActive
        account = {(r.topic, r.outcome): r.records for r in live.read_account(spark, stored).collect()}
        assert account[TRADE_TOPIC, "duplicate"] == 2 and account[TRADE_TOPIC, "violation"] == 1
    finally:
        loader.stop()
    assert tables.read_trades(spark, stored).count() == 1


def test_frames_become_tables(spark, small, tmp_path):
    run = str(tmp_path / "run")
    got = rows_of(live.live_feed_load(spark, small, run_dir=run))
    # A trade's price is the double that its frame spells.
    trades = feed.frame_trades(spark, small).collect()
    prices = {(r["vendor"], r["symbol"], r["event_ts"], r["tick_id"]): r["price"] for r in live.live_feed_load(spark, small, run_dir=run).where("kind = 'trade'").collect()}
    assert len(prices) > len(trades) > 0
    for t in trades:
        assert float(prices[t.vendor, t.symbol, t.event_ts, t.trade_id]) == float(t.price)
    assert rows_of(live.live_feed_load(spark, small, run_dir=run)) == got
    stored = tables.MarketTables(run)
    bars = tables.read_bars(spark, stored)
    assert rows_of(bars) == rows_of(market.minute_bars(tables.read_trades(spark, stored)), bars.columns)
    latest = tables.read_snapshot(spark, stored).drop("ingest_ts")
    assert rows_of(latest) == rows_of(market.latest_quotes(tables.read_quotes(spark, stored)), latest.columns)


def test_running_counts_go_on(spark, small, tmp_path):
    got = rows_of(live.live_running_counts(spark, small, every=30, run_dir=str(tmp_path)))
    want, order = {}, ["log_ts", "log_partition", "log_offset"]
    for name in ("topic_log", "topic_log_next"):
        for r in read_topic_log(spark, small, name).orderBy(*order).collect():
            seen = want.setdefault(r.topic, [])
            seen.append(None if r.key is None else bytes(r.key))
    rows = []
    for topic, keys in want.items():
        counts = {}
        for n, key in enumerate(keys, 1):
            counts[key] = counts.get(key, 0) + 1
            if n % 30 == 0:
                rows += [(topic, n, k, c) for k, c in counts.items()]
    assert sum(got.values()) == len(rows) and set(got) == set(rows)


@pytest.mark.parametrize("job, names", [
    (live.live_feed_load, ["frame_log", "frame_log_next", "symbols"]),
    (live.live_running_counts, ["topic_log", "topic_log_next"]),
])
def test_streams_go_on_with_datasets_of_several_files(spark, small, tmp_path, job, names):
    for name in names:
        spark.read.parquet(f"{small}/{name}.parquet").repartition(2).write.parquet(f"{tmp_path}/{name}.parquet")
    assert rows_of(job(spark, str(tmp_path))) == rows_of(job(spark, small))


def test_running_counts_over_small_batches(spark, small, tmp_path):
    log = read_topic_log(spark, small)
    order = F.row_number().over(topics.sequences.Window.partitionBy("topic").orderBy("log_ts", "log_partition", "log_offset"))
    numbered = log.withColumn("n", order)
    for i, (low, high) in enumerate([(0, 7), (7, 130), (130, 131), (131, 10 ** 9)]):
        for _ in range(2 if i == 1 else 1):  # a batch repeated after a stop
            live.update_running_counts(spark, str(tmp_path), numbered.where((F.col("n") > low) & (F.col("n") <= high)).drop("n"), i, 50)
    got = live.storage.read_table(spark, f"{tmp_path}/counts", schemas.RUNNING_COUNTS_TABLE)
    want = topics.running_key_counts(log)
    assert rows_of(got, want.columns) == rows_of(want)


@pytest.mark.parametrize("days", [1, 7])
def test_wait_quantiles(spark, small, days):
    waits = {}
    for name in ("frame_log", "frame_log_next"):
        for r in {r.frame_id: r for r in read_frame_log(spark, small, name).collect()}.values():
            if r.status == "frame" and r.wait_s is not None and r.wait_s == r.wait_s:
                waits.setdefault((r.vendor, r.shard), {}).setdefault(r.recv_ts.date(), []).append(r.wait_s)
    got = {(r.vendor, r.shard, r.day): r for r in feed.weekly_wait_quantiles(spark, small, days).collect()}
    assert got.keys() == {(*c, day) for c, dates in waits.items() for day in dates}
    for (vendor, shard, day), r in got.items():
        period = sorted(w for d, ws in waits[vendor, shard].items() if 0 <= (day - d).days < days for w in ws)
        assert r.observations == len(period)
        for q, value in ((0.5, r.wait_p50), (0.9, r.wait_p90), (0.99, r.wait_p99)):
            ranks = [i for i, w in enumerate(period, 1) if w == value]
            assert any(abs(i - q * len(period)) <= 0.01 * len(period) + 1 for i in (ranks[0], ranks[-1])) or ranks[0] <= q * len(period) <= ranks[-1]
