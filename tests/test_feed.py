"""Feed health and topic activity jobs against row-by-row statements."""

from tests import brute
from tickflow.plans import feed, topics


def test_event_delay_stats_exact_percentiles(spark, sf):
    got = {(r.kind, r.shard): (r.frames, r.min_ms, r.p50_ms, r.p99_ms, r.max_ms) for r in
           feed.event_delay_stats(spark, sf).collect()}
    want = {}
    for k, ds in brute.event_delays(sf).items():
        ds.sort()
        n = len(ds)
        want[k] = (n, ds[0], ds[(n * 50 + 99) // 100 - 1], ds[(n * 99 + 99) // 100 - 1], ds[-1])
    assert got == want


def test_counters_and_funnel_laws(spark, sf):
    for r in feed.ingest_counters(spark, sf).collect():
        assert r.frames_received == r.records_published + r.publish_failures
    stages = {r.stage: r.frames for r in feed.trade_funnel_report(spark, sf).collect()}
    assert len(stages) == 8
    assert sum(v for k, v in stages.items() if k != "frames") == stages["frames"]
    trades = [f for f in brute.distinct_frames(sf) if f["status"] == "frame" and f["kind"] == "trade"]
    assert stages["frames"] == len(trades)
    assert stages["bad_json"] == sum(1 for f in trades if brute.classify_frame(f)[0] == "bad_json")


def test_running_symbol_counts_match_log_order(spark, sf):
    got = {(r.topic, r.records_seen, bytes(r.key) if r.key is not None else None): r["count"]
           for r in topics.running_symbol_counts(spark, sf).collect()}
    assert got == brute.running_counts(sf)


def test_sample_is_stable_and_near_its_fraction(spark, sf):
    a = {r.frame_id for r in feed.sample_frames(spark, sf, fraction=0.1, seed=3).collect()}
    b = {r.frame_id for r in feed.sample_frames(spark, sf, fraction=0.1, seed=3).collect()}
    n = len(brute.distinct_frames(sf))
    assert a == b
    assert abs(len(a) - n * 0.1) <= 4 * (n * 0.1 * 0.9) ** 0.5 + 1


def test_wait_quantiles_within_rank_bound(spark, sf):
    obs = {}
    for f in brute.distinct_frames(sf):
        if f["status"] == "frame" and f["wait_s"] is not None:
            obs.setdefault((f["vendor"], f["shard"]), []).append(f["wait_s"])
    for r in feed.approx_wait_quantiles(spark, sf).collect():
        values = sorted(obs[(r.vendor, r.shard)])
        n = len(values)
        assert r.observations == n
        for q, v in ((0.5, r.wait_p50), (0.9, r.wait_p90), (0.99, r.wait_p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1
