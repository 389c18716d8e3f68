"""Feed health from the frame log: counters, the receive-wait histogram,
per-window rates, outages, event delays, sequence gaps and anomalies.

Per-frame work (decoding, classification) runs before the frames are made
distinct, so the shuffle on frame_id carries a few narrow columns instead of
the frame text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.config import RATE_WINDOW_SECONDS, WAIT_BUCKETS
from tickflow.functions.time import MICROS_PER_SECOND, epoch_millis, floor_ts
from tickflow.operators import sequences


def ingest_counters(classified: DataFrame) -> DataFrame:
    """Per vendor and connection: frames received, lost connections, records
    published and publish failures.  ``classified`` holds distinct frames
    with ``status`` and ``accepted`` (null for lost connections)."""
    is_frame = F.col("status") == "frame"
    return classified.groupBy("vendor", "shard").agg(
        F.count_if(is_frame).alias("frames_received"),
        F.count_if(F.col("status") == "disconnect").alias("connection_failures"),
        F.count_if(is_frame & F.col("accepted")).alias("records_published"),
        F.count_if(is_frame & ~F.col("accepted")).alias("publish_failures"),
    )


def wait_histogram(observations: DataFrame, bounds=WAIT_BUCKETS) -> DataFrame:
    """Cumulative bucket counts of ``wait_s`` per vendor and connection,
    with the sum and count repeated on each bucket row."""
    edges = [float(b) for b in bounds] + [float("inf")]
    aggs = [F.count_if(F.col("wait_s") <= F.lit(e)).alias(f"_le{i}") for i, e in enumerate(edges)]
    wide = observations.groupBy("vendor", "shard").agg(
        *aggs, F.sum("wait_s").alias("wait_sum"), F.count(F.lit(1)).alias("wait_count"))
    buckets = F.array(*[F.struct(F.lit(e).alias("le"), F.col(f"_le{i}").alias("bucket_count"))
                        for i, e in enumerate(edges)])
    return wide.select("vendor", "shard", F.inline(buckets), "wait_sum", "wait_count")


def shard_rates(classified: DataFrame, width_seconds: int = RATE_WINDOW_SECONDS) -> DataFrame:
    """Per-second receive, publish and failure rates per connection over
    epoch-aligned windows of ``width_seconds``: exact counts over the width."""
    width = float(width_seconds)
    is_frame = F.col("status") == "frame"
    return (
        classified.withColumn("window_start", floor_ts(F.col("recv_ts"), width_seconds * MICROS_PER_SECOND))
        .groupBy("vendor", "shard", "window_start")
        .agg(
            (F.count_if(is_frame) / width).alias("received_per_s"),
            (F.count_if(is_frame & F.col("accepted")) / width).alias("published_per_s"),
            (F.count_if(F.col("status") == "disconnect") / width).alias("failures_per_s"),
        )
    )


def shard_outages(frames: DataFrame) -> DataFrame:
    """Each lost connection with the receive time of the next frame on its
    connection (least greater seq) and the outage length in seconds."""
    rows = frames.select("frame_id", "vendor", "shard", "seq", "recv_ts", "status")
    linked = sequences.next_match(rows, ["vendor", "shard"], "seq",
                                  F.col("status") == "frame", ["recv_ts"])
    up = F.col("next.recv_ts")
    return linked.where(F.col("status") == "disconnect").select(
        "frame_id", "vendor", "shard", F.col("recv_ts").alias("down_ts"), up.alias("up_ts"),
        ((F.unix_micros(up) - F.unix_micros(F.col("recv_ts"))) / F.lit(1e6)).alias("down_s"),
    )


def frame_seq_gaps(frames: DataFrame) -> DataFrame:
    """Gaps in the running number of rows per connection."""
    seqs = frames.select("vendor", "shard", "seq").where(F.col("seq").isNotNull()).distinct()
    linked = sequences.next_match(seqs, ["vendor", "shard"], "seq", F.lit(True), [])
    nxt = F.col("next.seq")
    return linked.where(nxt > F.col("seq") + 1).select(
        "vendor", "shard", F.col("seq").alias("after_seq"), nxt.alias("next_seq"),
        (nxt - F.col("seq") - 1).alias("missing"))


def _ceil_rank(percent: int, n: Column) -> Column:
    """Smallest rank r with r >= percent% of n, in integer arithmetic."""
    return F.floor((n * F.lit(percent) + F.lit(99)) / F.lit(100)).cast("long")


def delay_stats(delays: DataFrame, group=("kind", "shard"), percents=(50, 99)) -> DataFrame:
    """Count, extremes, mean and exact percentiles of ``delay_ms`` per group.
    pX is the smallest delay d with at least X% of the delays <= d.

    Every statistic derives from one count per (group, delay), so the frames
    are decoded once and equal delays collapse before the shuffle."""
    group = list(group)
    counted = delays.groupBy(*group, "delay_ms").agg(F.count(F.lit(1)).alias("_n"))
    basic = counted.groupBy(*group).agg(
        F.sum("_n").alias("frames"), F.min("delay_ms").alias("min_ms"),
        F.max("delay_ms").alias("max_ms"),
        (F.sum(F.col("delay_ms").cast("double") * F.col("_n")) / F.sum("_n")).alias("mean_ms"))
    targets = basic.select(*group, F.explode(F.array(*[
        F.struct(F.lit(f"p{p}_ms").alias("name"), _ceil_rank(p, F.col("frames")).alias("target"))
        for p in percents])).alias("t")).select(*group, "t.name", "t.target")
    picked = sequences.select_ranks(counted, group, "delay_ms", targets, counts="_n")
    wide = picked.groupBy(*group).pivot("name", [f"p{p}_ms" for p in percents]).agg(F.first("value"))
    return basic.join(wide, group).select(
        *group, F.col("frames").cast("long").alias("frames"), "min_ms",
        *[f"p{p}_ms" for p in percents], "max_ms", "mean_ms")


def event_delays(records: DataFrame) -> DataFrame:
    """Delay from event time to receipt in whole milliseconds."""
    return records.where(F.col("event_time") > 0).withColumn(
        "delay_ms", epoch_millis(F.col("recv_ts")) - F.col("event_time"))


def wait_quantiles(observations: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of wait_s per vendor and connection,
    with rank error at most 1/accuracy of the group size."""
    q = F.percentile_approx("wait_s", [0.5, 0.9, 0.99], accuracy)
    return observations.groupBy("vendor", "shard").agg(
        F.count(F.lit(1)).alias("observations"), q.alias("_q")).select(
        "vendor", "shard", "observations",
        F.col("_q")[0].alias("wait_p50"), F.col("_q")[1].alias("wait_p90"),
        F.col("_q")[2].alias("wait_p99"))


def sample_keep(key: Column, fraction: float, seed: int) -> Column:
    """Keep flag of an independent Bernoulli draw per key: a seeded 64-bit
    hash of the key mapped to [0, 1).  Copies of one key agree, and the draw
    does not depend on partitioning or row order."""
    h = F.xxhash64(key, F.lit(seed))
    u = (F.pmod(h, F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))
    return u < F.lit(float(fraction))


def rate_anomalies(frames: DataFrame, window_minutes: int = 5, slot_minutes: int = 60,
                   threshold: float = 0.25, min_expected: float = 1.0) -> DataFrame:
    """Windows whose frame count falls far below the connection's normal
    rate for that time of day.

    Frames are counted per connection and window; windows without a frame,
    from a connection's first frame to the last of the whole log, count as
    zero, so a connection that never comes back is flagged too.  The
    normal rate of a time-of-day slot is the median window count of that
    slot over all days.  A window is flagged when the normal count is at
    least ``min_expected`` and the window holds less than ``threshold`` of it.
    """
    width = window_minutes * 60 * MICROS_PER_SECOND
    counted = (frames.where(F.col("status") == "frame")
               .withColumn("window_start", floor_ts(F.col("recv_ts"), width))
               .groupBy("vendor", "shard", "window_start").agg(F.count(F.lit(1)).alias("frames")))
    span = counted.groupBy("vendor", "shard").agg(
        F.min("window_start").alias("_first"), F.max("window_start").alias("_last"))
    # One row a connection: few enough for one window over all.
    span = span.withColumn("_last", F.max("_last").over(Window.partitionBy()))
    grid = span.select("vendor", "shard", F.explode(F.sequence(
        "_first", "_last", F.make_dt_interval(F.lit(0), F.lit(0), F.lit(window_minutes)))).alias("window_start"))
    full = grid.join(counted, ["vendor", "shard", "window_start"], "left").fillna(0, ["frames"])
    slot_us = slot_minutes * 60 * MICROS_PER_SECOND
    day_us = 24 * 3600 * MICROS_PER_SECOND
    full = full.withColumn("slot", (F.pmod(F.unix_micros("window_start"), F.lit(day_us)) / F.lit(slot_us)).cast("int"))
    normal = full.groupBy("vendor", "shard", "slot").agg(
        F.percentile_approx("frames", 0.5, 10000).cast("double").alias("expected_frames"))
    scored = full.join(normal, ["vendor", "shard", "slot"]).withColumn(
        "ratio", F.when(F.col("expected_frames") > 0, F.col("frames") / F.col("expected_frames")))
    flagged = (F.col("expected_frames") >= min_expected) & (F.col("ratio") < threshold)
    return scored.select(
        "vendor", "shard", "window_start", "slot", F.col("frames").cast("long").alias("frames"),
        "expected_frames", "ratio", flagged.alias("anomalous"))
