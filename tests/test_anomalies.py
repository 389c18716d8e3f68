"""Rate anomalies: a silent hour on a steady connection is flagged, and the
rest of its days are not.  The frames are made up for the test."""

from datetime import datetime, timedelta, timezone

from tickflow import schemas
from tickflow.operators import feed


def test_silent_hour_is_flagged(spark):
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    gap_from, gap_to = start + timedelta(days=1, hours=10), start + timedelta(days=1, hours=11)
    rows, fid = [], 0
    t = start
    while t < start + timedelta(days=3):
        if not (gap_from <= t < gap_to):
            fid += 1
            rows.append((fid, "binance", "trade", "trade-1", fid, t, 0.1, "frame", "{}"))
        t += timedelta(seconds=20)
    frames = spark.createDataFrame(rows, schemas.FRAME_LOG)
    scored = feed.rate_anomalies(frames, window_minutes=5, slot_minutes=60, threshold=0.25)
    flagged = [r.window_start.replace(tzinfo=timezone.utc) if r.window_start.tzinfo is None else r.window_start
               for r in scored.where("anomalous").collect()]
    assert flagged
    assert all(gap_from <= w < gap_to for w in flagged)
    assert len(flagged) == 12
