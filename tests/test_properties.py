"""Property checks with generated records: encoding then replaying a record
gives it back, and the reject split partitions the frames."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickflow import schemas
from tickflow.config import TRADE_TOPIC
from tickflow.operators import frames as fr
from tickflow.operators import records
from tests.helpers import frames_df

symbols_ = st.one_of(st.none(), st.text(min_size=0, max_size=12))
longs = st.one_of(st.none(), st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1))
doubles = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64))
trade_records = st.tuples(st.just("binance"), symbols_, longs, longs, doubles, doubles,
                          st.one_of(st.none(), st.booleans()))


def _same(a, b):
    if isinstance(a, float) and (math.isnan(a) or math.isinf(a)):
        return b is None
    return a == b


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(trade_records, min_size=1, max_size=40))
def test_encoded_trades_replay_to_the_same_record(spark, rows):
    recs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                                 "frame_id long, " + schemas.TRADE_RECORD.simpleString()[7:-1])
    encoded = records.encode_trades(recs).select(
        "topic", "frame_id", "key", "value").withColumnRenamed("frame_id", "log_offset")
    log = encoded.selectExpr("topic", "0 as log_partition", "log_offset",
                             "timestamp'2024-01-01 00:00:00' as log_ts", "key", "value")
    back = {r.log_offset: r for r in records.decode_records(log).collect()}
    for i, rec in enumerate(rows):
        r = back[i]
        assert r.topic == TRADE_TOPIC and r.decodable
        got = (r.vendor, r.symbol, r.event_time, r.trade_id, r.price, r.qty, r.is_buyer_maker)
        assert all(_same(a, b) for a, b in zip(rec, got))
        assert r.key_text == (rec[1] if rec[1] else None)


frame_texts = st.one_of(
    st.text(max_size=30),
    st.builds(lambda p, q, m: '{"s":"X","E":1,"t":1,"p":%s,"q":%s,"m":%s}' % (p, q, m),
              st.sampled_from(['"1.5"', "2", '""', '"abc"', "null", '"NaN"', "true", '"-3e2"']),
              st.sampled_from(['"0.1"', "1e-3", "[]", '"1_0"']),
              st.sampled_from(["true", "0", '"false"', "{}", "[1]", "null"])),
)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(frame_texts, min_size=1, max_size=40))
def test_accepted_and_rejected_frames_partition_the_input(spark, raws):
    df = frames_df(spark, raws)
    split = {r.frame_id: r.accepted for r in fr.split_frame_rejects(df).collect()}
    normalized = {r.frame_id for r in fr.normalize_trade_frames(df).collect()}
    assert len(split) == len(raws)
    assert normalized == {k for k, ok in split.items() if ok}
