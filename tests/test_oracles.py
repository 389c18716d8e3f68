"""Jobs compared with DuckDB statements of what they return, at sf0.01."""

import pytest

from tests.conftest import duck_rows, rows_of
from tickflow.plans import feed, symbols, topics

CASES = [
    (feed.read_frames, feed.READ_FRAME_LOG_SQL),
    (feed.wait_histogram, feed.WAIT_HISTOGRAM_SQL),
    (feed.frame_seq_gaps, feed.FRAME_SEQ_GAPS_SQL),
    (feed.shard_outages, feed.SHARD_OUTAGES_SQL),
    (topics.topic_symbol_counts, topics.TOPIC_SYMBOL_COUNTS_SQL),
    (topics.duplicate_record_counts, topics.DUPLICATE_RECORD_COUNTS_SQL),
    (topics.heavy_hitter_symbols, topics.HEAVY_HITTER_SYMBOLS_SQL),
    (symbols.select_trading_universe, symbols.SELECT_TRADING_UNIVERSE_SQL),
    (symbols.listing_status_changes, symbols.LISTING_STATUS_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf, job, sql):
    df = job(spark, sf)
    got = rows_of(df)
    want = duck_rows(sql, sf, df.columns)
    assert got == want


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = data_root + "/odd"
    df = job(spark, odd)
    assert rows_of(df) == duck_rows(sql, odd, df.columns)
