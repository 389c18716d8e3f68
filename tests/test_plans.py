"""Plan shapes: no Python in the data path, one JSON parse per row, the
symbol dimension broadcast by size, pruned columns and partitions."""

import re

import pytest
from pyspark.sql import functions as F

from tickflow import schemas
from tickflow.plans import feed, tables, ticks, topics
from tickflow.plans.runtime import new_run_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", [feed.frame_minute_bars, feed.event_delay_stats, ticks.latest_quotes,
                                 topics.running_symbol_counts, feed.shard_outages],
                         ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, sf, job):
    plan = physical(job(spark, sf))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [feed.normalize_trade_frames, ticks.conform_trade_ticks],
                         ids=lambda j: j.__name__)
def test_each_row_is_parsed_once(spark, sf, job):
    assert len(re.findall(r"parseJson|parse_json", optimized(job(spark, sf)))) == 1


def test_symbol_dimension_is_broadcast_by_size(spark, sf):
    plan = physical(ticks.dedup_trade_ticks(spark, sf))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_scan_reads_only_needed_columns(spark, sf):
    plan = physical(topics.topic_symbol_counts(spark, sf))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert schema == "topic:string,key:binary"


def test_stored_table_reads_prune_dates(spark, sf):
    stored = tables.MarketTables(new_run_dir(spark, "prune"))
    tables.load_trade_table(spark, sf, stored)
    from tickflow.plans import storage
    df = storage.read_table(spark, stored.trades, schemas.TRADES_TABLE).where(
        F.col("event_date") == F.lit("2026-02-05").cast("date"))
    plan = physical(df)
    assert re.search(r"PartitionFilters: \[[^\]]*event_date", plan)


@pytest.mark.parametrize("job", [topics.running_symbol_counts, ticks.recent_quotes_window, feed.shard_outages,
                                 feed.frame_seq_gaps, feed.event_delay_stats],
                         ids=lambda j: j.__name__)
def test_no_single_partition_windows(spark, sf, job):
    assert "SinglePartition" not in physical(job(spark, sf))


def test_running_counts_are_sorted_before_they_are_written_out(spark, sf):
    # Every key has a row for every block, many more than there are records.
    last = physical(topics.running_symbol_counts(spark, sf)).split("Exchange")[0]
    assert "Generate explode" in last and not re.search("Sort|Window|Join", last)


def test_stored_table_filters_reach_the_scan(spark, sf):
    stored = tables.MarketTables(new_run_dir(spark, "pushdown"))
    tables.load_trade_table(spark, sf, stored)
    from tickflow.functions.time import utc_ts
    from tickflow.plans import storage
    df = storage.read_table(spark, stored.trades, schemas.TRADES_TABLE).where(
        (F.col("symbol") == "GATHMZUSDT") & (F.col("event_ts") >= utc_ts("2026-02-05T00:00:00Z")))
    pushed = physical(df).split("PushedFilters: [", 1)[1][:400]
    assert "EqualTo(symbol" in pushed and "GreaterThanOrEqual(event_ts" in pushed
