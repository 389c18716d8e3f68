"""Jobs over the topic log's keys and records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.config import BOOK_TOPIC, TRADE_TOPIC
from tickflow.operators import quality, records, topics
from tickflow.plans.runtime import load_clock
from tickflow.sources.tables import read_symbols, read_topic_log


def topic_symbol_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per symbol key in each topic."""
    return topics.key_counts(read_topic_log(spark, base_dir))


def running_symbol_counts(spark: SparkSession, base_dir: str, every: int = 50) -> DataFrame:
    """Cumulative count of each key after every ``every``-th record."""
    return topics.running_key_counts(read_topic_log(spark, base_dir), every)


def duplicate_record_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Byte-identical repeats per topic and key."""
    return topics.duplicate_records(read_topic_log(spark, base_dir))


def late_tick_counts(spark: SparkSession, base_dir: str, lateness_ms: int = 120_000) -> DataFrame:
    """Records per topic and hour, and how many arrived late."""
    return topics.late_records(records.decode_records(read_topic_log(spark, base_dir)), lateness_ms)


def heavy_hitter_symbols(spark: SparkSession, base_dir: str, share: float = 0.05) -> DataFrame:
    """Keys holding at least ``share`` of a topic's records."""
    return topics.heavy_hitters(read_topic_log(spark, base_dir), share)


def orphan_tick_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record symbols missing from the symbol table, per topic."""
    decoded = records.decode_records(read_topic_log(spark, base_dir))
    return topics.orphan_symbols(decoded, read_symbols(spark, base_dir))


def symbol_case_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbols spelled differently only by case or surrounding spaces."""
    return topics.case_collisions(records.decode_records(read_topic_log(spark, base_dir)))


def _topic_reasons(staged: DataFrame, key: list, topic: str) -> DataFrame:
    """(topic, reason) of every staged record that is not stored: its
    first quarantine reason, or 'duplicate' when a valid record of the same
    key arrived earlier."""
    valid = staged.where(F.col("reason").isNull())
    winners = quality.earliest_per_key(valid, key, quality.ARRIVAL, key + quality.ARRIVAL).select(
        "log_partition", "log_offset", F.lit(True).alias("_stored"))
    duplicates = (valid.join(winners, ["log_partition", "log_offset"], "left_anti")
                  .select(F.lit("duplicate").alias("reason")))
    rejected = staged.where(F.col("reason").isNotNull()).select("reason")
    return rejected.unionByName(duplicates).select(F.lit(topic).alias("topic"), "reason")


def quarantine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records set aside per topic and first rejecting reason.  Each
    record is parsed once; the staged records of a topic are checkpointed
    because both the reasons and the key winners read them."""
    from tickflow.plans.runtime import shared_dir
    from tickflow.plans.tables import stage_records
    shared_dir(spark)
    log = read_topic_log(spark, base_dir)
    symbols = read_symbols(spark, base_dir)
    clock = load_clock()
    trades = stage_records(records.conform_trade_ticks(log, clock, keep_undecodable=True),
                           quality.trade_violations(), symbols)
    quotes = stage_records(records.conform_book_ticks(log, clock, keep_undecodable=True),
                           quality.book_violations(), symbols)
    reasons = (_topic_reasons(trades, quality.TRADE_KEY, TRADE_TOPIC)
               .unionByName(_topic_reasons(quotes, quality.BOOK_KEY, BOOK_TOPIC)))
    return reasons.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("records"))


# DuckDB statements of what some of these jobs return, over the datasets
# registered as views under their names; the tests compare the jobs with them.

TOPIC_SYMBOL_COUNTS_SQL = """
SELECT topic, key, count(*) AS records FROM topic_log GROUP BY topic, key
"""

DUPLICATE_RECORD_COUNTS_SQL = """
SELECT topic, key, count(*) AS records, count(DISTINCT value) AS distinct_values,
       count(*) - count(DISTINCT value) AS repeats
FROM topic_log GROUP BY topic, key
HAVING count(*) - count(DISTINCT value) > 0
"""

HEAVY_HITTER_SYMBOLS_SQL = """
WITH c AS (SELECT topic, key, count(*) AS records FROM topic_log GROUP BY topic, key),
     t AS (SELECT topic, sum(records) AS total FROM c GROUP BY topic)
SELECT c.topic, c.key, c.records::DOUBLE AS est_records
FROM c JOIN t USING (topic) WHERE c.records >= 0.05 * t.total
"""
