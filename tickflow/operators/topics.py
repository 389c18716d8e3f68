"""Activity and hygiene of the topic log: per-key counts, running counts,
byte-identical retries, late records, heavy hitters, unknown and
case-colliding symbols."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.time import MICROS_PER_HOUR, epoch_millis, floor_ts
from tickflow.operators import sequences

# White space stripped from both ends of a symbol or list item: the Unicode
# White_Space property plus the four information separators U+001C-U+001F.
EDGE_SPACE = r"^[\p{IsWhite_Space}\x{1C}-\x{1F}]+|[\p{IsWhite_Space}\x{1C}-\x{1F}]+$"


def strip_space(col):
    """The text without white space at either end."""
    return F.regexp_replace(col, EDGE_SPACE, "")


def fold(col):
    """Trimmed, lower-cased form used to compare spellings."""
    return F.lower(strip_space(col))


def key_counts(log: DataFrame) -> DataFrame:
    """Records per topic and key (a null key is its own group)."""
    return log.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))


def running_key_counts(log: DataFrame, every: int = 50, before: DataFrame = None) -> DataFrame:
    """After every ``every``-th record of a topic (in log order), the count
    of each key among the records so far; a partial last block reports
    nothing.  ``before`` has (topic, key, records) of earlier records, whose
    numbering and counts go on."""
    order = ["log_ts", "log_partition", "log_offset"]
    numbered = sequences.number_rows(log.select("topic", "key", *order), ["topic"], order, out="n")
    totals = log.groupBy("topic").agg(F.count(F.lit(1)).alias("_records"))
    if before is None:
        totals = totals.withColumn("_before", F.lit(0))
    else:
        earlier = before.groupBy("topic").agg(F.sum("records").alias("_before"))
        totals = totals.join(earlier, "topic", "left").fillna(0, ["_before"])
    totals = totals.withColumn("_blocks", F.floor((F.col("_before") + F.col("_records")) / F.lit(every)).cast("long"))
    # A row per topic: sent to all tasks, so that a topic's records stay spread.
    totals = F.broadcast(totals)
    rows = numbered.join(totals, "topic").select(
        "topic", "key", "_blocks", F.lit(1).alias("c"), (F.floor((F.col("_before") + F.col("n") - 1) / F.lit(every)) + 1).alias("block"))
    if before is not None:
        # Earlier records count from the first block that they left open.
        rows = rows.unionByName(before.join(totals, "topic").select(
            "topic", "key", "_blocks", F.col("records").alias("c"), (F.floor(F.col("_before") / F.lit(every)) + 1).alias("block")))
    # A null key becomes a flag so it can be a join key.
    counts = (rows.where(F.col("block") <= F.col("_blocks")).withColumn("_null_key", F.col("key").isNull())
              .groupBy("topic", "_null_key", "key", "block")
              .agg(F.sum("c").alias("c"), F.max("_blocks").alias("_blocks")))
    counts = counts.withColumn("key", F.coalesce(F.col("key"), F.lit(b"").cast("binary")))
    running = sequences.running_totals(counts, ["topic", "_null_key", "key"], "block", "c",
                                       F.col("_blocks"))
    return running.select(
        "topic", (F.col("block") * every).alias("records_seen"),
        F.when(~F.col("_null_key"), F.col("key")).alias("key"), F.col("total").alias("count"))


def duplicate_records(log: DataFrame) -> DataFrame:
    """Per topic and key: records, distinct values and repeats (> 0 only)."""
    per_value = log.groupBy("topic", "key", "value").agg(F.count(F.lit(1)).alias("_n"))
    return (per_value.groupBy("topic", "key")
            .agg(F.sum("_n").alias("records"), F.count(F.lit(1)).alias("distinct_values"))
            .withColumn("repeats", F.col("records") - F.col("distinct_values"))
            .where(F.col("repeats") > 0))


def late_records(decoded: DataFrame, lateness_ms: int = 120_000) -> DataFrame:
    """Per topic and UTC hour of log time: records with an event time, and
    those logged more than ``lateness_ms`` after it."""
    rows = decoded.where(F.col("decodable") & F.col("event_time").isNotNull())
    late = epoch_millis(F.col("log_ts")) - F.col("event_time") > F.lit(lateness_ms)
    return (rows.withColumn("hour_start", floor_ts(F.col("log_ts"), MICROS_PER_HOUR))
            .groupBy("topic", "hour_start")
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(late).alias("late_records")))


def heavy_hitters(log: DataFrame, share: float = 0.05) -> DataFrame:
    """Keys holding at least ``share`` of their topic's records, with their
    record counts (exact here, so within any error bound)."""
    totals = log.groupBy("topic").agg(F.count(F.lit(1)).alias("_total"))
    return (key_counts(log).join(totals, "topic")
            .where(F.col("records") >= F.lit(share) * F.col("_total"))
            .select("topic", "key", F.col("records").cast("double").alias("est_records")))


def orphan_symbols(decoded: DataFrame, symbols: DataFrame) -> DataFrame:
    """Per topic and symbol absent from the symbol table: records and the
    first and last log time."""
    rows = decoded.where(F.col("decodable") & F.col("symbol").isNotNull())
    dim = symbols.select("symbol").where(F.col("symbol").isNotNull())
    return (rows.join(dim, "symbol", "left_anti")
            .groupBy("topic", "symbol")
            .agg(F.count(F.lit(1)).alias("records"), F.min("log_ts").alias("first_log_ts"),
                 F.max("log_ts").alias("last_log_ts")))


def case_collisions(decoded: DataFrame) -> DataFrame:
    """Folded symbols written in two or more exact spellings."""
    rows = decoded.where(F.col("decodable") & F.col("symbol").isNotNull())
    spellings = rows.groupBy(fold(F.col("symbol")).alias("folded_symbol"), "symbol").agg(
        F.count(F.lit(1)).alias("_n"))
    return (spellings.groupBy("folded_symbol")
            .agg(F.array_sort(F.collect_list("symbol")).alias("spellings"),
                 F.sum("_n").alias("records"))
            .where(F.size("spellings") >= 2))
