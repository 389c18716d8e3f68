"""Jobs over the captured frame log: reading, decoding, normalizing,
encoding for the topics, the trade funnel, the flagship frames-to-bars
query and feed health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow import schemas
from tickflow.config import DEFAULT_VENDOR
from tickflow.functions.time import utc_date
from tickflow.operators import feed, frames as fr, market, quality, records
from tickflow.plans import storage
from tickflow.plans.runtime import new_run_dir
from tickflow.sources.tables import read_frame_log, read_symbols

# Ranks from merged sketches of this size are off by about 0.3 percent.
WAIT_SKETCH_SIZE = 1000
FRAME_COLUMNS = schemas.FRAME_LOG.fieldNames()


def read_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct frame_id, columns unchanged."""
    return fr.distinct_frames(read_frame_log(spark, base_dir)).select(*FRAME_COLUMNS)


def unwrap_frame_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode outcome and payload keys of every captured frame."""
    return fr.unwrap_frame_payloads(read_frame_log(spark, base_dir)).dropDuplicates(["frame_id"])


def split_frame_rejects(spark: SparkSession, base_dir: str, out_dir: str = None) -> DataFrame:
    """One row per captured frame with its reject reason, if any.  The split
    is stored in a new folder, where ``accepted=false`` is the quarantine: the
    rejected frames with their text and reason."""
    split = fr.split_with_texts(fr.classify(fr.captured_frames(read_frame_log(spark, base_dir))))
    split = split.dropDuplicates(["frame_id"])
    out_dir = out_dir or new_run_dir(spark, "frame-split")
    split.write.mode("errorifexists").partitionBy("accepted").parquet(out_dir)
    return spark.read.schema(split.schema).parquet(out_dir).select("frame_id", "kind", "shard", "accepted", "reject_reason")


def normalize_trade_frames(spark: SparkSession, base_dir: str, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    """Accepted trade frames as seven-field trade records."""
    return fr.normalize_trade_frames(read_frame_log(spark, base_dir), vendor).dropDuplicates(["frame_id"])


def normalize_book_frames(spark: SparkSession, base_dir: str, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    """Accepted book frames as eight-field best bid/ask records."""
    return fr.normalize_book_frames(read_frame_log(spark, base_dir), vendor).dropDuplicates(["frame_id"])


def encoded_records(spark: SparkSession, base_dir: str, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    """Trade and quote records of the frames as (frame_id, topic, key, value)."""
    log = read_frame_log(spark, base_dir)
    trades = records.encode_trades(fr.normalize_trade_frames(log, vendor))
    quotes = records.encode_book(fr.normalize_book_frames(log, vendor))
    cols = ["frame_id", "topic", "key", "value"]
    return trades.select(*cols).unionByName(quotes.select(*cols)).dropDuplicates(["frame_id"])


def encode_topic_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic rows of every normalized record, JSON values keeping nulls."""
    return encoded_records(spark, base_dir)


def classified_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct frame_id rows with ``accepted`` (null for lost connections),
    classified before the de-duplication shuffle."""
    log = read_frame_log(spark, base_dir)
    decided = fr.classify(log).withColumn(
        "accepted", F.when(F.col("status") == "frame", F.col("accepted")))
    return decided.select("frame_id", "vendor", "kind", "shard", "seq", "recv_ts", "status",
                          "accepted", "reject_reason").dropDuplicates(["frame_id"])


def ingest_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vendor and connection: received, failed, published, rejected."""
    return feed.ingest_counters(classified_frames(spark, base_dir))


def wait_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct captured frames with a receive wait, one row per frame_id."""
    log = read_frame_log(spark, base_dir)
    return (log.where((F.col("status") == "frame") & F.col("wait_s").isNotNull())
            .select("frame_id", "vendor", "shard", "wait_s").dropDuplicates(["frame_id"]))


def wait_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative receive-wait histogram per vendor and connection."""
    return feed.wait_histogram(wait_observations(spark, base_dir))


def approx_wait_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate wait median, p90 and p99 per vendor and connection."""
    return feed.wait_quantiles(wait_observations(spark, base_dir))


def store_daily_waits(spark: SparkSession, frames: DataFrame, path: str, capture: str) -> None:
    """Add a capture's receive waits to the daily summaries at ``path``, one
    quantile sketch per connection and UTC date.  Storing a capture again
    replaces its summaries."""
    waits = (frames.where((F.col("status") == "frame") & ~F.isnan(F.coalesce("wait_s", F.lit(float("nan")))))
             .select("frame_id", "vendor", "shard", "wait_s", utc_date(F.col("recv_ts")).alias("day")).dropDuplicates(["frame_id"]))
    sketches = waits.groupBy("vendor", "shard", "day").agg(F.kll_sketch_agg_double("wait_s", WAIT_SKETCH_SIZE).alias("sketch"))
    storage.replace_batch(spark, sketches, path, schemas.WAITS_TABLE, "day", capture)


def period_wait_quantiles(spark: SparkSession, path: str, days: int = 7) -> DataFrame:
    """For every connection and date with a stored summary: number, median and
    90th and 99th percentile of its waits on that date and the ``days - 1``
    before it, from the summaries alone."""
    stored = storage.read_table(spark, path, schemas.WAITS_TABLE)
    present = stored.select("vendor", "shard", "day").distinct()
    # A summary serves its own date and the days - 1 after it.
    served = stored.withColumn("day", F.explode(F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda d: F.date_add("day", d))))
    merged = (served.join(present, ["vendor", "shard", "day"], "left_semi").groupBy("vendor", "shard", "day")
              .agg(F.kll_merge_agg_double("sketch", WAIT_SKETCH_SIZE).alias("sketch")))
    return merged.select(
        "vendor", "shard", "day", F.kll_sketch_get_n_double("sketch").alias("observations"),
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(f"wait_p{round(100 * q)}") for q in (0.5, 0.9, 0.99)])


def weekly_wait_quantiles(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    """Frame waits per connection over the past week, for every date, from
    daily summaries: those of the first capture stay as they are when the next
    one arrives."""
    path = new_run_dir(spark, "waits")
    for capture in ("frame_log", "frame_log_next"):
        store_daily_waits(spark, read_frame_log(spark, base_dir, capture), path, capture)
    return period_wait_quantiles(spark, path, days)


def shard_rates(spark: SparkSession, base_dir: str, width_seconds: int = 15) -> DataFrame:
    """Receive, publish and failure rates per connection and window."""
    return feed.shard_rates(classified_frames(spark, base_dir), width_seconds)


def shard_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lost connections and the time until their connection recovered."""
    log = read_frame_log(spark, base_dir).select(
        "frame_id", "vendor", "shard", "seq", "recv_ts", "status").dropDuplicates(["frame_id"])
    return feed.shard_outages(log)


def frame_seq_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing running numbers per connection."""
    return feed.frame_seq_gaps(read_frame_log(spark, base_dir).select("frame_id", "vendor", "shard", "seq"))


def event_delay_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event-to-receipt delay statistics per kind and connection."""
    log = read_frame_log(spark, base_dir)
    extra = ("kind", "shard", "recv_ts")
    recs = (fr.normalize_trade_frames(log, extra=extra).select("frame_id", *extra, "event_time")
            .unionByName(fr.normalize_book_frames(log, extra=extra).select("frame_id", *extra, "event_time"))
            .dropDuplicates(["frame_id"]))
    return feed.delay_stats(feed.event_delays(recs))


def sample_frames(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Frames kept independently with probability ``fraction``.  The draw
    is made before the de-duplication, so only sampled rows are shuffled."""
    log = read_frame_log(spark, base_dir)
    return fr.distinct_frames(log.where(feed.sample_keep(F.col("frame_id"), fraction, seed))).select(*FRAME_COLUMNS)


def shard_rate_anomalies(spark: SparkSession, base_dir: str, window_minutes: int = 5,
                         threshold: float = 0.25) -> DataFrame:
    """Windows where a connection's frame rate fell far below its normal
    rate for that time of day (silent or degraded feeds)."""
    log = read_frame_log(spark, base_dir).select(
        "frame_id", "vendor", "shard", "recv_ts", "status").dropDuplicates(["frame_id"])
    scored = feed.rate_anomalies(log, window_minutes=window_minutes, threshold=threshold)
    return scored.where(F.col("anomalous")).drop("anomalous")


def _frame_trade_stages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct captured trade frames, each decoded once, with the table row
    it would become and its first rejecting ``stage`` up to the reference
    check (null when it reaches de-duplication).  Decimals come from the
    numbers the frame text spells."""
    log = read_frame_log(spark, base_dir)
    classified = fr.classify(fr.captured_frames(log, "trade"))
    rows = records.conform_frame_trades(classified.select(
        "frame_id", "recv_ts", "reject_reason", "payload", *fr.trade_fields()))
    conformed = rows.select(
        "frame_id", "recv_ts", "reject_reason", "vendor", "symbol", "trade_id", "event_time_ms",
        "event_ts", F.col("price_dec").alias("price"), F.col("qty_dec").alias("qty"), "is_buyer_maker")
    checked = quality.check_trade_ticks(conformed).dropDuplicates(["frame_id"])
    flagged = quality.with_reference_flags(checked, read_symbols(spark, base_dir))
    stage = (F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
             .when(F.size("violations") > 0, F.lit("failed_checks"))
             .when(F.col("missing_vendor") | F.col("missing_symbol"), F.lit("unknown_reference")))
    return flagged.withColumn("stage", stage)


FRAME_TRADE_COLUMNS = ["vendor", "symbol", "trade_id", "event_time_ms", "event_ts", "price", "qty",
                       "is_buyer_maker", "recv_ts", "frame_id"]


def frame_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid trades from captured frames, one per table key, the earliest
    by (recv_ts, frame_id) winning."""
    valid = _frame_trade_stages(spark, base_dir).where(F.col("stage").isNull())
    return quality.earliest_per_key(valid, quality.TRADE_KEY, ["recv_ts", "frame_id"], FRAME_TRADE_COLUMNS)


def frame_minute_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Captured trade frames to one-minute OHLCV bars, end to end."""
    return market.minute_bars(frame_trades(spark, base_dir))


FUNNEL_STAGES = ["bad_json", "bad_payload", "bad_number", "failed_checks", "unknown_reference",
                 "duplicate", "accepted"]


def trade_funnel_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where captured trade frames fall out on the way to the trade table,
    each counted at its first rejecting stage.  Frames are decoded once;
    the staged frames are checkpointed because both the key winners and the
    counts read them."""
    from tickflow.plans.runtime import shared_dir
    shared_dir(spark)
    staged = _frame_trade_stages(spark, base_dir).select(
        "frame_id", "stage", *quality.TRADE_KEY, "recv_ts").checkpoint(eager=True)
    pending = staged.where(F.col("stage").isNull())
    winners = quality.earliest_per_key(
        pending, quality.TRADE_KEY, ["recv_ts", "frame_id"], quality.TRADE_KEY + ["recv_ts", "frame_id"]
    ).select("frame_id", F.lit(True).alias("_winner"))
    decided = staged.join(winners, "frame_id", "left").select(
        F.coalesce(F.col("stage"), F.when(F.col("_winner"), F.lit("accepted")).otherwise(F.lit("duplicate")))
        .alias("stage"))
    counts = decided.groupBy("stage").agg(F.count(F.lit(1)).alias("frames"))
    grid = spark.createDataFrame([(n, i) for i, n in enumerate(FUNNEL_STAGES)], "stage string, _order int")
    filled = grid.join(counts, "stage", "left").select(
        "stage", "_order", F.coalesce("frames", F.lit(0)).cast("long").alias("frames"))
    total = filled.agg(F.sum("frames").cast("long").alias("frames")).select(
        F.lit("frames").alias("stage"), F.lit(len(FUNNEL_STAGES)).alias("_order"), "frames")
    return filled.unionByName(total).orderBy("_order").select("stage", "frames")


def _record_columns(kind: str):
    fields = schemas.TRADE_RECORD.fieldNames() if kind == "trade" else schemas.BOOK_RECORD.fieldNames()
    build = fr.trade_fields if kind == "trade" else fr.book_fields
    return fields, build


def route_frames(classified: DataFrame, kind: str, topic: str, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    """Classified frames of one kind as sink rows: accepted frames become
    (topic, key, value) records, also carrying the typed record fields;
    rejected ones keep their text and reason.  ``route`` is 'published' or
    'quarantined'."""
    fields, build = _record_columns(kind)
    schema = schemas.TRADE_RECORD if kind == "trade" else schemas.BOOK_RECORD
    typed = classified.select("frame_id", "recv_ts", "accepted", "raw", "reject_reason", "payload",
                              *build(vendor))
    accepted = F.col("accepted")
    return typed.select(
        "frame_id", "recv_ts",
        F.when(accepted, F.lit("published")).otherwise(F.lit("quarantined")).alias("route"),
        F.lit(topic).alias("topic"),
        F.when(accepted, records.symbol_key()).alias("key"),
        F.when(accepted, records.record_json(fields, schema)).alias("value"),
        *[F.when(accepted, F.col(f)).alias(f) for f in fields],
        F.when(~accepted, F.col("raw")).alias("raw"),
        "reject_reason",
    )


def decode_published(published: DataFrame, kind: str) -> DataFrame:
    """Published sink rows as (frame_id, topic, key, record fields)."""
    fields, _ = _record_columns(kind)
    return published.select("frame_id", "topic", "key", *fields)


def ingest_frames(spark: SparkSession, base_dir: str, kind: str, topic: str,
                  out_dir: str = None, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    """Whole feed job for one frame kind: read frames with the declared
    schema, decode and normalize, publish records keyed by symbol and
    quarantine rejected frames, in one pass over the frames.  The output is
    committed as a whole into a folder that must not exist yet, so a rerun
    after a stop neither loses nor repeats a frame.  Returns the published
    records read back."""
    out_dir = out_dir or new_run_dir(spark, f"ingest-{kind}")
    classified = fr.classify(fr.captured_frames(read_frame_log(spark, base_dir), kind))
    routed = route_frames(classified, kind, topic, vendor).dropDuplicates(["frame_id"])
    routed.write.mode("errorifexists").partitionBy("route", "topic").parquet(out_dir)
    published = spark.read.schema(routed.schema).parquet(out_dir).where(F.col("route") == "published")
    return decode_published(published, kind)


def ingest_trade_frames(spark: SparkSession, base_dir: str, topic: str = None) -> DataFrame:
    """Trade feed job: frames in, trade records published, rejects quarantined."""
    from tickflow.config import TRADE_TOPIC
    return ingest_frames(spark, base_dir, "trade", topic or TRADE_TOPIC)


def ingest_book_frames(spark: SparkSession, base_dir: str, topic: str = None) -> DataFrame:
    """Quote feed job: frames in, best bid/ask records published, rejects
    quarantined."""
    from tickflow.config import BOOK_TOPIC
    return ingest_frames(spark, base_dir, "book", topic or BOOK_TOPIC)


def publish_records(encoded: DataFrame, out_dir: str = None, kafka_options: dict = None) -> None:
    """Write (topic, key, value) records once each: to Kafka when
    ``kafka_options`` (such as kafka.bootstrap.servers) are given, else to a
    new folder partitioned by topic."""
    rows = encoded.select("topic", "key", "value")
    if kafka_options:
        rows.write.format("kafka").options(**kafka_options).save()
    else:
        rows.write.mode("errorifexists").partitionBy("topic").parquet(out_dir)


def publish_topic_records(spark: SparkSession, base_dir: str, trade_topic: str = None,
                          book_topic: str = None) -> DataFrame:
    """Publish the encoded records offline to a topic-partitioned folder and
    report per topic what reads back: records, null keys, distinct keys."""
    from tickflow.config import BOOK_TOPIC, TRADE_TOPIC
    log = read_frame_log(spark, base_dir)
    trades = records.encode_trades(fr.normalize_trade_frames(log), trade_topic or TRADE_TOPIC)
    quotes = records.encode_book(fr.normalize_book_frames(log), book_topic or BOOK_TOPIC)
    cols = ["frame_id", "topic", "key", "value"]
    encoded = trades.select(*cols).unionByName(quotes.select(*cols)).dropDuplicates(["frame_id"])
    out_dir = new_run_dir(spark, "publish")
    publish_records(encoded, out_dir)
    back = spark.read.parquet(out_dir)
    return back.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_distinct("key").alias("distinct_keys"))


# DuckDB statements of what some of these jobs return, over the datasets
# registered as views under their names; the tests compare the jobs with them.

READ_FRAME_LOG_SQL = """
SELECT DISTINCT frame_id, vendor, kind, shard, seq, recv_ts, wait_s, status, raw
FROM frame_log
"""

WAIT_HISTOGRAM_SQL = """
WITH obs AS (
  SELECT DISTINCT frame_id, vendor, shard, wait_s FROM frame_log
  WHERE status = 'frame' AND wait_s IS NOT NULL
), bounds(le) AS (
  VALUES (0.01::DOUBLE), (0.05), (0.1), (0.5), (1.0), (5.0), (10.0), ('Infinity'::DOUBLE)
)
SELECT o.vendor, o.shard, b.le,
       count(*) FILTER (WHERE o.wait_s <= b.le) AS bucket_count,
       sum(o.wait_s) AS wait_sum, count(*) AS wait_count
FROM obs o CROSS JOIN bounds b
GROUP BY o.vendor, o.shard, b.le
"""

FRAME_SEQ_GAPS_SQL = """
WITH s AS (
  SELECT DISTINCT vendor, shard, seq FROM frame_log WHERE seq IS NOT NULL
), n AS (
  SELECT vendor, shard, seq AS after_seq,
         lead(seq) OVER (PARTITION BY vendor, shard ORDER BY seq) AS next_seq
  FROM s
)
SELECT vendor, shard, after_seq, next_seq, next_seq - after_seq - 1 AS missing
FROM n WHERE next_seq > after_seq + 1
"""

SHARD_OUTAGES_SQL = """
WITH f AS (
  SELECT DISTINCT frame_id, vendor, shard, seq, recv_ts, status FROM frame_log
), d AS (
  SELECT f.frame_id, f.vendor, f.shard, f.recv_ts AS down_ts,
         (SELECT arg_min(u.recv_ts, u.seq) FROM f u
          WHERE u.status = 'frame' AND u.vendor = f.vendor AND u.shard = f.shard
            AND u.seq > f.seq) AS up_ts
  FROM f WHERE f.status = 'disconnect'
)
SELECT frame_id, vendor, shard, down_ts, up_ts,
       (epoch_us(up_ts) - epoch_us(down_ts)) / 1e6 AS down_s
FROM d
"""
