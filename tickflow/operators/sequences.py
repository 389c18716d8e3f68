"""Order-dependent operators that stay distributed when one group is huge.

A plain ``Window.partitionBy(group).orderBy(x)`` sends a whole group to one
task; a connection, topic or symbol can carry a third of all rows.  These
helpers split the order key into fixed-width buckets, do the exact work
inside each bucket, and carry state between buckets through a small table
with one row per (group, bucket).  Every window here covers either one
bucket or the bucket summary of one group.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default width of an order-key bucket.
BUCKET = 1 << 16


def _bucket(order_col: str, width: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(width)).cast("long")


def next_match(rows: DataFrame, group: list, order_col: str, match: Column,
               carry: list, width: int = BUCKET, out: str = "next") -> DataFrame:
    """Add struct column ``out`` holding ``order_col`` and ``carry`` of the
    first row of the same group whose order is greater and where ``match``
    holds; null when there is none.

    Order values must be unique within a group among matching rows.
    """
    b = "_bucket"
    payload = F.struct(F.col(order_col).alias(order_col), *[F.col(c) for c in carry])
    marked = rows.withColumn(b, _bucket(order_col, width)).withColumn("_match", match)
    # Backwards, the next match is the last one so far: a running frame,
    # which Spark carries from row to row.
    inside = Window.partitionBy(*group, b).orderBy(F.desc(order_col)).rowsBetween(Window.unboundedPreceding, -1)
    marked = marked.withColumn(
        "_inside", F.last(F.when(F.col("_match"), payload), ignorenulls=True).over(inside))
    firsts = (marked.where(F.col("_match")).groupBy(*group, b)
              .agg(F.min(payload).alias("_first")))
    later = Window.partitionBy(*group).orderBy(F.desc(b)).rowsBetween(Window.unboundedPreceding, -1)
    buckets = (marked.select(*group, b).distinct().join(firsts, [*group, b], "left")
               .withColumn("_later", F.last("_first", ignorenulls=True).over(later))
               .select(*group, b, "_later"))
    return (marked.join(buckets, [*group, b], "left")
            .withColumn(out, F.coalesce("_inside", "_later"))
            .drop(b, "_match", "_inside", "_later"))


def last_before(rows: DataFrame, group: list, bucket: Column, order: list, value: str, out: str) -> DataFrame:
    """Add column ``out``: ``value`` of the latest row up to this one, in
    ``order`` within its group, where it isn't null.

    ``bucket`` must not fall along ``order``.  Values are carried forward
    inside a bucket, and between buckets through the last one of each.
    ``rows`` is read twice, so it should be stored.
    """
    marked = rows.withColumn("_bucket", bucket)
    inside = Window.partitionBy(*group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    position = F.when(F.col(value).isNotNull(), F.struct(*order))
    lasts = (marked.groupBy(*group, "_bucket").agg(F.max_by(value, position).alias("_last"))
             .withColumn("_earlier", F.last("_last", ignorenulls=True).over(earlier)))
    return (marked.withColumn("_inside", F.last(value, ignorenulls=True).over(inside))
            .join(lasts.select(*group, "_bucket", "_earlier"), [*group, "_bucket"])
            .withColumn(out, F.coalesce("_inside", "_earlier")).drop("_bucket", "_inside", "_earlier"))


def select_ranks(values: DataFrame, group: list, value_col: str, targets: DataFrame,
                 width: int = BUCKET, counts: str = None) -> DataFrame:
    """Exact order statistics per group.

    ``values`` holds (group..., value_col) with integral values, one row per
    observation.  ``targets`` holds (group..., name, target) with a 1-based
    rank.  Returns (group..., name, value): the value at that rank in
    ascending order.  Equal values collapse before the shuffle; the search
    first finds the bucket holding the rank, then the value inside it.
    With ``counts``, ``values`` already holds one row per distinct value
    with its number of observations in that column.
    """
    b = "_bucket"
    if counts is None:
        counted = values.groupBy(*group, value_col).agg(F.count(F.lit(1)).alias("_n"))
    else:
        counted = values.withColumnRenamed(counts, "_n")
    counted = counted.withColumn(b, _bucket(value_col, width))
    per_bucket = counted.groupBy(*group, b).agg(F.sum("_n").alias("_bn"))
    running = Window.partitionBy(*group).orderBy(b).rowsBetween(Window.unboundedPreceding, 0)
    per_bucket = per_bucket.withColumn("_upto", F.sum("_bn").over(running))
    chosen = (targets.join(per_bucket, group)
              .where((F.col("_upto") - F.col("_bn") < F.col("target")) & (F.col("target") <= F.col("_upto")))
              .select(*group, "name", "target", b, (F.col("_upto") - F.col("_bn")).alias("_before")))
    inside = Window.partitionBy(*group, b).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    cum = counted.withColumn("_cum", F.sum("_n").over(inside))
    picked = (chosen.join(cum, [*group, b])
              .where((F.col("_before") + F.col("_cum") - F.col("_n") < F.col("target"))
                     & (F.col("target") <= F.col("_before") + F.col("_cum"))))
    return picked.select(*group, "name", F.col(value_col).alias("value"))


def number_rows(rows: DataFrame, group: list, order: list, out: str = "row_number",
                partitions: int = None) -> DataFrame:
    """Number rows 1, 2, ... within each group in ``order`` (a unique order;
    names or sort expressions such as ``F.col("ts").desc()``).

    The rows are range-partitioned on (group, order), so a big group spans
    many tasks; each task's span of a group is then offset by the sizes of
    the spans before it.  The partitioned rows are checkpointed to the
    shared folder so both passes see the same assignment.
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) if isinstance(c, str) else c for c in [*group, *order]]
    placed = (rows.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    from tickflow.plans.runtime import shared_dir
    shared_dir(spark)
    placed = placed.checkpoint(eager=True)
    spans = placed.groupBy("_pid", *group).agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_len"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_len").over(before), F.lit(0)))
    return (placed.join(spans, ["_pid", *group])
            .withColumn(out, F.col("_before") + F.col("_mid") - F.col("_first") + 1)
            .drop("_pid", "_mid", "_first", "_len", "_before"))


def running_totals(counts: DataFrame, group: list, step_col: str, count_col: str,
                   last_step: Column, span: int = 1024) -> DataFrame:
    """Cumulative totals at every step from a group's first step to
    ``last_step``.

    ``counts`` holds sparse (group..., step, count) rows, one for a step, with
    steps >= 1.  The result has one row per group and step from the group's
    first step to its ``last_step`` (a column over ``counts``), steps without a
    count carrying the previous total.

    All sorting is done on the sparse rows, in spans of ``span`` steps with
    totals before each from a per-span summary.  Each row then stands for the
    steps up to the next one, which are written out last, span by span, so a
    task holds few of the many rows that it returns.
    """
    s = "_span"
    number = lambda col: F.floor((F.col(col) - 1) / F.lit(span)).cast("long")
    sparse = counts.select(*group, F.col(step_col).cast("long").alias("_from"), F.col(count_col).alias("_n"),
                           last_step.alias("_last")).withColumn(s, number("_from"))
    whole = Window.partitionBy(*group)
    per_span = (sparse.groupBy(*group, s).agg(F.sum("_n").alias("_sn"), F.min("_from").alias("_first"), F.max("_last").alias("_last"))
                .withColumn("_base", F.coalesce(F.sum("_sn").over(whole.orderBy(s).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                .withColumn("_later", F.lead("_first").over(whole.orderBy(s)))
                .withColumn("_last", F.max("_last").over(whole)))
    inside = Window.partitionBy(*group, s).orderBy("_from")
    runs = (sparse.drop("_last").join(per_span.select(*group, s, "_base", "_later", "_last"), [*group, s])
            .withColumn("total", F.col("_base") + F.sum("_n").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_next", F.coalesce(F.lead("_from").over(inside), "_later"))
            .withColumn("_to", F.least(F.col("_next") - 1, "_last")))
    # Steps before a group's first count have no row.
    runs = runs.where((F.col("_from") <= F.col("_to")) & (F.col("total") > 0))
    pieces = runs.select(*group, "total", "_from", "_to", F.explode(F.sequence(number("_from"), number("_to"))).alias(s))
    # Few bytes but many rows to come: a fixed count keeps them spread.
    pieces = pieces.repartition(int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions")), *group, s)
    steps = F.sequence(F.greatest("_from", F.col(s) * span + 1), F.least("_to", (F.col(s) + 1) * span))
    return pieces.select(*group, F.explode(steps).alias(step_col), "total")
