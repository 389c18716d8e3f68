"""Connected components of items linked by a verified likeness."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """``item, component`` for every item of ``links`` (``a, b``, longs): the
    smallest item that links reach.

    Alternates two steps until nothing changes: every item hands its larger
    neighbours, then its smaller ones, to the least item it knows.  Both are
    aggregates and joins, so no task holds an item's neighbours, and the
    rounds grow with the logarithm of the longest chain.
    """
    edges = staged(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("item"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = staged(least.select("a", F.col("m").alias("b")).union(moved).distinct(), "links")


def linked_groups(members: DataFrame, verified: Callable[[DataFrame], DataFrame], rounds: int = 2,
                  within: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``item, component`` of the items that share a bucket and are alike.

    ``members`` has ``bucket, item``; ``verified`` keeps those pairs ``a, b``
    that are alike.  In each of ``rounds``, every item is held against one
    member of each of its buckets whose members still lie in different
    components: the least one first, then others by hash.  So a bucket costs
    as many comparisons as it has members.  ``within`` gets the buckets that
    are split even then (``bucket, item, component``) and returns all alike
    pairs between components; with it, no link is lost.
    """
    # Both steps read one shuffle, so members are made once.
    members = members.repartition("bucket")
    shared = members.groupBy("bucket").agg(F.min("item").alias("low"), F.max("item").alias("high")).where("low < high")
    placed = staged(members.join(shared, "bucket").select("bucket", "item", F.col("item").alias("component")), "members")
    tried = found = None
    for turn in range(rounds + (within is not None)):
        if turn:
            placed = placed.drop("component").join(found, "item", "left").withColumn("component", F.coalesce("component", "item"))
            split = placed.groupBy("bucket").agg(
                F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"),
                F.sum(F.xxhash64("item").cast("decimal(20,0)")).alias("list")).where("low < high")
            if turn == rounds:
                # Two members have been compared; equal lists need one look.
                split = split.where("size > 2").groupBy("size", "list").agg(F.min("bucket").alias("bucket"))
            placed = staged(placed.join(split.select("bucket"), "bucket").select("bucket", "item", "component"), "members")
        if turn == rounds:
            more = staged(within(placed), "verified")
        else:
            order = F.xxhash64("item", F.lit(turn)) if turn else F.col("item")
            others = placed.groupBy("bucket").agg(F.min_by("item", order).alias("other"), F.min_by("component", order).alias("at"))
            pairs = placed.join(others, "bucket").where("component != at")
            pairs = pairs.select(F.least("item", "other").alias("a"), F.greatest("item", "other").alias("b")).distinct()
            pairs = staged(pairs.join(tried, ["a", "b"], "left_anti") if turn else pairs, "pairs")
            tried = tried.union(pairs) if turn else pairs
            more = staged(verified(pairs).select("a", "b"), "verified")
        found = components(found.select(F.col("item").alias("a"), F.col("component").alias("b")).union(more) if turn else more)
    return found
