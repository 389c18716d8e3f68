"""Skew-safe ordering helpers against brute force, with one hot group and
small buckets so that carries between buckets are exercised."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tickflow.operators import sequences


def _rows(seed=3, n=600):
    rng = random.Random(seed)
    rows, used = [], set()
    for i in range(n):
        g = "hot" if i % 3 == 0 else rng.choice(["a", "b", "c", "d"])
        seq = rng.randrange(0, 2000)
        while (g, seq) in used:
            seq = rng.randrange(0, 2000)
        used.add((g, seq))
        rows.append((g, seq, rng.random() < 0.3))
    return rows


def test_next_match_finds_the_following_matching_row(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, seq long, hit boolean")
    got = {(r.g, r.seq): (r.next.seq if r.next else None)
           for r in sequences.next_match(df, ["g"], "seq", F.col("hit"), [], width=16).collect()}
    want = {}
    for g, seq, _ in rows:
        later = [s for gg, s, hit in rows if gg == g and hit and s > seq]
        want[(g, seq)] = min(later) if later else None
    assert got == want


def test_select_ranks_picks_exact_order_statistics(spark):
    rng = random.Random(5)
    values = [("hot" if i % 3 == 0 else rng.choice("xyz"), rng.randrange(-500, 500)) for i in range(900)]
    df = spark.createDataFrame(values, "g string, v long")
    counts = Counter(g for g, _ in values)
    targets = spark.createDataFrame(
        [(g, name, max(1, (n * p + 99) // 100)) for g, n in counts.items() for name, p in (("p50", 50), ("p99", 99))],
        "g string, name string, target long")
    got = {(r.g, r.name): r.value for r in sequences.select_ranks(df, ["g"], "v", targets, width=32).collect()}
    want = {}
    for g, n in counts.items():
        ordered = sorted(v for gg, v in values if gg == g)
        for name, p in (("p50", 50), ("p99", 99)):
            want[(g, name)] = ordered[max(1, (n * p + 99) // 100) - 1]
    assert got == want


def test_number_rows_counts_across_partitions(spark):
    rows = _rows(seed=11)
    df = spark.createDataFrame(rows, "g string, seq long, hit boolean")
    got = {(r.g, r.seq): r.row_number for r in sequences.number_rows(df, ["g"], ["seq"], partitions=7).collect()}
    want = {}
    for g in {g for g, _, _ in rows}:
        for i, s in enumerate(sorted(s for gg, s, _ in rows if gg == g)):
            want[(g, s)] = i + 1
    assert got == want


def test_running_totals_fill_steps_without_counts(spark):
    rng = random.Random(7)
    counts = {}
    for _ in range(300):
        key = "hot" if rng.random() < 0.4 else rng.choice("pq")
        step = rng.randrange(1, 60) if key != "q" else rng.choice([5, 40])
        counts[(key, step)] = counts.get((key, step), 0) + 1
    last = 55
    rows = [(k, s, c) for (k, s), c in counts.items() if s <= last]
    df = spark.createDataFrame(rows, "k string, step long, c long")
    got = {(r.k, r.step): r.total for r in sequences.running_totals(df, ["k"], "step", "c", F.lit(last), span=4).collect()}
    want = {}
    for k in {k for k, _, _ in rows}:
        total = 0
        for step in range(1, last + 1):
            total += counts.get((k, step), 0)
            if total:
                want[(k, step)] = total
    assert got == want
