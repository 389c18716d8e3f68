"""Correlation of returns between symbols.

The sums behind all correlations of a span of hours are products of two
matrices, so numpy does this part: joining the returns of each hour with one
another would emit every pair of symbols once per hour.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.time import MICROS_PER_HOUR

# Hours whose returns one task multiplies.
BLOCK_HOURS = 512
_SUMS = ["hours", "a", "b", "aa", "bb", "ab"]


def hourly_returns(bars: DataFrame) -> DataFrame:
    """Natural logarithm of each hour's close over the close one hour earlier,
    where both hours have a bar: (vendor, symbol, hour, r), hours since the epoch."""
    closes = bars.select("vendor", "symbol", F.expr(f"unix_micros(bucket_hour) div {MICROS_PER_HOUR}").alias("hour"),
                         F.col("close_price").cast("double").alias("close"))
    before = closes.select("vendor", "symbol", (F.col("hour") + 1).alias("hour"), F.col("close").alias("earlier"))
    return closes.join(before, ["vendor", "symbol", "hour"]).select(
        "vendor", "symbol", "hour", F.log(F.col("close") / F.col("earlier")).alias("r"))


def _pair_sums(key: tuple, table: pa.Table) -> pa.Table:
    """Sums over common hours for each pair of symbols, the lesser one first."""
    names, row = np.unique(np.array(table.column("symbol").to_pylist(), object), return_inverse=True)
    hour = table.column("hour").to_numpy()
    returns, known = (np.zeros((len(names), BLOCK_HOURS)) for _ in range(2))
    returns[row, hour % BLOCK_HOURS] = table.column("r").to_numpy()
    known[row, hour % BLOCK_HOURS] = 1
    sums, squares = returns @ known.T, returns ** 2 @ known.T
    a, b = np.triu_indices(len(names), 1)
    common = (known @ known.T)[a, b]
    a, b = a[common > 0], b[common > 0]
    columns = [common[common > 0], sums[a, b], sums[b, a], squares[a, b], squares[b, a], (returns @ returns.T)[a, b]]
    return pa.table([pa.array([key[0].as_py()] * len(a), pa.string()), pa.array(names[a], pa.string()), pa.array(names[b], pa.string()), *columns],
                    names=["vendor", "symbol_a", "symbol_b", *_SUMS])


def return_correlations(returns: DataFrame, min_hours: int = 24) -> DataFrame:
    """Pearson correlation of the returns of every two symbols of a vendor over
    the hours in which both have one, at least ``min_hours``; null where the
    returns of either don't vary.  A task holds all symbols for BLOCK_HOURS."""
    block = F.floor(F.col("hour") / BLOCK_HOURS).alias("block")
    schema = "vendor string, symbol_a string, symbol_b string, " + ", ".join(f"{s} double" for s in _SUMS)
    parts = returns.groupBy("vendor", block).applyInArrow(_pair_sums, schema)
    sums = parts.groupBy("vendor", "symbol_a", "symbol_b").agg(*[F.sum(s).alias(s) for s in _SUMS]).where(F.col("hours") >= min_hours)
    n = F.col("hours")

    def spread(total: str, squares: str):
        """n squared times the variance; null where it is rounding only."""
        value = n * F.col(squares) - F.col(total) * F.col(total)
        return F.when(value > 1e-13 * n * F.col(squares), value)

    correlation = (n * F.col("ab") - F.col("a") * F.col("b")) / F.sqrt(spread("a", "aa")) / F.sqrt(spread("b", "bb"))
    return sums.select("vendor", "symbol_a", "symbol_b", n.cast("long").alias("hours"), correlation.alias("correlation"))
