"""Day tickers and return correlations against plain Python."""

import math
import os
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests.helpers import T0
from tickflow.operators import correlation
from tickflow.plans import symbols, ticks


def test_universe_day_tickers(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    fetched = dict(symbols.read_listings(spark, base).select("snapshot_id", "fetched_ts").collect())
    trades = defaultdict(list)
    for t in ticks.dedup_trade_ticks(spark, base).collect():
        trades[t.symbol].append(((t.event_ts, t.trade_id), t.price, t.qty))
    got, traded = symbols.universe_day_tickers(spark, base).collect(), 0
    assert len(got) == symbols.select_trading_universe(spark, base).count()
    for r in got:
        until = fetched[r.snapshot_id]
        day = sorted(t for t in trades[r.symbol] if until - timedelta(days=1) < t[0][0] <= until)
        assert r.trades == len(day)
        if not day:
            assert set(r[4:]) == {None}
            continue
        traded += 1
        prices = [t[1] for t in day]
        assert (r.open_price, r.high_price, r.low_price, r.last_price) == (prices[0], max(prices), min(prices), prices[-1])
        assert r.volume == sum(t[2] for t in day)
        turnover = sum(float(p) * float(q) for _, p, q in day)
        assert [r.turnover, r.average_price, r.change_percent] == pytest.approx(
            [turnover, turnover / float(r.volume), 100 * (float(prices[-1]) - float(prices[0])) / float(prices[0])])
    assert traded > 20


def test_return_correlations(spark):
    rng = np.random.default_rng(4)
    closes = {(s, h): float(np.exp(rng.normal())) for s in ("A", "B", "C", "é", "Ω") for h in range(1200) if rng.random() < 0.8}
    closes |= {("FLAT", h): 2.0 for h in range(1200)} | {("FEW", h): 1.0 + h for h in range(9)}
    bars = spark.createDataFrame([("v", s, T0 + timedelta(hours=h), c) for (s, h), c in closes.items()] + [("w", "A", T0, 1.0)],
                                 "vendor string, symbol string, bucket_hour timestamp, close_price double")
    returns = defaultdict(dict)
    for (s, h), c in closes.items():
        if (s, h - 1) in closes:
            returns[s][h] = math.log(c / closes[s, h - 1])
    want = {}
    for a in returns:
        for b in returns:
            hours = sorted(returns[a].keys() & returns[b].keys())
            if a < b and len(hours) >= 24:
                flat = "FLAT" in (a, b)
                want["v", a, b, len(hours)] = None if flat else np.corrcoef([returns[a][h] for h in hours], [returns[b][h] for h in hours])[0, 1]
    got = {tuple(r)[:4]: r.correlation for r in correlation.return_correlations(correlation.hourly_returns(bars)).collect()}
    assert got == {k: v if v is None else pytest.approx(v, abs=1e-12) for k, v in want.items()}


def test_return_correlations_of_the_log(spark, data_root):
    rows = ticks.hourly_return_correlations(spark, os.path.join(data_root, "sf0.01"), min_hours=5).collect()
    assert rows and all(r.symbol_a < r.symbol_b and r.hours >= 5 and (r.correlation is None or abs(r.correlation) < 1 + 1e-12) for r in rows)
