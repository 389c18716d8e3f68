"""Watchlists, case folding and listings against Python's own string rules."""

import os

import pyarrow.parquet as pq
import pytest

from tickflow.plans import symbols, ticks, topics


def _parsed(rows):
    out = {}
    for r in rows:
        csv = r["symbols_csv"] if r["symbols_csv"] is not None else "btcusdt"
        kept = []
        for item in csv.split(","):
            item = item.strip().lower()
            if item and item not in kept:
                kept.append(item)
        for i, s in enumerate(kept):
            out[(r["config_id"], i + 1)] = s
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_watchlists_matches_python_strings(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    want = _parsed(pq.read_table(f"{base}/watchlists.parquet").to_pylist())
    got = {(r.config_id, r.position): r.symbol for r in symbols.parse_watchlists(spark, base).collect()}
    assert got == want


def test_case_collisions_match_python_folding(spark, sf):
    spellings = {}
    for r in ticks.replay_topic_records(spark, sf).where("decodable and symbol is not null").select("symbol").collect():
        spellings.setdefault(r.symbol.strip().lower(), set()).add(r.symbol)
    want = {k: sorted(v) for k, v in spellings.items() if len(v) > 1}
    got = {r.folded_symbol: r.spellings for r in topics.symbol_case_collisions(spark, sf).collect()}
    assert got == want


def test_watchlist_filter_ignores_case_and_repeats(spark, sf):
    items = {r.symbol for r in symbols.parse_watchlists(spark, sf).where("config_id = 1000").collect()}
    got = symbols.filter_watchlist_ticks(spark, sf).collect()
    assert got and all(r.symbol.lower() in items for r in got)
    every = [r for r in ticks.dedup_trade_ticks(spark, sf).collect() if r.symbol.lower() in items]
    assert len(every) == len(got)


def test_universe_rule_is_literal_unless_bases_are_tested(spark, sf):
    literal = {r.symbol for r in symbols.select_trading_universe(spark, sf, n=10_000).collect()}
    by_base = {r.symbol for r in symbols.select_trading_universe(spark, sf, n=10_000, match_base=True).collect()}
    assert by_base <= literal
    assert all(s.endswith("USDT") for s in literal)
