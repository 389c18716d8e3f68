"""Decoding, unwrapping and normalizing captured frames (golden cases).

The frames below are made up for the tests."""

import math

from tests.helpers import frames_df
from tickflow.operators import frames as fr

BASE = '{"s":"BTCUSDT","E":1704067200000,"t":1,"p":"100.5","q":"0.25","m":true}'


def normalized(spark, raws, kind="trade"):
    df = frames_df(spark, raws, kind)
    norm = fr.normalize_trade_frames(df) if kind == "trade" else fr.normalize_book_frames(df)
    return {r.frame_id: r for r in norm.collect()}


def reasons(spark, raws, kind="trade"):
    return {r.frame_id: r.reject_reason for r in fr.split_frame_rejects(frames_df(spark, raws, kind)).collect()}


def test_plain_wrapped_and_extra_keys_agree(spark):
    raws = [BASE, '{"stream":"btcusdt@trade","data":' + BASE + '}',
            BASE[:-1] + ',"x":{"y":[1,2]},"M":true}']
    out = normalized(spark, raws)
    for fid in (1, 2, 3):
        r = out[fid]
        assert (r.vendor, r.symbol, r.event_time, r.trade_id, r.price, r.qty, r.is_buyer_maker) == (
            "binance", "BTCUSDT", 1704067200000, 1, 100.5, 0.25, True)


MAKER_CASES = [
    (None, False), ("null", False), ("false", False), ("0", False), ('""', False), ("[]", False),
    ("{}", False), ("true", True), ("1", True), ('"false"', True), ('"x"', True), ("[0]", True),
    ('{"a":1}', True), ("0.0", False), ("2.5", True),
]


def test_maker_flag_is_truthiness(spark):
    raws = [BASE.replace(',"m":true', "" if m is None else f',"m":{m}') for m, _ in MAKER_CASES]
    out = normalized(spark, raws)
    assert [out[i + 1].is_buyer_maker for i in range(len(raws))] == [e for _, e in MAKER_CASES]


def test_numbers_as_json_numbers_and_exponents(spark):
    raws = [BASE.replace('"p":"100.5"', '"p":100.5'), BASE.replace('"q":"0.25"', '"q":"2.5e-1"'),
            BASE.replace('"p":"100.5"', '"p":"NaN"'), BASE.replace('"p":"100.5"', '"p":"-1"'),
            BASE.replace('"q":"0.25"', '"q":"0"')]
    out = normalized(spark, raws)
    assert out[1].price == 100.5
    assert out[2].qty == 0.25
    assert math.isnan(out[3].price)
    assert out[4].price == -1.0
    assert out[5].qty == 0.0


def test_missing_or_bad_price_is_bad_number(spark):
    raws = [BASE.replace(',"p":"100.5"', ""), BASE.replace('"p":"100.5"', '"p":null'),
            BASE.replace('"p":"100.5"', '"p":""'), BASE.replace('"p":"100.5"', '"p":"abc"'),
            BASE.replace('"p":"100.5"', '"p":true'), BASE.replace('"p":"100.5"', '"p":"1_000"')]
    assert set(reasons(spark, raws).values()) == {"bad_number"}
    assert normalized(spark, raws) == {}


def test_missing_symbol_time_or_id_still_normalizes(spark):
    raws = [BASE.replace('"s":"BTCUSDT",', ""), BASE.replace('"E":1704067200000,', ""),
            BASE.replace('"t":1,', ""), BASE.replace('"E":1704067200000', '"E":null')]
    out = normalized(spark, raws)
    assert out[1].symbol is None and out[2].event_time is None
    assert out[3].trade_id is None and out[4].event_time is None
    assert set(reasons(spark, raws).values()) == {None}


def test_broken_and_non_object_payloads(spark):
    raws = [BASE[:-1], '{"data":null}', "[1]", '"text"', '{"data":[1]}', "42",
            '{"stream":"x","data":{"s":"BTCUSDT","E":1,"t":1,"p":"1","q":"1"}}']
    got = reasons(spark, raws)
    assert got == {1: "bad_json", 2: "bad_payload", 3: "bad_payload", 4: "bad_payload",
                   5: "bad_payload", 6: "bad_payload", 7: None}


def test_symbol_case_and_spaces_are_kept(spark):
    raw = BASE.replace('"BTCUSDT"', '" btcUsdt "')
    assert normalized(spark, [raw])[1].symbol == " btcUsdt "


def test_book_keys_are_case_sensitive(spark):
    raw = '{"s":"BTCUSDT","E":1704067200000,"u":7,"b":"99","B":"2","a":"101","A":"3"}'
    r = normalized(spark, [raw], "book")[1]
    assert (r.bid_price, r.bid_qty, r.ask_price, r.ask_qty, r.update_id) == (99.0, 2.0, 101.0, 3.0, 7)


def test_book_without_size_is_rejected_and_crossed_book_passes(spark):
    raws = ['{"s":"X","E":1,"u":7,"b":"99","a":"101","A":"3"}',
            '{"s":"X","u":7,"b":"102","B":"0","a":"101","A":"3"}']
    assert reasons(spark, raws, "book") == {1: "bad_number", 2: None}
    r = normalized(spark, raws, "book")[2]
    assert r.bid_price > r.ask_price and r.event_time is None


def test_payload_keys_are_sorted_by_code_point(spark):
    raw = '{"data":{"b":1,"B":2,"a":3,"A":4,"_":5}}'
    out = fr.unwrap_frame_payloads(frames_df(spark, [raw, "[]", "{"], "book")).collect()
    by_id = {r.frame_id: (r.outcome, r.payload_keys) for r in out}
    assert by_id == {1: ("ok", ["A", "B", "_", "a", "b"]), 2: ("bad_payload", None), 3: ("bad_json", None)}


def test_only_whole_json_texts_parse(spark):
    broken = [BASE + " word", BASE + "}", BASE + "]", BASE + " " + BASE, BASE + ",", ""]
    repeated = BASE[:-1] + ',"p":"7"}'
    assert reasons(spark, [*broken, f" {repeated}\n"]) == {i + 1: "bad_json" for i in range(len(broken))} | {len(broken) + 1: None}
    assert [r.price for r in normalized(spark, [repeated]).values()] == [7.0]
