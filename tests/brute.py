"""Plain-Python statements of the tick rules, row by row, used to cross-check
the Spark jobs on small inputs."""

import json
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

TRADES, QUOTES = "market.trades.raw", "market.book_ticker.raw"
EPOCH = datetime(1970, 1, 1)
STEP = Decimal("1e-18")
LIMIT = Decimal("1e20")


def load(base, name):
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def exact(x):
    """DECIMAL(38,18) of a parsed JSON number, half-up; None when out of range."""
    if x is None or isinstance(x, bool):
        return None
    if isinstance(x, int):
        x = Decimal(x)
    if not isinstance(x, Decimal) or not x.is_finite() or abs(x) >= LIMIT:
        return None
    r = x.quantize(STEP, rounding=ROUND_HALF_UP)
    return None if abs(r) >= LIMIT else r


def long_of(x):
    if x is None or isinstance(x, bool):
        return None
    if isinstance(x, int):
        return x if -2 ** 63 <= x < 2 ** 63 else None
    if isinstance(x, Decimal) and x.is_finite():
        return int(x)
    return None


def instant(ms):
    if ms is None or not (-62135596800000 <= ms <= 253402300799999):
        return None
    return EPOCH + timedelta(milliseconds=ms)


def conform(base):
    out = {TRADES: [], QUOTES: []}
    for r in load(base, "topic_log"):
        if r["topic"] not in out:
            continue
        try:
            v = json.loads(r["value"].decode("utf-8"), parse_float=Decimal)
        except (ValueError, UnicodeDecodeError):
            continue
        if not isinstance(v, dict):
            continue
        def text(k, v=v):
            return v.get(k) if isinstance(v.get(k), str) else None
        row = dict(log_partition=r["log_partition"], log_offset=r["log_offset"],
                   log_ts=r["log_ts"].replace(tzinfo=None), vendor=text("vendor"), symbol=text("symbol"),
                   event_time_ms=long_of(v.get("event_time")))
        row["event_ts"] = instant(row["event_time_ms"])
        if r["topic"] == TRADES:
            maker = v.get("is_buyer_maker")
            row.update(trade_id=long_of(v.get("trade_id")), price=exact(v.get("price")),
                       qty=exact(v.get("qty")), is_buyer_maker=maker if isinstance(maker, bool) else None)
        else:
            row.update(update_id=long_of(v.get("update_id")),
                       **{c: exact(v.get(c)) for c in ("bid_price", "bid_qty", "ask_price", "ask_qty")})
        out[r["topic"]].append(row)
    return out


def _dedup(rows, id_col):
    best = {}
    for r in rows:
        k = (r["vendor"], r["symbol"], r["event_ts"], r[id_col])
        o = (r["log_ts"], r["log_partition"], r["log_offset"])
        if k not in best or o < best[k][0]:
            best[k] = (o, r)
    return [v[1] for v in best.values()]


def valid(base):
    c = conform(base)
    known = {r["symbol"] for r in load(base, "symbols") if r["symbol"] is not None}
    t_cols = ("vendor", "symbol", "trade_id", "event_time_ms", "event_ts", "price", "qty", "is_buyer_maker")
    b_cols = ("vendor", "symbol", "update_id", "event_time_ms", "event_ts", "bid_price", "bid_qty",
              "ask_price", "ask_qty")
    trades = [r for r in c[TRADES] if all(r[k] is not None for k in t_cols) and r["price"] > 0
              and r["qty"] > 0 and r["event_time_ms"] > 0 and r["vendor"] == "binance" and r["symbol"] in known]
    quotes = [r for r in c[QUOTES] if all(r[k] is not None for k in b_cols) and r["bid_price"] > 0
              and r["bid_qty"] >= 0 and r["ask_price"] > 0 and r["ask_qty"] >= 0 and r["event_time_ms"] > 0
              and r["vendor"] == "binance" and r["symbol"] in known]
    return _dedup(trades, "trade_id"), _dedup(quotes, "update_id")


def bars(trades, width_ms=60000):
    groups = {}
    for r in trades:
        ms = (r["event_ts"] - EPOCH) // timedelta(milliseconds=1)
        start = EPOCH + timedelta(milliseconds=ms - ms % width_ms)
        groups.setdefault((r["vendor"], r["symbol"], start), []).append(r)
    out = {}
    for k, rs in groups.items():
        rs.sort(key=lambda r: (r["event_ts"], r["trade_id"]))
        out[k] = (rs[0]["price"], max(r["price"] for r in rs), min(r["price"] for r in rs), rs[-1]["price"],
                  sum(r["qty"] for r in rs))
    return out


def latest(quotes):
    out = {}
    for r in quotes:
        k = (r["vendor"], r["symbol"])
        if k not in out or (r["event_ts"], r["update_id"]) > (out[k]["event_ts"], out[k]["update_id"]):
            out[k] = r
    return {k: (r["event_ts"], r["update_id"], r["bid_price"], r["bid_qty"], r["ask_price"], r["ask_qty"])
            for k, r in out.items()}


DECIMAL_TEXT = __import__("re").compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")


def distinct_frames(base):
    seen = {}
    for r in load(base, "frame_log"):
        seen.setdefault(r["frame_id"], r)
    return list(seen.values())


def classify_frame(r):
    """(reject reason or None, payload) of a captured frame."""
    try:
        m = json.loads(r["raw"])
    except ValueError:
        return "bad_json", None
    p = m["data"] if isinstance(m, dict) and "data" in m else m
    if not isinstance(p, dict):
        return "bad_payload", p
    for k in (["p", "q"] if r["kind"] == "trade" else ["b", "B", "a", "A"]):
        v = p.get(k)
        if v is None or isinstance(v, bool):
            return "bad_number", p
        if isinstance(v, (int, float)):
            continue
        if isinstance(v, str) and (DECIMAL_TEXT.fullmatch(v) or v == "NaN"):
            continue
        return "bad_number", p
    return None, p


def event_delays(base):
    """(kind, shard) -> delays in ms of accepted frames with event time > 0."""
    out = {}
    for r in distinct_frames(base):
        if r["status"] != "frame":
            continue
        reason, p = classify_frame(r)
        if reason:
            continue
        e = p.get("E")
        e = e if isinstance(e, int) and not isinstance(e, bool) else (int(e) if isinstance(e, float) else None)
        if e is None or e <= 0:
            continue
        recv_ms = (r["recv_ts"].replace(tzinfo=None) - EPOCH) // timedelta(milliseconds=1)
        out.setdefault((r["kind"], r["shard"]), []).append(recv_ms - e)
    return out


def running_counts(base, every=50):
    per_topic = {}
    for r in load(base, "topic_log"):
        per_topic.setdefault(r["topic"], []).append(r)
    out = {}
    for topic, rows in per_topic.items():
        rows.sort(key=lambda r: (r["log_ts"], r["log_partition"], r["log_offset"]))
        seen = {}
        for n, r in enumerate(rows, 1):
            seen[r["key"]] = seen.get(r["key"], 0) + 1
            if n % every == 0:
                for key, c in seen.items():
                    out[(topic, n, key)] = c
    return out


def frame_trades(base):
    """Valid trades from captured trade frames, one per key, the earliest
    by (recv_ts, frame_id) winning; decimals from the frame's text."""
    known = {r["symbol"] for r in load(base, "symbols") if r["symbol"] is not None}
    best = {}
    for f in distinct_frames(base):
        if f["status"] != "frame" or f["kind"] != "trade":
            continue
        reason, p = classify_frame(f)
        if reason:
            continue
        exact_p = json.loads(f["raw"], parse_float=Decimal)
        exact_p = exact_p["data"] if isinstance(exact_p, dict) and "data" in exact_p else exact_p

        def dec(v):
            if isinstance(v, str):
                return exact(Decimal(v)) if DECIMAL_TEXT.fullmatch(v) else None
            return exact(v)

        sym = p.get("s") if isinstance(p.get("s"), str) else None
        e, t = long_of(exact_p.get("E")), long_of(exact_p.get("t"))
        row = dict(vendor="binance", symbol=sym, trade_id=t, event_time_ms=e, event_ts=instant(e),
                   price=dec(exact_p.get("p")), qty=dec(exact_p.get("q")), is_buyer_maker=bool(p.get("m")),
                   recv_ts=f["recv_ts"].replace(tzinfo=None), frame_id=f["frame_id"])
        if any(row[k] is None for k in ("symbol", "trade_id", "event_time_ms", "event_ts", "price", "qty")):
            continue
        if not (row["price"] > 0 and row["qty"] > 0 and row["event_time_ms"] > 0) or sym not in known:
            continue
        k = (row["vendor"], sym, row["event_ts"], t)
        if k not in best or (row["recv_ts"], row["frame_id"]) < (best[k]["recv_ts"], best[k]["frame_id"]):
            best[k] = row
    return list(best.values())
