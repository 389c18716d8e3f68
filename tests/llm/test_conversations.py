"""Conversation repair against a search over all edits.  All turns are made up
for the tests."""

import hashlib
import itertools
import random
import re

from tickflow.llm import conversations


def brute_force(turns):
    """Cheapest (cost, audit, repaired lines), by trying every edit of every
    turn with up to two insertions before it and at the end."""
    seen, faults = set(), []
    for role, text in turns:
        end = text.strip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    choices = []
    for (role, text), fault in zip(turns, faults, strict=True):
        cut = 3 * (fault == "truncated")
        kept = [] if fault in ("blank", "duplicate") else [
            (cut, "K", f"{role}:{text}"), (3 + cut, "R", f"user:{text}"), (3 + cut, "R", f"assistant:{text}")]
        choices += [_INSERTS, [(4, "D", None), *kept]]
    best = None
    for path in itertools.product(*choices, _INSERTS):
        lines = [line for _, _, piece in path for line in (piece if isinstance(piece, list) else [piece]) if line is not None]
        if re.fullmatch("(s?(ua)+)?", "".join(line[:1] for line in lines)):
            found = (sum(cost for cost, _, _ in path), "".join(letters for _, letters, _ in path), lines)
            best = min(best or found, found)
    return best, faults


_INSERTS = [(0, "", []), (3, "I", ["user:"]), (3, "I", ["assistant:"]), (6, "II", ["user:", "assistant:"]), (6, "II", ["assistant:", "user:"])]


def random_talks(n, longest, seed=5):
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "cut off", "", " \n", "Why?", "a.b"]
    return [[(rng.choice(["system", "user", "user", "assistant", "assistant", "", "tool"]), rng.choice(texts))
             for _ in range(rng.randint(0, longest))] for _ in range(n)]


def test_cheapest_edits_and_least_audit(spark):
    talks = random_talks(120, 3)
    rows = [(i, at, role, text, 9) for i, talk in enumerate(talks) for at, (role, text) in enumerate(talk)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position int")
    report = {r["conv_id"]: r for r in conversations.repair_report(turns).collect()}
    for i, talk in enumerate(talks):
        if talk:
            (cost, audit, lines), faults = brute_force(talk)
            got = report.pop(i)
            assert (got["cost"], got["audit"]) == (cost, audit), talk
            assert got["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
            assert [got[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
            pairs = ["".join(r[:1] for r, _ in talk[j:j + 2]) for j in range(len(talk) - 1)]
            assert got["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)
    assert not report


def test_long_conversations_are_repaired_piece_by_piece():
    """Settling edits early changes nothing."""
    talk = [(0, at, role, text) for at, (role, text) in enumerate(itertools.chain(*random_talks(400, 5, seed=8)))]
    assert len(talk) > 500
    pieces = list(conversations.repaired(iter(talk)))
    parser, seen = conversations.RoleRepair(), set()
    for _, _, role, text in talk:
        fault = conversations.fault_of(role, text, seen)
        parser.read(role[:1], fault in ("blank", "duplicate"), fault == "truncated")
    steps, end = parser.finished()
    assert "".join(p[2] for p in pieces) == "".join(steps) + end
    assert re.fullmatch("(s?(ua)+)?", "".join(p[5][0] for p in pieces if p[5]))


def test_odd_turns(spark):
    kind = "conv_id long, turn long, role string, text string"
    rows = [(None, None, None, None), (1, None, "user", "Hi."), (1, 4, "assistant", "Ho."), (1, 7, None, "Eh."), (2, 1, "user", "é" * 300_000)]
    report = {r["conv_id"]: r for r in conversations.repair_report(spark.createDataFrame(rows, kind)).collect()}
    assert (report[None]["audit"], report[None]["cost"], report[None]["gaps"]) == ("D", 4, 0)
    assert (report[1]["gaps"], report[1]["audit"]) == (2, "KKD")
    assert (report[2]["truncated"], report[2]["audit"]) == (1, "D")
    turns = conversations.repaired_turns(spark.createDataFrame(rows, kind)).where("conv_id = 1").orderBy("position").collect()
    assert [(t["edit"], t["was"], t["role"], t["text"]) for t in turns] == [("K", "user", "user", "Hi."), ("K", "assistant", "assistant", "Ho."), ("D", "", None, "Eh.")]
    assert conversations.repair_report(spark.createDataFrame([], kind)).count() == 0
