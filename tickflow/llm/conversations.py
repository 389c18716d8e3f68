"""Repair of conversations whose turns are missing, repeated or misattributed.

Roles should follow ``[system] (user assistant)+``, or be absent.  A
generalised LR parser reads the turns in order and tries every edit: keep,
rerole, delete, insert.  Its stacks share their lower parts, and of stacks with
equal tops only the one with the least (cost, audit) goes on.
"""

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame

from tickflow.llm.words import text_slices

#: Costs of edits.  A turn that stays although its end is missing adds CUT.
KEEP, REROLE, DELETE, INSERT, CUT = 0, 3, 4, 3, 3
#: LR table of  talk = [system] pairs | nothing;  pairs = [pairs] user assistant.
_SHIFT = {("start", "s"): "system", ("start", "u"): "user", ("system", "u"): "user", ("pairs", "u"): "user", ("user", "a"): "assistant"}
_ACCEPTED = ("start", "pairs")
_BOTTOM = ("start", None)
_SPACE = " \t\n\v\f\r"
#: Turns read between attempts to settle edits.
_SETTLE_EVERY = 64


def shifted(stack: tuple, role: str) -> tuple | None:
    """The stack after a role's initial, a finished pair reduced; None where
    the grammar has no such role."""
    state = _SHIFT.get((stack[0], role))
    if state != "assistant":
        return state and (state, stack)
    below = stack[1]
    return "pairs", below[1] if below[0] == "pairs" else below


@lru_cache(maxsize=None)
def moves(stack: tuple, role: str, must_go: bool, cut: bool) -> list[tuple]:
    """Every ``(cost, edits, stack)`` that up to two insertions and an edit of
    the next turn lead to.  More insertions in a row never pay."""
    found, inserted = [], 0
    while True:
        edits = "I" * inserted
        found.append((INSERT * inserted + DELETE, edits + "D", stack))
        for other in "" if must_go else {role, "u", "a"}:
            if after := shifted(stack, other):
                same = other == role
                found.append((INSERT * inserted + (KEEP if same else REROLE) + CUT * cut, edits + ("K" if same else "R"), after))
        if inserted == 2:
            return found
        stack, inserted = shifted(stack, "u") or shifted(stack, "a"), inserted + 1


class RoleRepair:
    """Cheapest edits of one conversation, ties to the least audit in ASCII.

    ``tops`` holds cost and stack per distinct stack top, in the order of their
    audits.  All have read the same turns and end in an edit of one, so none
    is the beginning of another, and later edits never change their order.
    What lies below a top doesn't change what may follow it, which makes the
    merging of equal tops exact.
    """

    def __init__(self) -> None:
        self.tops = [(0, _BOTTOM)]
        self.steps: list[list[tuple[int, str]]] = []

    def read(self, role: str, must_go: bool, cut: bool) -> None:
        best: dict[str, tuple] = {}
        for rank, (cost, stack) in enumerate(self.tops):
            for more, edits, after in moves(stack, role, must_go, cut):
                found = (cost + more, rank, edits, after)
                if after[0] not in best or found[:3] < best[after[0]][:3]:
                    best[after[0]] = found
        order = sorted(best.values(), key=lambda f: f[1:3])
        self.tops = [(cost, after) for cost, _, _, after in order]
        self.steps.append([(rank, edits) for _, rank, edits, _ in order])

    def _back(self, at: int, until: int) -> list[str]:
        edits = []
        for step in reversed(self.steps[:until]):
            at, edit = step[at]
            edits.append(edit)
        return edits[::-1]

    def settled(self) -> list[str]:
        """Edits of the first turns, as far as all stacks agree; they are
        forgotten here."""
        alive = set(range(len(self.tops)))
        for until in range(len(self.steps) - 1, 0, -1):
            alive = {self.steps[until][at][0] for at in alive}
            if len(alive) == 1:
                edits = self._back(alive.pop(), until)
                self.steps = self.steps[until:]
                return edits
        return []

    def finished(self) -> tuple[list[str], str]:
        """Edits of the remaining turns, and the insertions at the end."""
        ends = []
        for rank, (cost, stack) in enumerate(self.tops):
            inserted = 0
            while stack[0] not in _ACCEPTED:
                stack, inserted = shifted(stack, "u") or shifted(stack, "a"), inserted + 1
            ends.append((cost + INSERT * inserted, rank, "I" * inserted))
        _, rank, inserted = min(ends)
        return self._back(rank, len(self.steps)), inserted


def fault_of(role: str, text: str, seen: set[bytes]) -> str | None:
    """The first fault of a turn; ``seen`` has digests of the earlier ones."""
    key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
    known = key in seen
    seen.add(key)
    end = text.rstrip(_SPACE)[-1:]
    return "blank" if not end else "duplicate" if known else None if end in ".!?" else "truncated"


def repaired(turns: Iterator[tuple]) -> Iterator[tuple]:
    """``conv_id, position, edit, turn, was, role, text, fault, cost`` for each
    edit of ``(conv_id, turn, role, text)``, given by conversation in order.
    Only turns whose edit is still open are held."""
    conversation, parser, open_, seen, last, position = None, None, [], set(), "", 0

    def done(edits: list[str], closing: str = "") -> Iterator[tuple]:
        nonlocal last, position
        for edit, row in zip([*edits, closing], [*open_[:len(edits)], None], strict=True):
            for letter in edit:
                turn, was, text, fault = row if letter != "I" else (None, None, "", None)
                cost = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}[letter] + CUT * (fault == "truncated" and letter != "D")
                role = was if letter == "K" else None if letter == "D" else "assistant" if last == "u" else "user"
                last = role[:1] if role else last
                yield conversation[0], position, letter, turn, was, role, text, fault, cost
                position += 1
        del open_[:len(edits)]

    for conv_id, turn, role, text in turns:
        if conversation != (conv_id,):
            if conversation:
                yield from done(*parser.finished())
            conversation, parser, seen, last, position = (conv_id,), RoleRepair(), set(), "", 0
        role, text = role or "", text or ""
        fault = fault_of(role, text, seen)
        parser.read(role[:1], fault in ("blank", "duplicate"), fault == "truncated")
        open_.append((turn, role, text, fault))
        if len(open_) % _SETTLE_EVERY == 0:
            yield from done(parser.settled())
    if conversation:
        yield from done(*parser.finished())


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for first, last in text_slices(batch.column("text")):
            yield from zip(*(c.to_pylist() for c in batch.slice(first, last - first).columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema, most_rows: int = 4096, most_text: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, str))
        if len(held) == most_rows or size > most_text:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)


_EDITS = [("position", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("was", pa.string()), ("role", pa.string()),
          ("text", pa.string()), ("fault", pa.string()), ("cost", pa.int64())]
_REPORT = [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string()), ("repaired_sha256", pa.string())]


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Each turn of ``conv_id, turn, role, text`` with its edit, and the
    inserted ones.

    Returns ``conv_id, position, edit, turn, was, role, text, fault, cost``;
    the repaired conversation is the rows with a ``role`` by ``position``.
    ``edit`` is K (keep), R (rerole), D (delete) or I (insert), ``was`` the
    role before.  Null roles and texts count as empty, a null ``conv_id`` is a
    conversation of its own, null turns come first, and equal turns are read
    by role and text.  Repeated rows are duplicates, which are deleted.

    One task reads a conversation from its first turn to its last, as each edit
    depends on all turns before; it holds the few turns that are still open
    and 16 bytes for each earlier one, however long the conversation is.
    """
    rows = turns.select("conv_id", turns["turn"].cast("long").alias("turn"), "role", "text")
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def edited(batches):
        first = next(iter(batches), None)
        if first is not None:
            schema = pa.schema([("conv_id", first.schema.field("conv_id").type), *_EDITS])
            yield from _batches(repaired(_rows(chain([first], batches))), schema)

    kind = turns.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(edited, f"conv_id {kind}, position long, edit string, turn long, was string, role string, text string, fault string, cost long")


def summaries(edits: Iterator[tuple]) -> Iterator[tuple]:
    """One row per conversation from the rows of ``repaired``."""
    conversation = None
    for conv_id, _, edit, turn, was, role, text, fault, cost in edits:
        if conversation != (conv_id,):
            if conversation:
                yield _summary(conversation[0], span, faults, illegal, total, audit, digest)
            conversation, span, faults, illegal, total = (conv_id,), None, {"blank": 0, "duplicate": 0, "truncated": 0}, 0, 0
            audit, digest, before, begun = [], hashlib.sha256(), None, False
        audit.append(edit)
        total += cost
        if edit != "I":
            illegal += before is not None and before + was[:1] not in ("su", "ua", "au")
            before = was[:1]
            if fault:
                faults[fault] += 1
            if turn is not None:
                low, high, count = span or (turn, turn, 0)
                span = low, turn, count + (turn != high or not count)
        if role is not None:
            digest.update((("\n" if begun else "") + f"{role}:{text}").encode("utf-8", "surrogatepass"))
            begun = True
    if conversation:
        yield _summary(conversation[0], span, faults, illegal, total, audit, digest)


def _summary(conv_id, span, faults, illegal, total, audit, digest) -> tuple:
    gaps = span[1] - span[0] + 1 - span[2] if span else 0
    return conv_id, gaps, *faults.values(), illegal, total, "".join(audit), digest.hexdigest()


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, gaps`` (missing turn numbers),
    ``blank, duplicate, truncated`` (turns by their first fault), ``illegal``
    (neighbours whose roles may not follow each other), ``cost`` and ``audit``
    of the cheapest repair, and the SHA-256 of the repaired ``role:text``
    lines.  Input is as in :func:`repaired_turns`, whose rows are summed up
    where they lie."""
    def summed(batches):
        first = next(iter(batches), None)
        if first is not None:
            schema = pa.schema([("conv_id", first.schema.field("conv_id").type), *_REPORT])
            yield from _batches(summaries(_rows(chain([first], batches))), schema)

    kind = turns.schema["conv_id"].dataType.simpleString()
    numbers = ", ".join(f"{name} long" for name, _ in _REPORT[:-2])
    return repaired_turns(turns).mapInArrow(summed, f"conv_id {kind}, {numbers}, audit string, repaired_sha256 string")
