"""Secrets in texts: known formats, and values near words such as "password"
that would be hard to guess.

How hard a value is to guess is the cheapest way to write it as words, dates,
repeats, keyboard walks and characters tried by brute force, found by dynamic
programming over its characters.
"""

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame

from tickflow.llm.words import text_slices

KINDS = ("assign", "access", "hex", "guess")
_ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Words that announce a credential, and the value that follows them.
_CONTEXT = re.compile(
    r"""(?i:\b(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|api[_ -]?key|private[_ -]key|bearer))\b["']?"""
    r"""(?:\x20?(?:=>|[:=])|\x20(?:is|was)\b|(?<=earer)(?=\x20))\x20?["'`]?([^\s"'`]{6,})""", re.ASCII)
_ANNOUNCED = (b"pass", b"pwd", b"secret", b"token", b"credential", b"key", b"bearer")

_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
#: Keys by place; each row lies half a key further right.
_KEYS = {key: (x + 0.5 * y, y) for y, row in enumerate(_ROWS) for x, key in enumerate(row)}
_LEET = str.maketrans("01345$@7", "oleassat")
_DATE = re.compile(r"(?=((?:19|20)\d\d(?:([-./_]?)(?:0?[1-9]|1[0-2])\2(?:0?[1-9]|[12]\d|3[01]))?|(?:0?[1-9]|[12]\d|3[01])([-./_]?)(?:0?[1-9]|1[0-2])\3(?:19|20)\d\d))")
_LONGEST_REPEATED = 8


@lru_cache(maxsize=1)
def word_ranks(vocabulary: str) -> dict[str, int]:
    """Words of three letters and more of a byte-level BPE tokenizer file,
    whose vocabulary lists common words first."""
    with open(vocabulary, encoding="utf-8") as file:
        tokens = json.load(file)["model"]["vocab"]
    ranks: dict[str, int] = {}
    for token, rank in sorted(tokens.items(), key=lambda t: t[1]):
        word = token.removeprefix("Ġ").lower()
        if len(word) >= 3 and word.isascii() and word.isalpha():
            ranks.setdefault(word, rank + 1)
    return ranks


def character_cost(character: str) -> float:
    """Tries for one character, as a power of ten."""
    return 1.0 if character.isdigit() else log10(26) if character.isalpha() else log10(33)


def _repeats_and_walks(value: str) -> Iterator[tuple[int, int, float]]:
    """``start, end, cost`` of repeated stretches and keyboard walks."""
    for size in range(1, min(_LONGEST_REPEATED, len(value) // 2) + 1):
        same = 0
        for end in range(size, len(value)):
            same = same + 1 if value[end] == value[end - size] else 0
            if same >= max(size, 2):
                start = end + 1 - same - size
                yield start, end + 1, sum(map(character_cost, value[start:start + size])) + log10((same + size) / size)
    low, steps, turns, way = value.lower(), 0, 0, None
    for end in range(1, len(low)):
        a, b = _KEYS.get(low[end - 1]), _KEYS.get(low[end])
        step = (b[0] - a[0], b[1] - a[1]) if a and b else (9, 9)
        if step != (0, 0) and abs(step[0]) <= 1 and abs(step[1]) <= 1:
            steps, turns, way = steps + 1, turns + (step != way), step
            if steps >= 3:
                yield end - steps, end + 1, log10(len(_KEYS) * steps) + turns * log10(6)
        else:
            steps, turns, way = 0, 0, None


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """Number of guesses for ``value``, as a power of ten."""
    known: dict[int, list[tuple[int, float]]] = {}
    for start, end, cost in _repeats_and_walks(value):
        known.setdefault(end, []).append((start, cost))
    for match in _DATE.finditer(value):
        known.setdefault(match.end(1), []).append((match.start(), log10(365 * 120 if len(match[1]) > 4 else 120)))
    low = value.lower()
    plain, longest = low.translate(_LEET), max(map(len, ranks), default=0)
    best = [0.0]
    for end in range(1, len(value) + 1):
        least = best[-1] + character_cost(value[end - 1])
        for start, cost in known.get(end, ()):
            least = min(least, best[start] + cost)
        for start in range(max(0, end - longest), end - 2):
            if rank := ranks.get(plain[start:end]):
                written = value[start:end]
                twists = (written != low[start:end]) + (low[start:end] != plain[start:end])
                least = min(least, best[start] + log10(rank) + twists * log10(2 if written.istitle() else 4))
        best.append(least)
    return best[-1]


def secrets_in(text: str, ranks: dict[str, int], hard: float) -> list[dict]:
    """Spans of secrets in one text, by start and kind."""
    found = [("hex", *m.span(), None) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        found += [("access", *m.span(), None) for m in _ACCESS.finditer(text)]
    folded = text.encode("utf-8", "surrogatepass").lower()
    if any(word in folded for word in _ANNOUNCED):
        found += [("assign", *m.span(), guess_cost(m[2], ranks)) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
        settled = sorted(s[1:3] for s in found)
        for m in _CONTEXT.finditer(text):
            value = m[1].rstrip(".,;:!?)")
            start, end = m.start(1), m.start(1) + len(value)
            # Words that the vocabulary lacks are no secrets.
            if value.replace("-", "").replace("'", "").isalpha() or any(a < end and start < b for a, b in settled):
                continue
            if (cost := guess_cost(value, ranks)) >= hard:
                found.append(("guess", start, end, cost))
    found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return [dict(zip(("kind", "start", "end", "guesses"), s, strict=True)) for s in found]


def secret_spans(docs: DataFrame, vocabulary: str, hard: float = 8.0) -> DataFrame:
    """``doc_id`` and ``secrets`` for every document: spans of ``kind, start,
    end, guesses`` in code points, end exclusive, by start and kind.

    Kinds: ``assign`` for ``password=...`` and the like, ``access`` for cloud
    access keys, ``hex`` for long hexadecimal numbers, and ``guess`` for other
    values announced as credentials that take at least ten to the power
    ``hard`` guesses.  ``guesses`` is that power, null for access and hex.
    ``vocabulary`` is a byte-level BPE tokenizer file on every executor.

    A null text counts as empty and has no spans; every row is judged alone,
    repeated ones too, and long texts and values are read whole.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("guesses", pa.float64())])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = word_ranks(vocabulary)
        for batch in batches:
            texts = batch.column("text")
            for first, last in text_slices(texts):
                found = [secrets_in(text or "", ranks, hard) for text in texts[first:last].to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[first:last], pa.array(found, pa.list_(span))], ["doc_id", "secrets"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(searched, f"doc_id {kind}, secrets array<struct<kind: string, start: long, end: long, guesses: double>>")
