"""Vectorised word hashing of Arrow string columns.

A word is a maximal run of bytes other than ASCII white space (0x20 and
0x09-0x0D); A-Z count as lower case.  Words are named by 64-bit hashes, which
numpy computes for whole batches at once: with a random value per byte and
powers of an odd number, the hash of any stretch of text is a difference of
two running sums.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes hashed at once, which bounds the working memory.
CHUNK = 1 << 16
#: Text bytes that one slice of a batch holds, unless a single text is longer.
SLICE_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUE[0x41:0x5B] = _VALUE[0x61:0x7B]
_POWERS: list[np.ndarray] = []


@dataclass
class Words:
    """Words of some texts in order: their hashes, how many each text has,
    and for each length in ``affixes`` the hash of that many first bytes."""

    hashes: np.ndarray
    counts: np.ndarray
    affixes: list[np.ndarray]

    def offsets(self) -> np.ndarray:
        return np.concatenate(([0], np.cumsum(self.counts)))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over all 64 bits, one to one."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``limit`` bytes of text each."""
    ends = np.cumsum(np.diff(_offsets(texts)))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield first, last
        first = last


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if len(texts) == 0:
        return np.zeros(1, kind)
    return np.frombuffer(texts.buffers()[1], kind, len(texts) + 1, texts.offset * np.dtype(kind).itemsize)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and where each text starts and ends.
    A null text counts as empty."""
    texts = texts.fill_null("")
    offsets = _offsets(texts).astype(np.int64)
    data = texts.buffers()[2] if len(texts) else None
    if data is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _powers(n: int) -> list[np.ndarray]:
    if not _POWERS or len(_POWERS[0]) < n:
        _POWERS[:] = [np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(n - 1, x)))) for x in (_BASE, _INVERSE)]
    return _POWERS


def hash_words(texts: pa.Array, affixes: tuple[int, ...] = ()) -> Words:
    """The words of all ``texts``."""
    data, offsets = text_bytes(texts)
    inner = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inner & (edge[:-1] | np.concatenate(([True], ~inner[:-1])))) if len(data) else np.zeros(0, np.int64)
    ends = np.flatnonzero(inner & (edge[1:] | np.concatenate((~inner[1:], [True])))) + 1 if len(data) else starts
    counts = np.diff(np.searchsorted(starts, offsets))
    found = [np.empty(len(starts), np.uint64) for _ in range(1 + len(affixes))]
    word = 0
    while word < len(starts):
        # As many whole words as fit a chunk, one at least.
        last = max(word + 1, int(np.searchsorted(ends, starts[word] + CHUNK, side="right")))
        origin = starts[word]
        powers, inverses = _powers(max(CHUNK, int(ends[last - 1] - origin)) + 1)
        part = data[origin:ends[last - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUE[part] * powers[: len(part)], out=sums[1:])
        s, e = starts[word:last] - origin, ends[word:last] - origin
        for out, length in zip(found, (None, *affixes), strict=True):
            stop = e if length is None else np.minimum(e, s + length)
            out[word:last] = mix((sums[stop] - sums[s]) * inverses[s])
        word = last
    return Words(found[0], counts, found[1:])
