"""Sets of character shingles of short texts, computed with numpy for whole
Arrow columns at once."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tickflow.llm.words import mix, text_slices

#: Bits of a set's sketch, and bytes of text that are hashed at once.
SKETCH_BITS = 512
_SLICE = 1 << 18
#: Bits that name a shingle beside the number of its text.
_NAME = np.uint64(40)


class ShingleSets:
    """The distinct shingles of some texts, text after text: ``names``, and
    where each text's begin in ``starts``.  A text shorter than a shingle is
    one itself."""

    def __init__(self, texts: pa.Array, shingle: int):
        # A noncharacter fills short texts.
        filled = [t.ljust(shingle, "￿") for t in texts.to_pylist()]
        codes = np.frombuffer("".join(filled).encode("utf-32-le"), np.uint32)
        lengths = np.array([len(t) for t in filled])
        h = np.zeros(len(codes) - shingle + 1, np.uint64)
        for i in range(shingle):
            h *= np.uint64(0x9E3779B97F4A7C15)
            h += codes[i:i + len(h)]
        # Stretches over the end of a text are no shingles.
        inside = np.ones(len(h), bool)
        inside[(np.cumsum(lengths)[:-1, None] - np.arange(1, shingle)).ravel()] = False
        owner = np.repeat(np.arange(len(filled), dtype=np.uint64) << _NAME, lengths - shingle + 1)
        named = np.sort(owner | (mix(h[inside]) >> (np.uint64(64) - _NAME)))
        named = named[np.concatenate(([True], named[1:] != named[:-1]))]
        self.owners = (named >> _NAME).astype(np.int64)
        self.names = named & np.uint64((1 << int(_NAME)) - 1)
        self.starts = np.searchsorted(self.owners, np.arange(len(filled)))
        self.sizes = np.diff(np.append(self.starts, len(named)))

    def least_hashes(self, count: int) -> np.ndarray:
        """For each text the least hash of its shingles in ``count`` orders."""
        short, rng = mix(self.names).astype(np.uint32), np.random.default_rng(1)
        orders = rng.integers(1 << 31, size=(count, 2), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        return np.stack([np.minimum.reduceat((short ^ a) * b, self.starts) for a, b in orders], axis=1)

    def sketches(self) -> np.ndarray:
        """A row of 64-bit words for each text; every shingle flips one bit."""
        bits = self.owners * SKETCH_BITS + (self.names & np.uint64(SKETCH_BITS - 1)).astype(np.int64)
        odd = (np.bincount(bits, minlength=len(self.sizes) * SKETCH_BITS) & 1).astype(np.uint8)
        return np.packbits(odd, bitorder="little").view(np.uint64).reshape(len(self.sizes), -1)


def marks(least: np.ndarray) -> np.ndarray:
    """Two bits of each of up to 32 least hashes, in one word a text."""
    shifts = 2 * np.arange(least.shape[1], dtype=np.uint64)
    return np.bitwise_or.reduce((least & 3).astype(np.uint64) << shifts, axis=1)


def apart(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """In how many least hashes two texts surely differ, by their marks."""
    unlike = left ^ right
    return np.bitwise_count((unlike | (unlike >> np.uint64(1))) & np.uint64(0x5555555555555555))


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of texts to make :class:`ShingleSets` of."""
    return text_slices(texts, _SLICE)


def may_be_alike(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Which pairs of sets can have this Jaccard similarity, by their sketches
    and the sum of their sizes.

    Sketches differ in no more bits than the sets in elements.  Where these
    could fill the sketch, the expected number and four deviations count.
    """
    flipped = np.bitwise_count(left ^ right).sum(axis=1, dtype=np.int64)
    most = sizes * ((1 - similarity) / (1 + similarity))
    expected = SKETCH_BITS / 2 * -np.expm1(-2 * most / SKETCH_BITS)
    return flipped <= np.minimum(most, expected + 2 * SKETCH_BITS ** 0.5) + 1e-6


def similarities(left: pa.Array, right: pa.Array, shingle: int) -> np.ndarray:
    """The Jaccard similarity of each text on the left to the one beside it."""
    found = [np.zeros(0)]
    first = 0
    for _, last in slices(left):
        while first < last:
            step = first + next(slices(right[first:last]))[1]
            a, b = (ShingleSets(side[first:step], shingle) for side in (left, right))
            both = np.sort(np.concatenate([(s.owners.astype(np.uint64) << _NAME) | s.names for s in (a, b)]))
            common = np.bincount((both[1:][both[1:] == both[:-1]] >> _NAME).astype(np.int64), minlength=step - first)
            found.append(common / (a.sizes + b.sizes - common))
            first = step
    return np.concatenate(found)
