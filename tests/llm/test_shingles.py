"""Shingle sets of made-up texts against Python's own sets."""

import random

import numpy as np
import pyarrow as pa

from tickflow.llm.shingles import ShingleSets, may_be_alike, similarities


def test_similarities_and_sketches():
    rng = random.Random(2)
    left = ["".join(rng.choices("abcdé \U0001F600", k=rng.randrange(1, 300))) for _ in range(300)]
    right = [t[:rng.randrange(len(t) + 1)] + "x" + t[rng.randrange(len(t)):] for t in left]
    sets = [[{t[i:i + 5] for i in range(max(1, len(t) - 4))} for t in side] for side in (left, right)]
    want = np.array([len(a & b) / len(a | b) for a, b in zip(*sets, strict=True)])
    assert np.allclose(similarities(pa.array(left), pa.array(right), 5), want)
    a, b = (ShingleSets(pa.array(side), 5) for side in (left, right))
    assert a.sizes.tolist() == [len(s) for s in sets[0]]
    assert may_be_alike(a.sketches(), b.sketches(), a.sizes + b.sizes, 0.8)[want >= 0.8].all()
