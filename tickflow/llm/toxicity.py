"""Toxicity classifier: a bidirectional gated recurrent network with attention.

The network reads windows of words.  A word's input is the sum of a vector for
the word and vectors for its first characters, so it also knows unseen forms
of a stem.  Attention pools the states of both directions.  Every window of a
text is scored, and a text is as toxic as its most toxic window.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.labelled import labelled_sample
from tickflow.llm.texts import fold
from tickflow.llm.words import hash_words, text_slices

#: Words of a window, and from one window's start to the next.
WINDOW, STEP = 32, 16
#: Numbers of first bytes that have a vector of their own.
_STEMS = (4, 5, 6, 7)
_BUCKETS = 1 << 16
_INPUTS, _STATES = 8, 8
_BATCH = 4096


def _sigmoid(x):
    return 1 / (1 + np.exp(-x))


def word_inputs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and its stems (a row a word), and words per text.
    Bucket 0 is for the places after a text's end."""
    words = hash_words(texts, _STEMS)
    kinds = [words.hashes, *words.affixes]
    size = np.uint64(_BUCKETS - 1)
    return np.stack([((h + np.uint64(i)) % size).astype(np.int32) + 1 for i, h in enumerate(kinds)], 1), words.counts


def windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and text of every window.  Windows overlap by half and cover
    all words; a text without words has one empty window."""
    per_text = np.maximum(1, -(-(counts - (WINDOW - STEP)) // STEP))
    owner = np.repeat(np.arange(len(counts)), per_text)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    return (np.cumsum(counts) - counts)[owner] + nth * STEP, owner


def window_buckets(inputs: np.ndarray, counts: np.ndarray, starts: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Word by word (first axis), the buckets of all windows."""
    at = starts + np.arange(WINDOW)[:, None]
    inside = at < np.cumsum(counts)[owner]
    if not len(inputs):
        return np.zeros((*at.shape, len(_STEMS) + 1), np.int32)
    return np.where(inside[..., None], inputs[np.minimum(at, len(inputs) - 1)], 0)


class Network:
    """Parameters by name, scores of windows, and the gradient of the loss."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale=0.3: rng.normal(0, scale, shape).astype(np.float32)
        self.p = {"vectors": draw(_BUCKETS, _INPUTS, scale=0.05), "attend": draw(2 * _STATES), "out": draw(2 * _STATES), "bias": np.zeros(1, np.float32)}
        self.p["vectors"][0] = 0
        for side in "fb":  # forwards, backwards; update and reset gates, then the new state
            self.p |= {f"in_{side}": draw(_INPUTS, 3 * _STATES), f"own_{side}": draw(_STATES, 3 * _STATES), f"add_{side}": np.zeros(3 * _STATES, np.float32)}

    def _run(self, x: np.ndarray, side: str, keep: list | None) -> np.ndarray:
        h, own, out = np.zeros((x.shape[1], _STATES), np.float32), self.p[f"own_{side}"], np.empty((*x.shape[:2], _STATES), np.float32)
        given = x @ self.p[f"in_{side}"] + self.p[f"add_{side}"]
        for t in range(WINDOW)[:: 1 if side == "f" else -1]:
            gates = _sigmoid(given[t, :, : 2 * _STATES] + h @ own[:, : 2 * _STATES])
            z, r = gates[:, :_STATES], gates[:, _STATES:]
            new = np.tanh(given[t, :, 2 * _STATES:] + (r * h) @ own[:, 2 * _STATES:])
            if keep is not None:
                keep.append((t, h, z, r, new))
            h = h + z * (new - h)
            out[t] = h
        return out

    def scores(self, buckets: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Log-odds of each window being toxic."""
        x = self.p["vectors"][buckets[..., 0]]
        for i in range(1, buckets.shape[-1]):
            x += self.p["vectors"][buckets[..., i]]
        steps = {side: None if keep is None else [] for side in "fb"}
        states = np.concatenate([self._run(x, side, steps[side]) for side in "fb"], 2)
        inside = buckets[..., 0] > 0
        weight = np.where(inside, np.exp(np.clip(states @ self.p["attend"], -30, 30)), 0)
        weight /= np.maximum(weight.sum(0), 1e-9)
        pooled = np.einsum("tb,tbs->bs", weight, states)
        if keep is not None:
            keep |= {"x": x, "steps": steps, "states": states, "weight": weight, "pooled": pooled}
        return pooled @ self.p["out"] + self.p["bias"][0]

    def gradient(self, buckets: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy, by back-propagation through time."""
        k: dict = {}
        slope = ((_sigmoid(self.scores(buckets, k)) - labels) / len(labels)).astype(np.float32)
        g = {"out": slope @ k["pooled"], "bias": slope.sum(keepdims=True)}
        pooled = slope[:, None] * self.p["out"]
        toward = np.einsum("bs,tbs->tb", pooled, k["states"])
        toward = k["weight"] * (toward - (k["weight"] * toward).sum(0))
        g["attend"] = np.einsum("tb,tbs->s", toward, k["states"])
        states = k["weight"][..., None] * pooled + toward[..., None] * self.p["attend"]
        x = np.zeros_like(k["x"])
        for i, side in enumerate("fb"):
            own, s = self.p[f"own_{side}"], _STATES
            given, g_own, back = np.zeros((*x.shape[:2], 3 * s), np.float32), np.zeros_like(own), 0
            for t, h, z, r, new in reversed(k["steps"][side]):
                d = states[t, :, i * s:(i + 1) * s] + back
                d_new = d * z * (1 - new * new)
                d_rh = d_new @ own[:, 2 * s:].T
                gates = np.concatenate([d * (new - h) * z * (1 - z), d_rh * h * r * (1 - r)], 1)
                given[t] = np.concatenate([gates, d_new], 1)
                g_own[:, : 2 * s] += h.T @ gates
                g_own[:, 2 * s:] += (r * h).T @ d_new
                back = d * (1 - z) + d_rh * r + gates @ own[:, : 2 * s].T
            g |= {f"own_{side}": g_own, f"add_{side}": given.sum((0, 1)), f"in_{side}": np.einsum("tbi,tbj->ij", k["x"], given)}
            x += given @ self.p[f"in_{side}"].T
        flat = buckets.reshape(-1, buckets.shape[-1])
        g["vectors"] = np.stack([sum(np.bincount(flat[:, i], column, _BUCKETS) for i in range(flat.shape[1])) for column in x.reshape(-1, _INPUTS).T], 1)
        g["vectors"][0] = 0
        return g


def _telling(inputs: np.ndarray, owner: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """How much likelier toxic texts are to hold a bucket, on a log scale and
    shrunk where few texts hold it."""
    seen = np.unique(owner[:, None] * np.int64(_BUCKETS) + inputs)
    toxic = labels[seen // _BUCKETS] == 1
    yes, no = (np.bincount(seen[pick] % _BUCKETS, minlength=_BUCKETS) for pick in (toxic, ~toxic))
    odds = np.log((yes + 0.5) / (labels.sum() + 1)) - np.log((no + 0.5) / ((labels == 0).sum() + 1))
    return (odds * (yes + no) / (yes + no + 4)).astype(np.float32)


def fit_network(inputs: np.ndarray, counts: np.ndarray, labels: np.ndarray, turns: int = 8, rate: float = 0.01) -> Network:
    """Train on texts of known label.  A toxic text teaches by the window that
    looks most toxic so far, a harmless one by its two most toxic windows and
    by one at random."""
    net, rng = Network(), np.random.default_rng(11)
    if len(np.unique(labels)) < 2:
        net.p["out"][:] = 0
        net.p["bias"][:] = np.log((labels.sum() + 0.5) / ((labels == 0).sum() + 0.5))
        return net
    telling = _telling(inputs, np.repeat(np.arange(len(counts)), counts), labels)
    telling[0] = 0
    net.p["vectors"][:, 0] = telling
    starts, owner = windows(counts)
    sums = np.concatenate(([0], np.cumsum(np.maximum(telling[inputs], 0).max(1) ** 2)))
    ends = np.minimum(starts + WINDOW, np.cumsum(counts)[owner])
    looks = sums[np.maximum(ends, starts)] - sums[starts]
    moment = {name: (np.zeros_like(v), np.zeros_like(v)) for name, v in net.p.items()}
    step = 0
    for _ in range(turns):
        order = np.lexsort((-looks, owner))
        rank = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
        chosen = order[rank < np.where(labels[owner[order]] == 1, 1, 2)]
        clean = np.flatnonzero(labels[owner] == 0)
        chosen = rng.permutation(np.concatenate([chosen, rng.choice(clean, min(len(clean), len(counts)), replace=False)]))
        for batch in np.array_split(chosen, -(-len(chosen) // min(256, max(16, len(chosen) // 16)))):
            step += 1
            for name, slope in net.gradient(window_buckets(inputs, counts, starts[batch], owner[batch]), labels[owner[batch]]).items():
                first, second = moment[name]
                first += 0.1 * (slope - first)
                second += 0.01 * (slope * slope - second)
                net.p[name] -= (rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
        looks = np.concatenate([net.scores(window_buckets(inputs, counts, starts[i:i + _BATCH], owner[i:i + _BATCH])) for i in range(0, len(starts), _BATCH)])
    return net


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, most_labelled: int = 4000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    The network learns ``labels.toxic`` from at most ``most_labelled``
    documents outside fold ``held_out``, and sees their texts alone.  A null
    text counts as empty, and an empty one as a window without words.
    Without labels of both kinds all scores are the share of label 1.
    """
    sample = labelled_sample(docs, labels, "toxic", fold("doc_id", folds) != held_out, most_labelled)

    def prepared(batches):
        for batch in batches:
            column = batch.column("text")
            for first, last in text_slices(column):
                inputs, counts = word_inputs(column[first:last])
                ends = np.concatenate(([0], np.cumsum(counts))) * inputs.shape[1]
                rows = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(inputs.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("label")[first:last], rows], ["label", "inputs"])

    known = sample.mapInArrow(prepared, "label int, inputs array<int>").orderBy(F.xxhash64("inputs")).toArrow().combine_chunks()
    rows = known.column("inputs").combine_chunks() if len(known) else pa.array([], pa.list_(pa.int32()))
    width = len(_STEMS) + 1
    net = fit_network(rows.flatten().to_numpy().reshape(-1, width), rows.value_lengths().to_numpy().astype(np.int64) // width, known.column("label").to_numpy())
    model = docs.sparkSession.sparkContext.broadcast(net)

    def scored(batches):
        for batch in batches:
            column, found = batch.column("text"), []
            for first, last in text_slices(column, 1 << 20):
                inputs, counts = word_inputs(column[first:last])
                starts, owner = windows(counts)
                odds = [model.value.scores(window_buckets(inputs, counts, starts[i:i + _BATCH], owner[i:i + _BATCH])) for i in range(0, len(starts), _BATCH)]
                found.append(_sigmoid(np.maximum.reduceat(np.concatenate(odds), np.searchsorted(owner, np.arange(len(counts)))).astype(float)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.concatenate([np.zeros(0), *found]))], ["doc_id", "held_out", "score"])

    rows = docs.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = rows.mapInArrow(scored, f"doc_id {kind}, held_out boolean, score double")
    return rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
