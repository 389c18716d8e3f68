"""Quality classifier: a generalised additive model with pairwise terms.

Each feature of a text is cut into bins.  Boosted shallow trees, fitted to one
feature after another in turn, add up to one lookup table per feature; tables
over pairs of features follow.  A score is the sum of a text's table entries.
"""

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.labelled import labelled_sample
from tickflow.llm.texts import fold
from tickflow.llm.words import hash_words, text_bytes, text_slices

#: Kinds of bytes, each a feature: its share of the text.
_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\t\n\v\f\r", b".,;:", b"!?", b"|", b"#$%&*@^~=+<>", b"()[]{}\"'/\\_-", bytes(range(0x80, 0x100))]
_KIND = np.zeros(256, np.int64)
for _i, _chars in enumerate(_KINDS, 1):
    _KIND[list(_chars)] = _i


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of features for each text: shares of kinds of bytes, number and
    length of words, and how far words repeat.  An empty text has zeros."""
    out = np.zeros((len(texts), len(_KINDS) + 6), np.float32)
    for first, last in text_slices(texts):
        part = texts[first:last]
        data, offsets = text_bytes(part)
        n, kinds = last - first, len(_KINDS) + 1
        sizes = np.diff(offsets)
        shares = np.bincount(_KIND[data] + np.repeat(np.arange(n) * kinds, sizes), minlength=n * kinds)
        shares = shares.reshape(n, kinds) / np.maximum(sizes, 1)[:, None]
        words = hash_words(part)
        ends = words.offsets()
        again = np.concatenate(([0], np.cumsum(words.hashes[1:] == words.hashes[:-1]), [0]))
        for i in range(n):
            count = ends[i + 1] - ends[i]
            if count:
                own = np.sort(words.hashes[ends[i]:ends[i + 1]])
                starts = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1], [True])))
                runs = np.diff(starts)
                out[first + i, :6] = (np.log1p(count), sizes[i] / count, len(runs) / count, len(runs) / np.sqrt(count),
                                      runs.max() / count, (again[ends[i + 1] - 1] - again[ends[i]]) / count)
        out[first:last, 6:] = shares[:, 1:]
    return out


@dataclass
class AdditiveModel:
    """Bin edges, a table per feature and one per chosen pair of features."""

    edges: list[np.ndarray]
    base: float
    tables: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, features[:, i], side="right") for i, e in enumerate(self.edges)], 1)

    def score(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        total = self.base + self.tables[np.arange(bins.shape[1]), bins].sum(1)
        for (i, j), table in self.pairs.items():
            total = total + table[bins[:, i], bins[:, j]]
        return 1 / (1 + np.exp(-total))


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Values for each bin of a tree that splits an ordered feature."""
    g, h = gradient.cumsum(), weight.cumsum()
    gain = g[:-1] ** 2 / (h[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1)
    if not depth or not len(gain) or gain.max() <= g[-1] ** 2 / (h[-1] + 1) + 1e-9:
        return np.full(len(gradient), g[-1] / (h[-1] + 1))
    cut = int(gain.argmax()) + 1
    return np.concatenate([_shallow_tree(gradient[s], weight[s], depth - 1) for s in (slice(cut), slice(cut, None))])


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best cut of a pair's table into quadrants."""
    g, h = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight))
    parts = [(x[1:-1, 1:-1], x[1:-1, -1:] - x[1:-1, 1:-1], x[-1:, 1:-1] - x[1:-1, 1:-1],
              x[-1, -1] - x[1:-1, -1:] - x[-1:, 1:-1] + x[1:-1, 1:-1]) for x in (g, h)]
    gain = sum(a ** 2 / (b + 1) for a, b in zip(*parts, strict=True))
    r, c = np.unravel_index(gain.argmax(), gain.shape)
    a, b, d, e = (x[r, c] / (y[r, c] + 1) for x, y in zip(*parts, strict=True))
    table = np.empty(gradient.shape)
    table[: r + 1, : c + 1], table[: r + 1, c + 1:], table[r + 1:, : c + 1], table[r + 1:, c + 1:] = a, b, d, e
    return float(gain.max()), table


def fit_additive(features: np.ndarray, labels: np.ndarray, bins: int = 64, rounds: int = 150, rate: float = 0.15,
                 depth: int = 2, pairs: int = 6, pair_rounds: int = 60) -> AdditiveModel:
    """Fit by cyclic boosting: every round gives each feature one small tree.
    Pairs that explain most of what is left then get tables the same way."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(column) else np.zeros(0) for column in features.T]
    mean = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(edges, float(np.log(mean / (1 - mean))), np.zeros((features.shape[1], bins + 1)))
    if len(np.unique(labels)) < 2:
        return model
    binned = model.bins(features)
    total = np.full(len(labels), model.base)

    def slopes(cell, size):
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cell, labels - p, size), np.bincount(cell, p * (1 - p), size)

    for _ in range(rounds):
        for i in range(features.shape[1]):
            tree = rate * _shallow_tree(*slopes(binned[:, i], bins + 1), depth)
            model.tables[i] += tree
            total += tree[binned[:, i]]
    shape = (bins + 1, bins + 1)
    cells = {(i, j): binned[:, i] * shape[1] + binned[:, j] for i, j in combinations(range(features.shape[1]), 2)}
    gains = {pair: _quadrants(*(x.reshape(shape) for x in slopes(cell, shape[0] * shape[1])))[0] for pair, cell in cells.items()}
    chosen = sorted(gains, key=gains.get)[-pairs:]
    model.pairs = {pair: np.zeros(shape) for pair in chosen}
    for _ in range(pair_rounds):
        for pair in chosen:
            table = rate * _quadrants(*(x.reshape(shape) for x in slopes(cells[pair], shape[0] * shape[1])))[1]
            model.pairs[pair] += table
            total += table.ravel()[cells[pair]]
    return model


def fitted_quality(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2, most_labelled: int = 20_000) -> AdditiveModel:
    """A model of ``labels.quality``, learnt from the texts of at most
    ``most_labelled`` documents outside fold ``held_out``."""
    def features(batches):
        for batch in batches:
            rows = text_features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(list(rows), pa.list_(pa.float32()))], ["label", "features"])

    sample = labelled_sample(docs, labels, "quality", fold("doc_id", folds) != held_out, most_labelled)
    known = sample.mapInArrow(features, "label int, features array<float>").orderBy("features", "label").toPandas()
    matrix = np.stack(known.features.to_list()) if len(known) else np.zeros((0, len(_KINDS) + 6), np.float32)
    return fit_additive(matrix, known.label.to_numpy(float))


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2, threshold: float = 0.7) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document, by its text
    alone.  Null texts count as empty; without labels of both kinds every
    score is the smoothed share of label 1."""
    model = fitted_quality(docs, labels, folds, held_out)

    def scored(batches):
        for batch in batches:
            score = model.score(text_features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(score, pa.float64())], ["doc_id", "held_out", "score"])

    rows = docs.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = rows.mapInArrow(scored, f"doc_id {kind}, held_out boolean, score double")
    return rows.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose quality score reaches ``threshold``."""
    model = fitted_quality(docs, labels)

    def kept(batches):
        for batch in batches:
            yield batch.filter(pa.array(model.score(text_features(batch.column("text"))) >= threshold))

    return docs.mapInArrow(kept, docs.schema)
