"""Hidden Markov language model over words.

Words fall into classes by hash.  A state emits a class, and the class a word
in proportion to the word's smoothed corpus frequency.  So a text's
probability is that of the unigram model times a ratio that the hidden chain
adds, and every word counts, however many there are.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.staging import staged
from tickflow.llm.texts import fold
from tickflow.llm.words import hash_words, mix, text_slices

#: The token that ends each text.
END = np.uint64(0x454E44)
#: Words trained on and scored as one stretch.
_STRETCH = 64
_SLICE = 1 << 20


def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of the texts with an end after each, and token counts."""
    words = hash_words(texts)
    return np.insert(words.hashes, words.offsets()[1:], END), words.counts + 1


def token_classes(tokens: np.ndarray, classes: int) -> np.ndarray:
    return (mix(tokens) % np.uint64(classes)).astype(np.int32)


def _stretches(classes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of each text as columns of a matrix, padded with -1, and how
    many stretches each text has."""
    per_text = -(-counts // _STRETCH)
    starts = np.concatenate(([0], np.cumsum(counts)))
    first = np.repeat(starts[:-1], per_text) + _STRETCH * (np.arange(per_text.sum()) - np.repeat(np.cumsum(per_text) - per_text, per_text))
    at = first + np.arange(_STRETCH)[:, None]
    inside = at < np.repeat(starts[1:], per_text)
    return np.where(inside, classes[np.minimum(at, len(classes) - 1)], -1), per_text


class HiddenChain:
    """``start`` and ``moves`` between states; ``ratio``: how many times likelier
    than the corpus each state emits each class, with a last row of ones."""

    def __init__(self, start: np.ndarray, moves: np.ndarray, emits: np.ndarray, share: np.ndarray):
        self.start, self.moves = start, moves
        self.ratio = np.vstack([(emits / share).T, np.ones(len(start))])

    def log_ratios(self, classes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """log10 of each text's likelihood over that of the unigram model.

        The scaled forward recursion runs over all stretches at once, from
        every state a stretch may begin in; chaining the stretches of a text
        then gives its exact likelihood.
        """
        columns, per_text = _stretches(classes, counts)
        n, k = columns.shape[1], len(self.start)
        ahead = np.tile(np.eye(k), (n, 1, 1))
        scale = np.zeros(n)
        for row in columns:
            step = (ahead.reshape(-1, k) @ self.moves).reshape(n, k, k) * self.ratio[row][:, None, :]
            past = row < 0
            if past.any():
                step[past] = ahead[past]
            top = step.max(axis=(1, 2))
            ahead = step / top[:, None, None]
            scale += np.log10(top)
        out, last = np.zeros(len(counts)), np.cumsum(per_text)
        state = np.tile(self.start, (len(counts), 1))
        live = np.arange(len(counts))
        for i in range(int(per_text.max(initial=0))):
            live = live[per_text[live] > i]
            at = last[live] - per_text[live] + i
            state[live] = np.einsum("nj,njk->nk", state[live], ahead[at])
            total = state[live].sum(1)
            state[live] /= total[:, None]
            out[live] += np.log10(total) + scale[at]
        return out

    def expected_counts(self, classes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Baum-Welch counts of moves (states x states) and emissions (classes x
        states) over all stretches, each begun from ``start``."""
        columns, _ = _stretches(classes, counts)
        k = len(self.start)
        ahead, likely = [], []
        state = np.tile(self.start, (columns.shape[1], 1))
        for row in columns:
            ahead.append(state)
            likely.append(self.ratio[row])
            state = (state @ self.moves) * likely[-1]
            state /= state.sum(1, keepdims=True)
        moves, emits = np.zeros((k, k)), np.zeros((len(self.ratio), k))
        behind = np.ones_like(state)
        for row, before, now in zip(columns[::-1], ahead[::-1], likely[::-1], strict=True):
            reach = now * behind
            back = reach @ self.moves.T
            total = (before * back).sum(1, keepdims=True)
            inside = (row >= 0)[:, None]
            seen = np.where(inside, (before @ self.moves) * reach / total, 0)
            moves += (np.where(inside, before / total, 0)).T @ reach * self.moves
            for s in range(k):
                emits[:, s] += np.bincount(np.where(row < 0, len(emits) - 1, row), seen[:, s], len(emits))
            behind = back / back.sum(1, keepdims=True)
        return moves, emits[:-1]


def _fitted(moves: np.ndarray, emits: np.ndarray, share: np.ndarray) -> HiddenChain:
    """The chain of some expected counts, smoothed towards the corpus."""
    emits = emits.T + 0.1 * len(share) * share
    moves = moves + 0.1
    start = moves.sum(0) / moves.sum()
    return HiddenChain(start, moves / moves.sum(1, keepdims=True), emits / emits.sum(1, keepdims=True), share)


def _first_states(classes: np.ndarray, counts: np.ndarray, share: np.ndarray, states: int) -> np.ndarray:
    """A state for each text by its words alone: the nearest of some random
    directions, so that texts on like matters or in one language tend to meet."""
    ways = np.random.default_rng(3).normal(size=(len(share), states))
    ways -= share @ ways
    owner = np.repeat(np.arange(len(counts)), counts)
    return np.stack([np.bincount(owner, way[classes], len(counts)) for way in ways.T], 1).argmax(1)


def language_scores(docs: DataFrame, folds: int = 5, held_out: int = 1, states: int = 4, classes: int = 1 << 13,
                    passes: int = 5, head: int = 1 << 18) -> DataFrame:
    """Score every text by a model learnt from those outside fold ``held_out``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``: tokens are words and an end, known ones occur in the training
    texts, ``base_score`` is the log10 probability under smoothed word
    frequencies and ``score`` that under the hidden Markov model.  Null texts
    count as empty: they are one end.

    Word counts, the first guess and all ``passes`` of Baum-Welch cover every
    training text, in any order.  The ``head`` most frequent words are
    broadcast to look up their counts, all others are joined.
    """
    texts = docs.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "text")
    training = texts.where(~F.col("held_out")).select("text")

    def slices(batches):
        for batch in batches:
            column = batch.column("text")
            for first, last in text_slices(column, _SLICE):
                yield batch.slice(first, last - first), *text_tokens(column[first:last])

    def counted(batches):
        for _, tokens, _ in slices(batches):
            tokens = np.sort(tokens)
            at = np.flatnonzero(np.concatenate(([True], tokens[1:] != tokens[:-1])))
            yield pa.RecordBatch.from_arrays([pa.array(tokens[at].view(np.int64)), pa.array(np.diff(np.append(at, len(tokens))))], ["token", "count"])

    counts = training.mapInArrow(counted, "token long, count long").groupBy("token").agg(F.sum("count").alias("count"))
    counts = staged(counts, "counts")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    norm = total + 0.5 * (distinct + 1)

    def class_mass(batches):
        mass = np.full(classes, 0.0)
        for batch in batches:
            kind = token_classes(batch.column("token").to_numpy().view(np.uint64), classes)
            mass += np.bincount(kind, batch.column("count").to_numpy() + 0.5, classes)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(classes)), pa.array(mass)], ["class", "mass"])

    # Unknown words have the mass of half an occurrence, spread over all classes.
    share = np.full(classes, 0.5 / classes)
    for row in counts.mapInArrow(class_mass, "class long, mass double").groupBy("class").agg(F.sum("mass")).collect():
        share[row[0]] += row[1]
    share /= share.sum()

    def summed(expected) -> HiddenChain:
        """The chain of the moves and emissions that ``expected`` counts in
        some texts, added up over all training texts."""
        def gathered(batches):
            moves, emits = np.zeros((states, states)), np.zeros((classes, states))
            for _, tokens, sizes in slices(batches):
                more = expected(token_classes(tokens, classes), sizes)
                moves, emits = moves + more[0], emits + more[1]
            rows = np.vstack([emits, moves])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows))), *map(pa.array, np.ascontiguousarray(rows.T))], ["at", *(f"s{i}" for i in range(states))])

        schema = ", ".join(["at long", *(f"s{i} double" for i in range(states))])
        rows = np.zeros((classes + states, states))
        for row in training.mapInArrow(gathered, schema).groupBy("at").agg(*(F.sum(f"s{i}") for i in range(states))).collect():
            rows[row[0]] = row[1:]
        return _fitted(rows[classes:], rows[:classes], share)

    def dealt(kinds, sizes):
        state = np.repeat(_first_states(kinds, sizes, share, states), sizes)
        own = np.bincount(state, minlength=states)
        emits = np.bincount(kinds * states + state, minlength=classes * states).reshape(classes, states)
        # States rarely change at first.
        return np.diag(0.97 * own) + 0.03 / states * own[:, None], emits

    chain = summed(dealt)
    for _ in range(passes):
        chain = summed(chain.expected_counts)

    common = counts.orderBy(F.desc("count"), "token").limit(head).toArrow()
    order = np.argsort(common.column("token").to_numpy().view(np.uint64))
    known = _broadcast(docs, (common.column("token").to_numpy().view(np.uint64)[order], common.column("count").to_numpy()[order]))
    model = _broadcast(docs, chain)

    def scored(batches):
        names, frequency = known.value
        for batch, tokens, sizes in slices(batches):
            ratio = model.value.log_ratios(token_classes(tokens, classes), sizes)
            at = np.minimum(np.searchsorted(names, tokens), max(0, len(names) - 1))
            hit = names[at] == tokens if len(names) else np.zeros(len(tokens), bool)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            base = np.bincount(owner[hit], np.log10((frequency[at[hit]] + 0.5) / norm), len(sizes))
            found = np.bincount(owner[hit], minlength=len(sizes))
            rest = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes - found))).astype(np.int32), pa.array(tokens[~hit].view(np.int64)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(sizes), pa.array(found), pa.array(base), pa.array(ratio), rest],
                                             ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "ratio", "rest"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = texts.mapInArrow(scored, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, ratio double, rest array<long>")
    rows = staged(rows.withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = rows.select("row", F.explode("rest").alias("token")).groupBy("row", "token").agg(F.count("*").alias("times"))
    rare = rare.join(counts, "token", "left").groupBy("row").agg(
        F.sum(F.when(F.col("count").isNotNull(), F.col("times")).otherwise(0)).alias("more"),
        F.sum(F.col("times") * F.log10((F.coalesce("count", F.lit(0)) + 0.5) / norm)).alias("rare"))
    rows = rows.join(rare, "row", "left")
    base = F.col("base_score") + F.coalesce("rare", F.lit(0.0))
    return rows.select("doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
                       F.lit(int(total)).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("ratio")).alias("score"))


def _broadcast(rows: DataFrame, value):
    return rows.sparkSession.sparkContext.broadcast(value)
