"""Similarity join of documents on word n-grams by PartEnum signatures.

Two sets of similar size and high Jaccard similarity differ in few elements.
So the domain of n-gram hashes is cut into more parts than these can touch,
and the sets agree wholly on some combination of parts.  A signature names
such a combination and its elements; similar sets share one for certain.
Sketches of a bit per element then rule out most unlike pairs before any text
is moved.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.components import linked_groups
from tickflow.llm.staging import settled, staged
from tickflow.llm.words import hash_words, mix, text_slices

#: Largest size over smallest within a band of set sizes.
_BAND = 1.4
#: N-grams that one task compares at once, unless a single document has more.
_BLOCK = 1 << 21
#: Documents of a strip, and n-grams of a 0/1 matrix.
_STRIP = 1024
_COLUMNS = 1024


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct word n-grams; a shorter
    text is one n-gram itself, and one without words has none."""
    found = hash_words(texts)
    h, ends = found.hashes, found.offsets()
    grams = np.zeros(max(0, len(h) - words + 1), np.uint64)
    for i in range(words):
        grams = mix(grams + np.uint64(i + 1)) ^ h[i:i + len(grams)]
    grams = mix(grams)
    for first, last in zip(ends[:-1], ends[1:], strict=True):
        if last - first < words:
            whole = np.uint64(last - first)
            for word in h[first:last]:
                whole = mix(np.array([whole * np.uint64(31) + np.uint64(1)])) ^ word
            yield np.array(whole, np.uint64).reshape(-1)[: last - first]
        else:
            grown = np.sort(grams[first:last - words + 1])
            yield grown[np.concatenate(([True], grown[1:] != grown[:-1]))]


def parity_sketch(elements: np.ndarray) -> bytes:
    """At least one bit per element, flipped by every element that falls on it.
    Two sketches differ in no more bits than their sets in elements."""
    bits = max(64, 1 << (len(elements) - 1).bit_length())
    return np.packbits(np.bincount((elements & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1, bitorder="little").tobytes()


def folded(sketch: bytes, size: int) -> np.ndarray:
    """A sketch as one of ``size`` bytes, in words of 64 bits."""
    rows = np.frombuffer(sketch, np.uint64).reshape(-1, size // 8)
    return np.bitwise_xor.reduce(rows, axis=0)


def may_be_similar(left: list[bytes], right: list[bytes], left_sizes: np.ndarray, right_sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets on the left can have the similarity ``percent`` with which on
    the right, by their sketches; no similar pair is ruled out."""
    size = min(map(len, left + right), default=8)
    others = np.array([folded(s, size) for s in right]).reshape(-1, size // 8)
    apart = np.array([np.bitwise_count(others ^ folded(s, size)).sum(axis=1, dtype=np.int64) for s in left]).reshape(len(left), len(right))
    return apart * (100 + percent) <= (left_sizes[:, None] + right_sizes) * (100 - percent)


def _band(size: int) -> tuple[int, int]:
    """Number of the band of a set size, and its largest size."""
    band, high = 0, 1
    while high < size:
        band, high = band + 1, max(high + 1, int(high * _BAND))
    return band, high


def signatures(elements: np.ndarray, percent: int, spare: int = 1) -> np.ndarray:
    """PartEnum signatures of a set of sorted hashes.

    Sets of one band with a Jaccard similarity of ``percent`` differ in at
    most ``k`` elements.  The domain is cut into groups of parts so that some
    group holds one difference at most; all but one of its parts then agree,
    and every choice of ``spare + 1`` parts less one is a signature.  A set
    also gets the signatures of the next band if similar sets reach it.
    """
    band, high = _band(len(elements))
    found = [_band_signatures(elements, band, high, percent, spare)]
    if len(elements) * 100 >= (high + 1) * percent:
        next_high = _band(high + 1)[1]
        found.append(_band_signatures(elements, band + 1, next_high, percent, spare))
    return np.concatenate(found)


def _band_signatures(elements: np.ndarray, band: int, high: int, percent: int, spare: int) -> np.ndarray:
    k = 2 * high * (100 - percent) // (100 + percent)
    groups, parts = (k + 2) // 2, spare + 1 if k else 1
    n = groups * parts
    # A part is a range of hashes, so its elements lie together.
    edges = np.searchsorted(elements, (np.arange(1, n, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // n)))
    sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(elements), dtype=np.uint64)))
    ends = np.concatenate((edges, [len(elements)]))
    sums = np.diff(sums[np.concatenate(([0], ends))]).reshape(groups, parts)
    number = np.arange(groups, dtype=np.uint64) + np.uint64(band << 40)
    found = []
    for i, chosen in enumerate(combinations(range(parts), max(1, parts - 1))):
        h = mix(number + np.uint64((i + 1) << 32))
        for part in chosen:
            h = mix(h ^ sums[:, part])
        found.append(h)
    return np.concatenate(found)


def _sets_in(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        texts = batch.column("text")
        for first, last in text_slices(texts):
            yield batch.slice(first, last - first), list(shingle_sets(texts[first:last], words))


def similar_documents(docs: DataFrame, percent: int = 90, words: int = 3) -> DataFrame:
    """Join documents whose sets of word n-grams have a Jaccard similarity of
    at least ``percent`` hundredths.

    Returns ``doc_id, n_shingles, component_id``: the size of a document's set
    and the smallest ``doc_id`` that links reach.  A text without words has an
    empty set and links with nothing.  Equal sets link without being compared.
    A row without ``doc_id`` links with nothing, and its component is null.
    """
    def digests(batches):
        for batch, sets in _sets_in(batches, words):
            sums = [mix(s).sum(dtype=np.uint64) for s in sets], [np.bitwise_xor.reduce(s, initial=np.uint64(0)) for s in sets]
            both = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in sums]
            sizes = pa.array([len(s) for s in sets], pa.int64())
            sketches = pa.array([parity_sketch(s) if len(s) else None for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, *both, sketches], ["doc_id", "n_shingles", "s1", "s2", "sketch"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    rows = staged(texts.mapInArrow(digests, "doc_id long, n_shingles long, s1 long, s2 long, sketch binary"), "digests")
    same = ["n_shingles", "s1", "s2"]
    firsts = rows.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"), F.any_value("sketch").alias("sketch"))
    firsts = staged(firsts.where("first is not null"), "firsts")

    def signed(batches):
        for batch, sets in _sets_in(batches, words):
            found = [signatures(s, percent) if len(s) else s for s in sets]
            ids = np.repeat(batch.column("doc_id").to_numpy(), [len(x) for x in found])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(ids)], ["bucket", "item"])

    # A text stands for its set if its document is the first that has it.
    sole = texts.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    sketches = firsts.select(F.col("first").alias("item"), F.col("n_shingles").alias("size"), "sketch")
    sizes = sketches.drop("sketch")

    def likely(batches):
        for batch in batches:
            a, b = (zip(batch.column(f"sketch_{i}").to_pylist(), batch.column(f"size_{i}").to_numpy(), strict=True) for i in "ab")
            stays = [bool(may_be_similar([x], [y], np.array([n]), np.array([m]), percent)) for (x, n), (y, m) in zip(a, b, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(stays, pa.bool_()))

    def verified(pairs: DataFrame) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(sketches.select(F.col("item").alias(side), F.col("size").alias(f"size_{side}"), F.col("sketch").alias(f"sketch_{side}")), side)
        pairs = staged(pairs.mapInArrow(likely, "a long, b long"), "likely")
        # Each least document, with a bounded number of its partners a block.
        blocks = pairs.groupBy("a").count().join(sizes, F.col("a") == F.col("item"))
        blocks = blocks.select("a", F.ceil(F.col("count") * F.col("size") / _BLOCK).alias("blocks"))
        dealt = pairs.join(blocks, "a").withColumn("block", F.pmod(F.xxhash64("b"), "blocks"))
        centres = dealt.select("a", "block", F.col("a").alias("item"), F.lit(0).alias("side")).distinct()
        return _compared(texts, centres.union(dealt.select("a", "block", "b", F.lit(1))), ["a", "block"], percent, words)

    def with_partners(table: pa.Table) -> pa.Table:
        """The members that may be similar to one of another component."""
        sketch, size, component = table.column("sketch").to_pylist(), table.column("size").to_numpy(), table.column("component").to_numpy()
        left, right = (np.flatnonzero(np.isin(table.column("side").to_numpy(), (k, 2))) for k in (0, 1))
        close = may_be_similar([sketch[i] for i in left], [sketch[i] for i in right], size[left], size[right], percent)
        close &= component[left][:, None] != component[right]
        stays = np.zeros(len(table), bool)
        stays[left] |= close.any(axis=1)
        stays[right] |= close.any(axis=0)
        return table.drop_columns(["sketch", "size"]).filter(pa.array(stays))

    def within(members: DataFrame) -> DataFrame:
        # A bucket is cut into strips of bounded size; every two strips meet.
        members = members.join(sizes, "item")
        strips = members.groupBy("bucket").agg(F.greatest(
            F.ceil(F.sum("size") / _BLOCK), F.ceil(F.count("*") / _STRIP)).alias("strips"))
        members = members.join(strips, "bucket").withColumn("strip", F.pmod(F.xxhash64("item"), "strips"))
        members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("strips") - 1)))
        members = members.select("bucket", F.least("strip", "other").alias("low"), F.greatest("strip", "other").alias("high"),
                                 "item", F.when(F.col("strip") == F.col("other"), 2).otherwise((F.col("strip") > F.col("other")).cast("int")).alias("side"), "component")
        members = members.join(sketches, "item").select("bucket", "low", "high", "item", "side", "component", "size", "sketch")
        members = members.groupBy("bucket", "low", "high").applyInArrow(with_partners, "bucket long, low long, high long, item long, side int, component long")
        return _compared(texts, members, ["bucket", "low", "high"], percent, words)

    found = linked_groups(sole.mapInArrow(signed, "bucket long, item long"), verified, rounds=1, within=within)
    grouped = firsts.join(found, firsts["first"] == found["item"], "left")
    grouped = grouped.select(*same, F.coalesce("component", "first").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return rows.join(grouped, same, "left").select("doc_id", "n_shingles", component.alias("component_id"))


def _compared(texts: DataFrame, groups: DataFrame, keys: list[str], percent: int, words: int) -> DataFrame:
    """Similar pairs ``a, b`` within groups of documents (``item``) that fit a
    task.  Items of ``side`` 0 meet those of side 1, items of side 2 each
    other; where ``component`` is given, only pairs between components count.
    """
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, side = table.column("item").to_numpy(), table.column("side").to_numpy()
        column = table.column("text").combine_chunks()
        sets = [s for first, last in text_slices(column) for s in shingle_sets(column[first:last], words)]
        sizes = np.array([len(s) for s in sets])
        left, right = (np.flatnonzero((side == k) | (side == 2)) for k in (0, 1))
        common = _overlaps([sets[i] for i in left], [sets[i] for i in right])
        alike = 100 * common >= percent * (sizes[left][:, None] + sizes[right] - common)
        if "component" in table.column_names:
            component = table.column("component").to_numpy()
            alike &= component[left][:, None] != component[right]
        x, y = np.nonzero(alike)
        x, y = ids[left[x]], ids[right[y]]
        return pa.table({"a": np.minimum(x, y)[x != y], "b": np.maximum(x, y)[x != y]})

    groups = staged(groups, "compared")
    needed = texts.join(groups.select(F.col("item").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    dealt = needed.join(groups, F.col("doc_id") == F.col("item")).drop("doc_id")
    return dealt.groupBy(*keys).applyInArrow(compare, "a long, b long").distinct()


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets on the left with all on the
    right, by products of 0/1 matrices over a few thousand elements each."""
    out = np.zeros((len(left), len(right)), np.float32)
    if not left or not right:
        return out
    if len(left) == 1:
        base = left[0]
        for j, other in enumerate(right):
            out[0, j] = (base[np.minimum(np.searchsorted(base, other), len(base) - 1)] == other).sum()
        return out
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    places = []
    for sets in (left, right):
        flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.minimum(np.searchsorted(shared, flat), len(shared) - 1) if len(shared) else flat[:0].astype(int)
        hit = shared[at] == flat if len(shared) else np.zeros(0, bool)
        order = np.argsort(at[hit], kind="stable")
        places.append((at[hit][order], owner[: len(hit)][hit][order]))
    for low in range(0, len(shared), _COLUMNS):
        pair = []
        for (at, owner), sets in zip(places, (left, right), strict=True):
            i, j = np.searchsorted(at, (low, low + _COLUMNS))
            matrix = np.zeros((len(sets), _COLUMNS), np.float32)
            matrix[owner[i:j], at[i:j] - low] = 1
            pair.append(matrix)
        out += pair[0] @ pair[1].T
    return out


def one_of_each_group(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """``docs`` with one document of each group of similar ones: the smallest
    ``doc_id``.  Rows that repeat an id count as one document; rows without an
    id stay."""
    first = settled(lambda: similar_documents(docs, percent, words).where("doc_id = component_id").select("doc_id").distinct(), "first")
    stay = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return stay.union(docs.where("doc_id is null"))
