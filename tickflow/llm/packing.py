"""Packing of documents into fixed windows, each filled with related texts.

Documents are dealt into shards.  A shard has an inverted index with BM25
weights over token ids; the inverse document frequencies come from the whole
corpus.  A seed document opens a window, and the index returns the unused
documents most like it, which fill the window in turn.
"""

import json
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.staging import staged
from tickflow.llm.words import mix

_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Byte strings of a byte-level vocabulary.  Its file writes printable
    Latin-1 bytes as themselves and the others as characters from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return {bytes(byte[c] for c in word): rank for word, rank in vocabulary.items() if all(c in byte for c in word)}


class TokenIds:
    """Token ids of texts under a byte-level BPE tokenizer file, whose added
    tokens are matched first."""

    def __init__(self, tokenizer_file: str):
        import tiktoken

        with open(tokenizer_file, encoding="utf-8") as file:
            content = json.load(file)
        added = {token["content"]: token["id"] for token in content.get("added_tokens", [])}
        ranks = byte_ranks({w: i for w, i in content["model"]["vocab"].items() if w not in added})
        self._encoding = tiktoken.Encoding("file", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=added)

    def __call__(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special="all")


@lru_cache(maxsize=1)
def token_ids(tokenizer_file: str) -> TokenIds:
    """The encoder of a file, which the tasks of a worker process share."""
    return TokenIds(tokenizer_file)


def _likeness_key(ids: np.ndarray) -> int:
    """The least hash of pairs of ids, which like texts tend to share."""
    pairs = ids[:-1].astype(np.uint64) << np.uint64(32) | ids[1:]
    return int(mix(pairs).min() >> np.uint64(1)) if len(pairs) else 0


class ShardIndex:
    """BM25 postings of a shard's documents, by token id."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, terms: int = 16, k1: float = 1.2, b: float = 0.75):
        lengths = np.array([len(d) for d in docs])
        owner = np.repeat(np.arange(len(docs)), lengths)
        cells, times = np.unique(np.concatenate(docs).astype(np.int64) * len(docs) + owner, return_counts=True)
        term, self._doc = np.divmod(cells, len(docs))
        self._weight = idf[term] * times * (k1 + 1) / (times + k1 * (1 - b + b * lengths[self._doc] / lengths.mean()))
        self._begin = np.searchsorted(term, np.arange(len(idf) + 1))
        # Each document asks for the terms that weigh most in it.
        order = np.lexsort((term, -self._weight, self._doc))
        rank = np.arange(len(order)) - np.searchsorted(self._doc[order], self._doc[order])
        asked = order[rank < terms]
        self._terms = np.split(term[asked], np.searchsorted(self._doc[asked], np.arange(1, len(docs))))

    def scores(self, doc: int, docs: int) -> np.ndarray:
        parts = [slice(self._begin[t], self._begin[t + 1]) for t in self._terms[doc]]
        return np.bincount(np.concatenate([self._doc[p] for p in parts]), np.concatenate([self._weight[p] for p in parts]), docs)


def pack_shard(docs: list[np.ndarray], idf: np.ndarray, window: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``document, start, length, sequence, offset`` of a shard.

    Whole windows of long documents stand alone.  What is left is packed
    longest first: a seed, then its nearest unused neighbours, then any
    unused ones.  The last of a window is cut where the window ends, and its
    rest is used later.
    """
    pieces, sequence = [], 0
    start = np.zeros(len(docs), np.int64)
    end = np.array([len(d) for d in docs])
    for i in np.flatnonzero(end >= window):
        while end[i] - start[i] >= window:
            pieces.append((i, int(start[i]), window, sequence, 0))
            start[i] += window
            sequence += 1
    index = ShardIndex(docs, idf)
    seeds = np.argsort(start - end, kind="stable")
    at = 0
    while True:
        while at < len(seeds) and start[seeds[at]] == end[seeds[at]]:
            at += 1
        if at == len(seeds):
            return pieces
        seed, offset = seeds[at], 0
        left = end - start
        score = np.where(left > 0, index.scores(seed, len(docs)) + 1e-9, 0)
        score[seed] = np.inf
        near = np.argsort(-score, kind="stable")
        for i in near[: int(np.searchsorted(np.cumsum(left[near]), window)) + 1]:
            length = int(min(left[i], window - offset))
            if length:
                pieces.append((i, int(start[i]), length, sequence, offset))
                start[i] += length
                offset += length
        sequence += 1


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1, shard_tokens: int = 1 << 20) -> DataFrame:
    """Pack all texts, each followed by ``end_id``, into windows.

    Returns a row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset`` and ``ids``, the piece's token ids.  Every id lies
    in one piece; only the last window of a shard of about ``shard_tokens``
    may stay short.  A null text counts as empty and has the end alone; rows
    that repeat are packed each.  ``tokenizer_file`` must exist on executors.
    """
    def tokenized(batches):
        ids_of = token_ids(tokenizer_file)
        for batch in batches:
            column = batch.column("text")
            for first in range(0, len(batch), 256):
                ids = [np.append(ids_of(text or ""), np.uint32(end_id)) for text in column[first:first + 256].to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[first:first + 256], pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([_likeness_key(x) for x in ids], pa.int64()), pa.array([x.astype("<u2" if x.max() < 1 << 16 else "<u4").tobytes() for x in ids])],
                    ["doc_id", "tokens", "key", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(tokenized, f"doc_id {kind}, tokens long, key long, ids binary")
    rows = staged(rows, "tokens")

    def unpacked(batch):
        return [np.frombuffer(x, "<u2" if len(x) == 2 * n else "<u4") for x, n in zip(batch.column("ids").to_pylist(), batch.column("tokens").to_pylist(), strict=True)]

    def frequencies(batches):
        seen = np.zeros(0, np.int64)
        for batch in batches:
            for ids in unpacked(batch):
                if ids.max() >= len(seen):
                    seen = np.pad(seen, (0, int(ids.max()) + 1 - len(seen)))
                seen[ids] += 1  # once for an id that repeats
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], ["id", "docs"])

    # One row for each id of the tokenizer at most.
    found = rows.select("tokens", "ids").mapInArrow(frequencies, "id long, docs long").groupBy("id").agg(F.sum("docs")).collect()
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    idf = np.zeros(max([end_id, *(r[0] for r in found)]) + 1)
    for token, times in found:
        idf[token] = np.log1p((count - times + 0.5) / (times + 0.5))
    shared = docs.sparkSession.sparkContext.broadcast(idf)

    def packed(batches):
        made = 0

        def flush(ids, texts):
            nonlocal made
            pieces = pack_shard(texts, shared.value, window)
            i, start, length, sequence, offset = (np.array(x, np.int64) for x in zip(*pieces, strict=True))
            cut = [texts[d][s:s + n].astype("<u4") for d, s, n in zip(i, start, length, strict=True)]
            sequence += made + (TaskContext.get().partitionId() << 40)
            made += int(sequence.max() - sequence.min()) + 1
            return pa.RecordBatch.from_arrays([
                pa.array(ids, doc_type).take(pa.array(i)), pa.array(start), pa.array(length), pa.array([zlib.crc32(x) for x in cut], pa.int64()),
                pa.array(np.array([len(t) for t in texts])[i]), pa.array(sequence), pa.array(offset), pa.array([x.tobytes() for x in cut])], names)

        ids, texts, size, doc_type = [], [], 0, None
        for batch in batches:
            doc_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), unpacked(batch), strict=True):
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
                if size >= 2 * shard_tokens:
                    yield flush(ids, texts)
                    ids, texts, size = [], [], 0
        if texts:
            yield flush(ids, texts)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    # Like texts lie together; a large group of copies spans several shards.
    spread = F.xxhash64("doc_id", "ids")
    shards = rows.withColumn("spread", spread).repartitionByRange(max(1, round(total / shard_tokens)), "key", "spread")
    shards = shards.sortWithinPartitions("key", "spread", "doc_id").select("doc_id", "tokens", "ids")
    return shards.mapInArrow(packed, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary")
