"""Corpus jobs over the tables of a folder: each takes the session and the
folder, reads whole tables and returns one result."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm import (
    exact_dedup,
    markov,
    mixing,
    neighbours,
    ngram_join,
    packing,
    quality,
    secrets,
    toxicity,
    whitening,
)
from tickflow.llm import personal_data as personal


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(_table(spark, base_dir, "documents"))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix of sources takes of each document."""
    return mixing.mixture_report(_table(spark, base_dir, "documents"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share most of their three-word shingles."""
    return ngram_join.similar_documents(_table(spark, base_dir, "documents"))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """The pieces of all documents in windows of 2048 tokens.  The tokenizer
    file defaults to ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(_table(spark, base_dir, "documents"), tokenizer_file).drop("ids")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How toxic each document is, by a network trained on the labels."""
    return toxicity.toxicity_scores(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th embedding."""
    return neighbours.nearest(_table(spark, base_dir, "embeddings"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Addresses, card and phone numbers in each document."""
    return personal.personal_data(_table(spark, base_dir, "documents"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How good each document is, by a model trained on the labels."""
    return quality.quality_scores(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def language_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of each document under a hidden Markov language model."""
    return markov.language_scores(_table(spark, base_dir, "documents"))


def secrets_in_documents(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Secrets in each document: how many of each known format, a digest of
    these, and all spans as ``kind:start:end``.  The tokenizer file defaults as
    in :func:`packed_documents`."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = secrets.secret_spans(_table(spark, base_dir, "documents"), tokenizer_file)

    def named(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    known = secrets.KINDS[:3]
    counts = [F.size(of_kinds(k)).cast("long").alias(f"n_{k}") for k in known]
    return found.select("doc_id", *counts, F.sha2(named(of_kinds(*known)), 256).alias("base_sha256"), named(F.col("secrets")).alias("spans"))


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding on the 16 leading components, at variance 1."""
    return whitening.whitened(_table(spark, base_dir, "embeddings"))
