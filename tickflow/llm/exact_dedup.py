"""Exact de-duplication of texts that differ in white space alone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.staging import staged
from tickflow.llm.texts import SPACE, filled


def content_hash(text_sha256: Column) -> Column:
    """The first 128 bits of a SHA-256 digest in hexadecimal."""
    return F.unhex(F.substring(text_sha256, 1, 32))


def exact_duplicates(docs: DataFrame, hashed=content_hash) -> DataFrame:
    """Which document stays of each group of equal texts.

    Texts are equal when nothing but ASCII white space tells them apart; a
    null text counts as empty.  Documents are grouped by a 128-bit hash, and
    the bytes of grouped texts are compared, so a collision of hashes joins
    no two different texts.  Of each group the text with the most code
    points stays, then the smallest ``doc_id`` (null last); of wholly equal
    rows one stays.  ``hashed`` maps the text's SHA-256 to the group key.

    Returns a row per document: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept``, ``text_sha256``.
    """
    compact = F.regexp_replace(filled(), f"{SPACE}+", "")
    texts = docs.select("doc_id", F.length(filled()).alias("n_chars"), compact.alias("compact"))
    texts = texts.withColumn("text_sha256", F.sha2("compact", 256)).withColumn("hash", hashed(F.col("text_sha256")))
    rows = staged(
        texts.select("doc_id", "n_chars", "text_sha256", "hash", F.monotonically_increasing_id().alias("row")), "digests")

    # Texts of repeated hashes, compared as bytes: equal ones collapse before
    # the shuffle, however many copies there are.
    repeated = rows.groupBy("hash").count().where("count > 1").select("hash")
    variants = texts.join(repeated, "hash", "left_semi").groupBy("hash", "compact", "text_sha256").count()
    collided = staged(variants.groupBy("hash").count().where("count > 1").select("hash"), "collisions")

    # Without a collision the hash names the text; else its full digest does.
    rows = rows.join(collided.withColumn("collided", F.lit(True)), "hash", "left")
    rows = rows.withColumn("variant", F.when(F.col("collided"), F.col("text_sha256")).otherwise(""))
    order = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row")
    groups = rows.groupBy("hash", "variant").agg(F.min(order).alias("first"), F.count("*").alias("group_size"))
    return rows.join(groups, ["hash", "variant"]).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")
