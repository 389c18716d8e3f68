"""Bounded samples of labelled documents for training classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, most: int) -> DataFrame:
    """``text, label`` of at most ``most`` documents whose label is 0 or 1.

    ``usable`` is a condition on ``doc_id``.  Which documents the sample holds
    depends on hashes of their ids alone.  The sampled ids are broadcast:
    there are no more of them than ``most``.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(usable & F.col("label").isin(0, 1))
    known = known.groupBy("doc_id").agg(F.max("label").alias("label"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "label")
