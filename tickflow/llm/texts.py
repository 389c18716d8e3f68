"""Column expressions for texts that several jobs share."""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space; everything else belongs to words.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def filled(text: str = "text") -> Column:
    """The text, with null as empty."""
    return F.coalesce(F.col(text), F.lit(""))


def word_count(text: str = "text") -> Column:
    return F.regexp_count(filled(text), F.lit(WORD)).cast("long")


def fold(doc_id: str, parts: int) -> Column:
    """The fold of a document: CRC-32 of its id written as text, modulo
    ``parts``.  A null id lies in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts, F.lit(0))
