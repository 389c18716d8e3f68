"""Mixing of sources to target weights along a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end as one stream of
words, which may be read more than once.  The stream is cut into blocks of
equally many words.  Golden-ratio points, mapped through the sources'
cumulative shares, say which source gives the next block, so that every
stretch of the mix holds the sources in their proportions.
"""

from decimal import Decimal, getcontext

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.staging import staged
from tickflow.llm.texts import filled, word_count

getcontext().prec = 60
_GOLDEN = (Decimal(5).sqrt() - 1) / 2
#: Points are numbered in spans, which keeps their positions exact in doubles.
_SPAN = 1 << 16
_CELLS = 1024
_BUCKETS = 1024


def source_targets(sizes: DataFrame, weights: tuple = (5, 2, 1), total: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source, source_no, source_size, target`` for each source.

    Sources in the order of their names, null last, take ``weights`` in turn
    and share ``total`` times all words.  No target exceeds ``most`` times
    its source's size; what is above goes to the other sources by weight.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("source_no", F.row_number().over(by_name) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight.cast("double")).withColumn("cap", F.col("source_size") * float(most))
    # In the order in which sources reach their caps, the level (words for
    # each unit of weight) if all before have stopped and no later one has.
    before = Window.orderBy(F.col("cap") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) * total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    sources = sources.withColumn("level", level)
    reached = F.max(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.col("level"))).over(every)
    target = F.least("cap", F.coalesce(reached * F.col("weight"), F.col("cap")))
    return sources.select("source", "source_no", "source_size", target.alias("target"))


def block_schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """``source_no, block, position``: where in the mix each source's blocks
    come.  A source gets exactly the blocks that its target needs: points
    beyond them are dropped, and blocks still missing at the end, a few for
    each source, follow in turn."""
    spark = sources.sparkSession
    need = sources.select("source_no", F.ceil(F.round("target") / block_words).alias("blocks"))
    every = Window.orderBy("source_no")
    ends = need.withColumn("end", F.sum("blocks").over(every)).withColumn("all", F.sum("blocks").over(Window.partitionBy()))
    shares = ends.where("blocks > 0").select(
        "source_no", "blocks", ((F.col("end") - F.col("blocks")) / F.col("all")).alias("low"),
        F.when(F.col("end") == F.col("all"), 2.0).otherwise(F.col("end") / F.col("all")).alias("high"))
    cells = shares.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * _CELLS), F.floor(F.least("high", F.lit(1.0)) * _CELLS))))

    points = int(need.agg(F.coalesce(F.sum("blocks"), F.lit(0))).first()[0])
    span_step, step = float(_GOLDEN * _SPAN % 1), float(_GOLDEN)
    n = F.col("position")
    turn = (n / _SPAN).cast("long") * span_step + (n % _SPAN) * step
    slots = spark.range(points).select(F.col("id").alias("position")).withColumn("point", turn - F.floor(turn))
    slots = slots.withColumn("cell", F.floor(F.col("point") * _CELLS)).join(cells, "cell")
    slots = slots.where("point >= low and point < high").withColumn("span", F.floor(n / _SPAN))

    # The rank of a slot within its source: slots in earlier spans, then here.
    spans = slots.groupBy("source_no", "span").count()
    earlier = Window.partitionBy("source_no").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("earlier", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    within = F.row_number().over(Window.partitionBy("source_no", "span").orderBy("position")) - 1
    ranked = slots.withColumn("within", within).join(spans, ["source_no", "span"])
    ranked = ranked.withColumn("block", F.col("earlier") + F.col("within")).where("block < blocks")

    had = spans.groupBy("source_no").agg(F.sum("count").alias("had"))
    late = need.join(had, "source_no", "left").withColumn("had", F.coalesce("had", F.lit(0))).where("had < blocks")
    late = late.withColumn("block", F.explode(F.sequence("had", F.col("blocks") - 1)))
    late = late.withColumn("position", points + F.col("block") - F.col("had"))
    return ranked.select("source_no", "block", "position").unionByName(late.select("source_no", "block", "position"))


def _stream(sizes: DataFrame, seed: int) -> DataFrame:
    """``start``: the words before a document in its source's shuffled stream.
    Running sums go over hash buckets first, so no task holds a source."""
    rows = sizes.withColumn("order", F.xxhash64(F.lit(seed), "doc_id")).withColumn("bucket", F.pmod("order", F.lit(_BUCKETS)))
    buckets = rows.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("source_no", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
    before = Window.partitionBy("source_no", "bucket").orderBy("order", "doc_id", "row").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
    return rows.join(buckets, ["source_no", "bucket"]).withColumn("start", F.col("start") + F.col("base"))


def sized(docs: DataFrame) -> DataFrame:
    """``row, doc_id, source, size`` of each document, staged."""
    return staged(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", word_count().alias("size")), "sizes")


def mix_sources(sizes: DataFrame, weights: tuple = (5, 2, 1), total: float = 1.5, most: float = 2.0,
                block_words: int = 1024, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Mix documents (``row, doc_id, source, size``) to their sources' targets.

    Returns the documents with ``source_size`` and ``target``, and the mix:
    ``position`` (of the block), ``row``, ``repeat`` (from 0), ``first_word``
    and ``n_words`` for each run of words taken from a document.  A source
    gives as many words as its target, rounded; its stream is read again
    from the start where the target exceeds it.  Documents without words
    take no part in the mix.
    """
    sources = staged(source_targets(sizes, weights, total, most), "sources")
    same = F.col("s.source").eqNullSafe(F.col("d.source"))
    docs = sizes.alias("d").join(sources.alias("s"), same).select("d.*", "source_no", "source_size", "target")

    last = F.round("target").cast("long")
    reads = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(last / F.col("source_size")).cast("int") - 1))
    pieces = _stream(docs.where("size > 0"), seed).withColumn("repeat", F.explode(reads))
    pieces = pieces.withColumn("low", F.col("start") + F.col("repeat") * F.col("source_size"))
    pieces = pieces.withColumn("high", F.least(F.col("low") + F.col("size"), last)).where("low < high")
    blocks = F.sequence(F.floor(F.col("low") / block_words), F.floor((F.col("high") - 1) / block_words))
    pieces = pieces.withColumn("block", F.explode(blocks))
    begin = F.greatest("low", F.col("block") * block_words)
    end = F.least("high", (F.col("block") + 1) * block_words)
    pieces = pieces.select("source_no", "block", "row", "repeat", (begin - F.col("low")).alias("first_word"), (end - begin).alias("n_words"))
    mix = pieces.join(block_schedule(sources, block_words), ["source_no", "block"])
    return docs, mix.select("position", "row", "repeat", "first_word", "n_words")


def mixture_report(docs: DataFrame, **options) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every document: how
    many of its words the mix takes, repeats counted."""
    sizes, mix = mix_sources(sized(docs), **options)
    taken = mix.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return sizes.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def _first_words(text: Column, n: Column) -> Column:
    """The text up to its ``n``-th word."""
    words = F.split(F.ltrim(text), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    return F.array_join(F.slice(words, 1, n), "")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``: a document read
    twice comes twice, and one that the mix cuts ends at its last word taken.
    ``n_chars``, where present, follows the text."""
    numbered = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "documents")
    sizes = numbered.select(F.col("_row").alias("row"), "doc_id", "source", word_count().alias("size"))
    sizes, mix = mix_sources(staged(sizes, "sizes"), **options)
    # A reading takes a document from its first word on.
    taken = mix.groupBy("row", "repeat").agg(F.sum("n_words").cast("int").alias("_taken"))
    taken = taken.join(sizes.select("row", "size"), "row").select(
        F.col("row").alias("_row"), "_taken", (F.col("_taken") < F.col("size")).alias("_cut"))
    mixed = numbered.join(taken, "_row")
    mixed = mixed.withColumn("text", F.when(F.col("_cut"), _first_words(filled(), F.col("_taken"))).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*docs.columns)
