"""Personal data found by weak supervision.

Patterns propose spans.  Labelers (the pattern's own check, a gazetteer, the
context, the borders) vote on each; expectation-maximisation over the counts
of vote patterns estimates how reliable the labelers are, without any labelled
text; and a classifier trained on its verdicts decides on the spans that the
plain patterns don't settle.  All per-text work is DataFrame operations.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.staging import staged
from tickflow.llm.texts import filled

KINDS = ("email", "ip", "card", "phone")
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Settled patterns.  Possessive quantifiers match the same texts as greedy
#: ones here, in linear time and constant stack.
_SETTLED = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-]?[0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Looser patterns, whose spans need the classifier's consent.
_LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?: ?(?:[(\[]dot[)\]]|\.) ?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+(.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
}
#: A cheap condition that every match of a kind fulfils.
_HINT = {"email": r"@|[(\[]at[)\]]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){13}", "phone": r"[0-9][\x20().-]*[0-9]"}
#: Endings of mail domains, beginnings of card numbers and of phone numbers.
_GAZETTEER = {
    "email": r"(?i)\b(?:com|org|net|edu|gov|io|info|de|fr|es|uk|eu|us)$",
    "ip": r"^(?!0|127\.|255\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^(?:\+|\(?[2-9])",
}
_CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|reach)\b",
    "ip": r"(?i)\b(?:ip|host|server|address|login|from)\b",
    "card": r"(?i)\b(?:card|visa|credit|debit|payment|account)\b",
    "phone": r"(?i)\b(?:phone|tel|call|fax|mobile|contact)\b",
}
_MARK, _NO_MARK = "\x01", "\x02"
_VOTES = ("checked", "listed", "context", "apart")


def _pieces(kind: str, pattern: str) -> Column:
    """The text cut before and after every match, so that every second piece is
    one; of the other pieces only lengths and borders are kept."""
    marked = F.regexp_replace(F.translate(filled(), _MARK, _NO_MARK), f"({pattern})", f"{_MARK}$1{_MARK}")
    cut = F.transform(F.split(marked, _MARK), lambda p, i: F.struct(
        F.length(p).alias("length"), F.when(i % 2 == 1, p).alias("value"),
        F.when(i % 2 == 0, F.left(p, F.lit(24))).alias("head"), F.when(i % 2 == 0, F.right(p, F.lit(24))).alias("tail")))
    return F.when(filled().rlike(_HINT[kind]), F.when(filled().rlike(pattern), cut))


def _passes(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (F.when(kind == "ip", value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
            .when(kind == "card", F.length(digits).between(14, 19) & F.call_function("luhn_check", digits))
            .when(kind == "phone", F.length(digits).between(10, 15)).otherwise(True))


def _by_kind(patterns: dict[str, str], kind: Column, value: Column) -> Column:
    found = F.lit(False)
    for name, pattern in patterns.items():
        found = F.when(kind == name, F.coalesce(value, F.lit("")).rlike(pattern)).otherwise(found)
    return found.cast("int")


def reliabilities(counts: dict[tuple, int], turns: int = 50) -> dict[tuple, float]:
    """Probability that a span with these votes (0 or 1 each) is personal data.

    Expectation-maximisation over how many spans have each pattern of votes:
    labelers err independently, with a rate of their own for either truth.
    """
    belief = {votes: (1 + sum(votes)) / (2 + len(votes)) for votes in counts}
    for _ in range(turns):
        yes = sum(n * belief[v] for v, n in counts.items())
        no = sum(n * (1 - belief[v]) for v, n in counts.items())
        width = len(next(iter(counts), ()))
        rates = [[(sum(n * b * v[i] for v, n, b in ((v, n, belief[v] if side else 1 - belief[v]) for v, n in counts.items())) + 1 + side)
                  / ((yes if side else no) + 3) for i in range(width)] for side in (0, 1)]
        for votes in counts:
            odds = math.log((yes + 1) / (no + 1))
            for vote, wrong, right in zip(votes, *rates, strict=True):
                odds += math.log(right / wrong) if vote else math.log((1 - right) / (1 - wrong))
            belief[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return belief


def span_weights(counts: dict[tuple, int], belief: dict[tuple, float], turns: int = 500) -> list[float]:
    """Weights of a logistic classifier over the votes, a bias last, trained on
    the estimated truth of all spans."""
    weights = [0.0] * (len(next(iter(counts), ())) + 1)
    total = sum(counts.values()) or 1
    for _ in range(turns):
        slope = [0.01 * w for w in weights]
        for votes, n in counts.items():
            x = (*votes, 1)
            error = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x, strict=True)))) - belief[votes]
            slope = [s + n / total * error * v for s, v in zip(slope, x, strict=True)]
        weights = [w - s for w, s in zip(weights, slope, strict=True)]
    return weights


def personal_data(docs: DataFrame, sure: float = 0.8) -> DataFrame:
    """Spans of e-mail and IP addresses, card and phone numbers in every text.

    Returns ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``.
    The counts and the digest are of the settled spans.  ``spans`` lists these
    and the looser ones that the classifier accepts with probability ``sure``
    and that overlap none of them, as ``kind:start:end`` in code points, by
    start and kind.  A null text counts as empty.
    """
    proposals = [F.struct(F.lit(i).alias("kind_no"), F.lit(settled).alias("settled"), _pieces(kind, patterns[kind]).alias("pieces"))
                 for settled, patterns in ((True, _SETTLED), (False, _LOOSE)) for i, kind in enumerate(KINDS) if kind in patterns]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                       F.filter(F.array(*proposals), lambda p: p["pieces"].isNotNull()).alias("found"))
    rows = staged(rows, "pieces")

    pieces = rows.select("row", F.inline("found")).select("row", "kind_no", "settled", F.posexplode("pieces").alias("at", "piece"))
    pieces = pieces.select("row", "kind_no", "settled", "at", "piece.*")
    order = Window.partitionBy("row", "kind_no", "settled").orderBy("at")
    end = F.sum("length").over(order)
    spans = pieces.select("*", end.alias("end"), F.lag("tail").over(order).alias("before"), F.lead("head").over(order).alias("after"))
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind_no") + 1)
    spans = spans.where("value is not null").withColumn("kind", kind).withColumn("start", F.col("end") - F.col("length"))
    passes = _passes(F.col("kind"), F.col("value"))
    apart = ~F.coalesce("before", F.lit("")).rlike("[A-Za-z0-9]$") & ~F.coalesce("after", F.lit("")).rlike("^[A-Za-z0-9]")
    spans = spans.where(passes).select(
        "row", "kind_no", "kind", "settled", "start", "end", F.col("settled").cast("int").alias("checked"),
        _by_kind(_GAZETTEER, F.col("kind"), F.col("value")).alias("listed"),
        _by_kind(_CONTEXT, F.col("kind"), F.concat_ws(" ", "before", "after")).alias("context"), apart.cast("int").alias("apart"))
    spans = staged(spans, "spans")

    # At most one row for each pattern of votes.
    counts = {tuple(r[:-1]): r[-1] for r in spans.groupBy(*_VOTES).count().collect()}
    weights = span_weights(counts, reliabilities(counts))
    odds = sum((F.col(v) * w for v, w in zip(_VOTES, weights, strict=False)), F.lit(weights[-1]))
    earlier = Window.partitionBy("row").orderBy("start", "kind_no").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("row").orderBy("start", "kind_no").rowsBetween(1, Window.unboundedFollowing)
    spans = spans.where(F.col("settled") | (odds >= math.log(sure / (1 - sure))))
    reached = F.max(F.when(F.col("settled"), F.col("end"))).over(earlier)
    following = F.min(F.when(F.col("settled"), F.col("start"))).over(later)
    free = (F.coalesce(reached, F.lit(0)) <= F.col("start")) & (F.coalesce(following, F.col("end")) >= F.col("end"))
    spans = spans.withColumn("free", free).where("settled or free")

    def listed(only_settled: bool) -> Column:
        span = F.struct("start", "kind_no", F.concat_ws(":", "kind", "start", "end").alias("name"))
        chosen = F.collect_list(F.when(F.col("settled"), span) if only_settled else span)
        return F.array_join(F.transform(F.sort_array(chosen), lambda s: s["name"]), ",")

    numbers = [F.count_if(F.col("settled") & (F.col("kind") == k)).alias(f"n_{k}") for k in KINDS]
    found = spans.groupBy("row").agg(*numbers, listed(True).alias("base"), listed(False).alias("spans"))
    result = rows.select("row", "doc_id").join(found, "row", "left")
    return result.select("doc_id", *(F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in KINDS),
                         F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"))
