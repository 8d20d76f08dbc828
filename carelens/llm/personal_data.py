"""Personal identifiers in text: known formats first, then others that stand in the same contexts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.storage import keep

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and looks behind keep the scan of long runs linear; they find the same matches.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Anything else that may identify someone: six or more digits in groups, or an address with a written-out or bracketed "at".
OTHER = (r"(?<![\p{L}\p{N}.])[+(]?[0-9](?:[\x20().\-/]{0,2}[0-9]){5,}+(?![\p{L}\p{N}])"
         r"|(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@|\x20?[\[({]\x20?at\x20?[\])}]\x20?|\x20at\x20(?=[A-Za-z0-9-]++\x20dot\x20))"
         r"[A-Za-z0-9-]++(?:(?:\.|\x20?[\[({]\x20?dot\x20?[\])}]\x20?|\x20dot\x20)[A-Za-z0-9-]++)*+")

#: Characters of text on either side of an identifier from which its context words are taken.
CONTEXT = 60
#: A context needs as many different known identifiers of one kind, and this share of that kind, to reveal unknown ones.
LEAST_SEEDS = 3
LEAST_CONFIDENCE = 0.7
ROUNDS = 3


def _matches(text: Column, pattern: str) -> Column:
    """All matches in order, each with the characters between it and the last one, and the text next to it."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern)
    found = F.zip_with(F.slice(gaps, 1, F.size(values)), F.zip_with(
        values, F.slice(gaps, 2, F.greatest(F.size(values), F.lit(1))), lambda v, after: F.struct(v.alias("value"), F.substring(after, 1, CONTEXT).alias("after"))),
        lambda gap, m: F.struct(F.char_length(gap).alias("gap"), m["value"].alias("value"), F.right(gap, F.lit(CONTEXT)).alias("before"), m["after"].alias("after")))
    return F.when(text.rlike(pattern), found)


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    size = F.length(digits)
    return (F.when(kind == "ip", F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255))
            .when(kind == "card", size.between(14, 19) & F.call_function("luhn_check", digits))
            .when(kind == "phone", size.between(10, 15)).otherwise(True))


def _contexts(before: Column, after: Column) -> Column:
    """Lexical patterns around a span: one to three words before it, and the words on both sides."""
    words = lambda text: F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}']+"), F.lit(0))
    left, right = F.slice(F.reverse(words(before)), 1, 3), F.get(words(after), F.lit(0))
    lengths = F.filter(F.array(*map(F.lit, (1, 2, 3))), lambda n: n <= F.size(left))
    return F.array_compact(F.concat(F.transform(lengths, lambda n: F.concat_ws(" ", F.reverse(F.slice(left, 1, n)), F.lit("_"))),
                                    F.array(F.concat(F.get(left, F.lit(0)), F.lit(" _ "), right))))


def _revealed(spans: DataFrame) -> DataFrame:
    """Kinds of unknown identifiers, by the contexts that they share with known ones.

    Contexts and identifiers form a graph. In each round a context's confidence
    in a kind is the share of that kind among its different identifiers, an
    unknown one counting half; then identifiers of confident contexts take the
    context's confidence as their own score, and so support others.
    """
    edges = keep(spans.select(F.lower("value").alias("value"), "kind", F.explode(_contexts(F.col("before"), F.col("after"))).alias("context"))
                 .distinct(), "contexts")
    totals = edges.groupBy("context").agg(F.count_distinct(F.when(F.col("kind") != "other", F.struct("value", "kind"))).alias("known"),
                                          F.count_distinct(F.when(F.col("kind") == "other", F.col("value"))).alias("unknown")).where("known > 0 and unknown > 0")
    totals = keep(totals, "context-totals")
    open_edges = edges.where("kind = 'other'").select("value", "context")
    seeds = keep(edges.where("kind != 'other'").join(totals, "context", "left_semi").groupBy("context", "kind").agg(F.count("*").cast("double").alias("score")), "seeds")
    scored = seeds.limit(0).select(F.lit("").alias("value"), "kind", "score")
    for _ in range(ROUNDS):
        support = open_edges.join(scored, "value").groupBy("context", "kind").agg(F.sum("score").alias("score"))
        confident = (seeds.union(support).groupBy("context", "kind").agg(F.sum("score").alias("score")).join(totals, "context")
                     .withColumn("confidence", F.col("score") / (F.greatest("score", "known") + F.col("unknown") / 2))
                     .where((F.col("score") >= LEAST_SEEDS) & (F.col("confidence") >= LEAST_CONFIDENCE)))
        scored = keep(open_edges.join(confident, "context").groupBy("value", "kind").agg(F.max("confidence").alias("score"))
                      .groupBy("value").agg(F.max_by("kind", "score").alias("kind"), F.max("score").alias("score")), "revealed")
        if scored.isEmpty():
            break
    return scored


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Finds e-mail and IP addresses, card and phone numbers in every text.

    1. Known formats give the base spans: card numbers pass the Luhn test, and
       the parts of IP addresses are at most 255.
    2. The words around base spans become patterns. Those that almost always
       stand beside one kind also mark identifiers of unknown format there,
       and these support further patterns.

    Returns the id column, ``base`` and ``spans``, arrays of (start, kind
    number in ``KINDS``, end, value), ordered and counted in code points, the
    end exclusive. ``spans`` are the base spans and all revealed ones that
    overlap none of them. NULL and empty texts have none; repeated rows are
    searched one by one, but support a pattern once. Texts are read once and
    never shuffled; only identifiers and their contexts are.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = keep(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                             *[_matches(text, p).alias(k) for k, p in (PATTERNS | {"other": OTHER}).items()]), "matches")
    each = reduce(DataFrame.union, [found.select("row", F.lit(k).alias("kind"), F.posexplode(k).alias("place", "m")) for k in (*KINDS, "other")])
    upto = Window.partitionBy("row", "kind").orderBy("place")
    placed = each.select("row", "kind", "m.*", F.sum(F.col("m.gap") + F.char_length("m.value")).over(upto).alias("end"))
    placed = placed.withColumn("start", F.col("end") - F.char_length("value")).where(_valid(F.col("kind"), F.col("value")))

    known_end, known_start = F.when(F.col("kind") != "other", F.col("end")), F.when(F.col("kind") != "other", F.col("start"))
    in_text = Window.partitionBy("row").orderBy("start", "end")
    overlaps = (F.max(known_end).over(in_text.rowsBetween(Window.unboundedPreceding, -1)) > F.col("start")) | (
        F.min(known_start).over(in_text.rowsBetween(1, Window.unboundedFollowing)) < F.col("end"))
    spans = keep(placed.withColumn("overlaps", F.coalesce(overlaps, F.lit(False))).where("kind != 'other' or not overlaps"), "spans")

    revealed = _revealed(spans).select("value", F.col("kind").alias("found"))
    more = spans.where("kind = 'other'").withColumn("value_key", F.lower("value")).join(
        revealed.withColumnRenamed("value", "value_key"), "value_key").select("row", "start", "end", "value", F.col("found").alias("kind"), F.lit(False).alias("known"))
    whole = spans.where("kind != 'other'").select("row", "start", "end", "value", "kind", F.lit(True).alias("known")).union(more)
    span = F.struct(F.col("start").cast("long").alias("start"), (F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")) - 1).cast("int").alias("kind"),
                    F.col("end").cast("long").alias("end"), "value")
    grouped = whole.groupBy("row").agg(F.sort_array(F.collect_list(F.when(F.col("known"), span))).alias("base"), F.sort_array(F.collect_list(span)).alias("spans"))
    none = F.array().cast(grouped.schema["spans"].dataType)
    return found.select("row", "id").join(grouped, "row", "left").select(
        F.col("id").alias(id_col), F.coalesce("base", none).alias("base"), F.coalesce("spans", none).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
