"""Finds personal data, and the words that give it away.

Patterns find e-mail addresses, network addresses, payment cards and telephone numbers. A word beside
such an item can reveal it even after the item itself is masked, as a rare surname does. How much a
word reveals is estimated from the corpus: if most places where the word stands are places beside one
item, it gives away most of the information in that item. Such words are marked wherever they stand, in
all documents, and ``generalised`` replaces everything marked by the name of its kind.

Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cryoledger.llm.tables import stored

KINDS = ("email", "ip", "card", "phone", "term")
_LOCAL = "[A-Za-z0-9._%+-]"
# Matching starts at the start of a run only, or where the last match ended, and never gives back what
# it has taken: that finds the same matches in one pass, however long a run of letters or digits is.
_PATTERNS = (
    rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    r"[0-9](?:[\x20-]?[0-9])++",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_WORD = r"\p{L}++"


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        (kind == 0)
        | (kind == 1) & value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
        | (kind == 2) & F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
        | (kind == 3) & F.length(digits).between(10, 15)
    )


def _matches(text: Column, pattern: str | Column, reach: int) -> Column:
    """Each match with the length of the text since the match before, and what stands beside it."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(
        F.split(text, pattern, -1),
        lambda g: F.struct(F.length(g).alias("n"), F.substring(g, 1, reach).alias("head"), F.right(g, F.lit(reach)).alias("tail")),
    )
    return F.when(
        F.regexp_like(text, F.lit(pattern)),
        F.zip_with(
            F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda m, g: F.struct(m.alias("value"), g["n"].alias("gap"), g["tail"].alias("before"))),
            F.slice(gaps, 2, F.size(found)),
            lambda m, g: F.struct(m["value"].alias("value"), m["gap"].alias("gap"), m["before"].alias("before"), g["head"].alias("after")),
        ),
    )


def _placed(found: DataFrame) -> DataFrame:
    """Rows of ``(row_id, kind, found)`` as one row for each match, with its ``start`` and ``end`` in the text."""
    found = found.select("row_id", "kind", F.posexplode("found").alias("n", "m")).select("row_id", "kind", "n", "m.*")
    upto = Window.partitionBy("row_id", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("value")).over(upto)
    return found.withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))


def _words_beside(before: Column, after: Column, reach: int) -> Column:
    """The words within ``reach`` of an item, without those that go on beyond it; both texts have one character more."""
    whole = lambda text, cut: F.when(F.length(text) > reach, F.regexp_replace(text, cut, "")).otherwise(text)
    return F.concat(_words(whole(before, rf"^{_WORD}")), _words(whole(after, rf"(?<!\p{{L}}){_WORD}\z")))


def _revealing(beside: DataFrame, docs: DataFrame, threshold: float, support: int) -> DataFrame:
    """``(value, term)`` pairs where the term gives away at least ``threshold`` of the item's information."""
    pairs = beside.groupBy("value", "term").agg(
        F.count("*").alias("together"), F.count_distinct("context").alias("contexts")
    ).where(F.col("contexts") >= support)
    everywhere = docs.select(F.explode(_words(F.col("text"))).alias("word")).groupBy(F.lower("word").alias("term")).count()
    items = beside.select("value", "context").distinct()
    share = items.groupBy("value").agg((F.count("*") / F.lit(max(items.count(), 2))).alias("share"))
    given_term = F.least(F.lit(1.0), F.col("together") / F.col("count"))
    return (
        pairs.join(everywhere, "term")
        .join(share, "value")
        .where(1 + F.log(given_term) / -F.log(F.least("share", F.lit(0.5))) >= threshold)
        .select("value", "term")
    )


def _occurrences(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``(row_id, kind, start, end)`` for every place in ``docs`` where one of the terms stands."""
    words = docs.select("row_id", F.explode(F.array_distinct(_words(F.col("text")))).alias("word"))
    held = words.withColumn("term", F.lower("word")).join(terms, "term", "left_semi").groupBy("row_id").agg(F.collect_list("word").alias("words"))
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join("words", "|"), F.lit(r")(?!\p{L})"))
    texts = docs.select("row_id", "text").join(stored(held, "revealing-words"), "row_id")
    found = texts.select("row_id", F.lit(KINDS.index("term")).alias("kind"), _matches(F.col("text"), pattern, 0).alias("found"))
    return _placed(found).select("row_id", "kind", "start", "end")


def find_personal_data(docs: DataFrame, threshold: float = 0.95, support: int = 2, reach: int = 60) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs``; a null text has no spans.

    ``spans`` holds ``(start, kind, end)`` in code points, end exclusive, ordered by start and kind;
    ``kind`` is a position in ``KINDS``. Words up to ``reach`` characters from an item are looked at. Those
    that reveal it, and that at least ``support`` different contexts show beside it, are marked as terms
    in all documents.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    by_kind = [F.struct(F.lit(k).alias("kind"), _matches(F.col("text"), p, reach + 1).alias("found")) for k, p in enumerate(_PATTERNS)]
    kinds = F.filter(F.array(*by_kind), lambda k: k["found"].isNotNull()).alias("kinds")
    rows = stored(docs.select("doc_id", "text", kinds).withColumn("row_id", F.monotonically_increasing_id()), "personal-data")
    base = _placed(rows.select("row_id", F.inline("kinds"))).where(_valid(F.col("kind"), F.col("value")))
    base = stored(base.select("row_id", "kind", "start", "end", F.lower("value").alias("value"), "before", "after"), "personal-items")

    words = F.explode(_words_beside(F.col("before"), F.col("after"), reach)).alias("word")
    beside = base.select("value", F.xxhash64("before", "after").alias("context"), words).withColumn("term", F.lower("word"))
    revealing = stored(_revealing(beside, rows, threshold, support).select("term").distinct(), "revealing-terms")
    terms = _occurrences(rows, revealing)
    span = F.struct("start", "kind", "end")
    spans = base.select("row_id", "kind", "start", "end").union(terms).groupBy("row_id").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    empty = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return rows.select("row_id", "doc_id").join(spans, "row_id", "left").select("doc_id", F.coalesce("spans", empty).alias("spans"))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def generalised(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first counts."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end"))
    label = lambda s: F.concat(F.lit("["), F.upper(F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)), F.lit("]"))
    step = lambda a, s: F.when(s["start"] < a["end"], F.struct(a["text"].alias("text"), F.greatest(a["end"], s["end"]).alias("end"))).otherwise(
        F.struct(
            F.concat(a["text"], F.substring(text, (a["end"] + 1).cast("int"), (s["start"] - a["end"]).cast("int")), label(s)).alias("text"),
            s["end"].alias("end"),
        )
    )
    return F.aggregate(spans, start, step, lambda a: F.concat(a["text"], F.substring(text, (a["end"] + 1).cast("int"), F.length(text))))
