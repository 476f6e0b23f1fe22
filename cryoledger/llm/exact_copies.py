"""Exact duplicate documents, compared by the recipes of their content-defined chunks.

Each text is cut where its own content says so: after a full stop or line end, once a chunk has its
least length. Long documents that share passages then share chunks. A first pass writes one small
recipe for each document, the ordered fingerprints of its chunks. A second pass sends every distinct
chunk once, to find fingerprints that stand for more than one chunk; those chunks get a number of
their own. Documents are equal exactly if their recipes of verified chunk identifiers are equal, so
no whole text is ever moved or compared.

Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cryoledger.llm.tables import stored


def chunks(text: Column, shortest: int = 512, longest: int = 4096) -> Column:
    """The text's chunks in order; joined, they give the text. An empty text has none."""
    pattern = rf"(?s).{{{shortest},{longest - 1}}}?[.\n]|.{{1,{longest}}}"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def exact_copies(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    ``keep_id`` is the largest ``doc_id`` among the rows with the same text; a null text counts as
    empty. Of rows repeated with one ``doc_id``, all are marked as kept. ``fingerprint_bits`` can be
    lowered to see how chunks with the same fingerprint are told apart.
    """
    mask = (1 << fingerprint_bits) - 1 if fingerprint_bits < 64 else -1
    mark = lambda chunk: F.xxhash64(chunk).bitwiseAND(F.lit(mask).cast("long"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    recipes = stored(
        texts.select("doc_id", F.transform(chunks(F.col("text")), mark).alias("recipe"), F.sha2("text", 256).alias("text_sha256")),
        "chunk-recipes",
    )

    pieces = texts.select("doc_id", F.posexplode(chunks(F.col("text"))).alias("place", "chunk"))
    pieces = pieces.withColumn("mark", mark(F.col("chunk")))
    distinct = pieces.groupBy("mark", "chunk").agg(F.lit(1).alias("one"))
    shared = stored(distinct.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1").select("mark"), "shared-marks")
    if not shared.isEmpty():
        # Chunks whose fingerprint is not theirs alone are identified by their digest instead.
        names = (
            pieces.join(shared, "mark", "left_semi")
            .select("doc_id", F.struct("place", F.sha2("chunk", 256).alias("name")).alias("name"))
            .distinct()
            .groupBy("doc_id")
            .agg(F.sort_array(F.collect_list("name")).alias("names"))
        )
        recipes = recipes.join(stored(names, "chunk-names"), "doc_id", "left")
    else:
        recipes = recipes.withColumn("names", F.lit(None).cast("array<struct<place:int,name:string>>"))

    recipes = recipes.withColumn("names", F.coalesce("names", F.array().cast("array<struct<place:int,name:string>>")))
    key = ["recipe", "names"]
    groups = recipes.groupBy(key).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    return recipes.join(stored(groups, "copy-groups"), key, "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )
