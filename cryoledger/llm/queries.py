"""The corpus operators applied to the tables of one folder, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.llm.benchmark_overlap import find_overlap, words_hit
from cryoledger.llm.exact_copies import exact_copies
from cryoledger.llm.hard_negatives import hard_negatives
from cryoledger.llm.language_id import fit_languages, identify_language
from cryoledger.llm.license_scan import scan_licenses
from cryoledger.llm.near_copies import near_copy_groups
from cryoledger.llm.page_text import main_text
from cryoledger.llm.pieces import decode, encode, load_pieces
from cryoledger.llm.privacy import KINDS, as_text, find_personal_data
from cryoledger.llm.ranked_search import rank_documents
from cryoledger.llm.repeated_passages import remove_repeated
from cryoledger.llm.tables import in_fold, read, stored
from cryoledger.llm.toxicity import fit_toxicity, score_toxicity


def exact_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another document's text, and which row of each group stays."""
    return exact_copies(read(spark, folder, "documents"))


def near_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint over four-word shingles and its group of near copies."""
    groups = near_copy_groups(read(spark, folder, "documents"), words_in_shingle=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_overlap_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in ten-word passages of the benchmark's items."""
    found = find_overlap(read(spark, folder, "documents"), read(spark, folder, "benchmark"), window=10)
    hit = found.withColumn("n_hit", words_hit(F.col("spans")))
    return hit.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of each document, by a model fitted on four of five labelled rows."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = fit_toxicity(docs, labels.where(~in_fold("doc_id", 5, 0)))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        in_fold("doc_id", 5, 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def piece_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled SentencePiece ids of each document, and whether they decode to its exact text."""
    return encoded_documents(read(spark, folder, "documents"))


def encoded_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_pieces, lossless, piece_ids)``; the ids are stored before they are decoded."""
    pieces = load_pieces(default_piece_model())
    mark = F.xxhash64(F.coalesce("text", F.lit(""))).alias("mark")
    coded = stored(encode(docs.select("doc_id", "text"), pieces).select("doc_id", mark, "piece_ids"), "piece-ids")
    return decode(coded, pieces).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), (F.xxhash64("decoded") == F.col("mark")).alias("lossless"), "piece_ids"
    )


def default_piece_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a model fitted on three of four labelled documents."""
    docs = read(spark, folder, "documents")
    model = fit_languages(docs.where(~in_fold("doc_id", 4, 2)))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def page_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    found = main_text(read(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data or words that reveal it."""
    found = find_personal_data(read(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"] < KINDS.index("term"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(as_text(base), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"))


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes or more that occur elsewhere."""
    found = remove_repeated(read(spark, folder, "documents"), length=200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def hard_negative_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of another label that look almost as close to an anchor as its true matches.

    One label in seven is moved on by one, so that rows with wrong labels are among the candidates.
    """
    rows = read(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", label), anchors=F.col("vec_id") % 100 == 0)


def ranked_search_report(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that fit each benchmark item best."""
    return rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"), most=20)


# Phrases that are listed wherever they stand, with the label that each stands for.
LICENSE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences each document names, and where the best-known phrases stand."""
    found = scan_licenses(read(spark, folder, "documents"), phrases=LICENSE_PHRASES)
    start, label = F.transform("phrases", lambda p: p["start"]), F.transform("phrases", lambda p: p["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(start).alias("first_word"),
        F.array_max(start).alias("last_word"),
        joined(label).alias("base_labels"),
        joined(F.concat(label, F.transform("found", lambda f: f["label"]))).alias("labels"),
        F.col("certainty").alias("score"),
        "found",
    )
