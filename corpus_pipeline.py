"""Prepares a text corpus for training, stage by stage.

Toxic documents go first, then exact copies, near copies and documents that hold passages of the
benchmark; what is left is encoded for the model. Each stage reads what the one before has written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.llm.benchmark_overlap import find_overlap
from cryoledger.llm.exact_copies import exact_copies
from cryoledger.llm.near_copies import near_copy_groups
from cryoledger.llm.queries import encoded_documents
from cryoledger.llm.tables import in_fold, read, stored
from cryoledger.llm.toxicity import fit_toxicity, score_toxicity

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = fit_toxicity(docs, read(spark, folder, "labels").where(~in_fold("doc_id", 5, 0)))
    return score_toxicity(docs, model).where("toxicity < 0.5").drop("toxicity")


def _keep(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id is in ``dropped``, a small stored table of ids."""
    return docs.join(stored(dropped.select("doc_id"), "dropped-ids"), "doc_id", "left_anti").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text: the one with the largest id."""
    return _keep(docs, exact_copies(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return _keep(docs, near_copy_groups(docs, words_in_shingle=4, max_bits=4).where("doc_id <> component_id"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no ten-word passage of a benchmark item, not even slightly reordered or with a word put in."""
    items = read(spark, folder, "benchmark").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    return _keep(docs, find_overlap(docs, items, window=10).where((F.size("spans") > 0) | (F.size("near_items") > 0)))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' SentencePiece ids, and whether they decode to the exact text."""
    return encoded_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("benchmark_passages", drop_benchmark_passages),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; each stage's result is written and read again."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
