"""Freezer inventory questions over the aliquot rows and the curated draws.

All of these are aggregations with partial (map-side) combining, so the pooled reference
material that holds a large share of aliquot rows is reduced inside each task before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cryoledger import codebooks as cb
from cryoledger.functions import is_available


def aliquot_status_summary(aliquot_rows: DataFrame) -> DataFrame:
    """Aliquots and stored volume per disease database, processing type and exact status."""
    return aliquot_rows.groupBy("disease_db", "processing_type", "status").agg(
        F.count(F.lit(1)).alias("n_aliquots"), F.sum("volume_ml").alias("volume_ml")
    )


def available_aliquots_by_patient(aliquot_rows: DataFrame) -> DataFrame:
    """All and available aliquots, and available volume, per patient and processing type."""
    available = is_available(F.col("status"))
    return (
        aliquot_rows.where(F.col("pid").isNotNull() & F.col("processing_type").isNotNull())
        .groupBy("pid", "processing_type")
        .agg(
            F.count(F.lit(1)).alias("n_all"),
            F.count(F.when(available, F.lit(1))).alias("n_available"),
            F.sum(F.when(available, F.col("volume_ml"))).alias("volume_available"),
        )
    )


def box_occupancy(aliquot_rows: DataFrame) -> DataFrame:
    """Rows, distinct slots, available aliquots and distinct patients per freezer box."""
    return aliquot_rows.groupBy("box").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("position").alias("n_positions"),
        F.count(F.when(is_available(F.col("status")), F.lit(1))).alias("n_available"),
        F.countDistinct("pid").alias("n_patients"),
    )


def one_per_specimen(draws: DataFrame) -> DataFrame:
    """One draw row per specimen id (rows sharing a specimen id are copies)."""
    return draws.groupBy("specimen_id").agg(
        F.min("pid").alias("pid"),
        F.min("collection_date").alias("collection_date"),
        F.min("proc_type").alias("proc_type"),
    )


def draws_without_aliquots(
    draws: DataFrame, aliquot_rows: DataFrame, processed: Sequence[str] = cb.PROCESSED_TYPES
) -> DataFrame:
    """Draws of processed sample types whose specimen id is absent from the aliquot inventory.

    The inventory's specimen ids are made distinct before the anti-join, which also collapses
    the many aliquots of one specimen inside each task.
    """
    stored = aliquot_rows.select("specimen_id").distinct()
    candidates = draws.where(F.col("proc_type").isin(*processed))
    missing = candidates.join(stored, "specimen_id", "left_anti")
    return one_per_specimen(missing).select("pid", "specimen_id", "collection_date", "proc_type")


def specimen_inventory(aliquot_rows: DataFrame, draws: DataFrame) -> DataFrame:
    """One row per stored specimen: patient, aliquot counts and the draw's type and date.

    Both sides are reduced to one row per specimen before they meet, so the join is 1:1.
    """
    stored = aliquot_rows.groupBy("specimen_id").agg(
        F.min("pid").alias("pid"),
        F.count(F.lit(1)).alias("n_aliquots"),
        F.count(F.when(is_available(F.col("status")), F.lit(1))).alias("n_available"),
    )
    drawn = one_per_specimen(draws).select("specimen_id", "proc_type", "collection_date")
    return stored.join(drawn, "specimen_id", "left").select(
        "specimen_id", "pid", "n_aliquots", "n_available", "proc_type", "collection_date"
    )
