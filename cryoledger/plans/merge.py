"""Merging identity exports into a stored identity table keyed by (pid, db).

The merge keeps, per key, the row with the latest ``exported_at``; ties go to the greatest
``(mrn, first_name, last_name)`` with nulls lowest. That choice is a maximum, so merging is
associative, commutative and idempotent: batches may arrive in any order, and merging one twice
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.plans.curate import decode_feed
from cryoledger.sources.sinks import TableChanged, read_table, snapshots, table_folders, write_table

IDENTITY_KEYED_COLUMNS = ("pid", "db", "mrn", "first_name", "last_name", "exported_at")


def keyed_identity_rows(batch: DataFrame) -> DataFrame:
    """A raw identity export as ``(pid, db, mrn, first_name, last_name, exported_at)`` rows."""
    return batch.where(F.col("pid").isNotNull()).select(
        F.col("pid").cast("bigint").alias("pid"),
        decode_feed(F.col("feed")).alias("db"),
        "mrn",
        "first_name",
        "last_name",
        F.col("exported_at").cast("timestamp_ntz").alias("exported_at"),
    )


def merge_identity(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The keyed identity table after merging a raw export ``batch`` into ``current``."""
    rows = keyed_identity_rows(batch)
    if current is not None:
        rows = current.select(*IDENTITY_KEYED_COLUMNS).unionByName(rows)
    best = rows.groupBy("pid", "db").agg(
        F.max(F.struct("exported_at", "mrn", "first_name", "last_name")).alias("best")
    )
    return best.select(
        "pid", "db", "best.mrn", "best.first_name", "best.last_name", "best.exported_at"
    )


def upsert_identity(spark: SparkSession, root: str, batch: DataFrame, table: str = "identity_keyed") -> DataFrame:
    """Merge ``batch`` into the stored keyed identity table under ``root`` and return it.

    If another merge replaces the table meanwhile, this one starts again from the new table.
    """
    while True:
        at = max(snapshots(spark, root), default=0)
        current = read_table(spark, root, table, at) if table_folders(spark, root, table, at) else None
        try:
            return spark.read.parquet(write_table(merge_identity(current, batch), root, table, read_at=at))
        except TableChanged:
            continue
