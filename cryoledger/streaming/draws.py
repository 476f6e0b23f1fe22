"""Curating blood-draw exports continuously as files land, with restart-safe progress.

Every job reads the landing folder with the file stream source, curates rows exactly as the
batch ``build_draws`` does, and keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off without losing or repeating rows:

- ``start_ingest``: append curated rows to the draws table (file sink, exactly once).
- ``start_dedup``: one row per specimen, however late a repeat arrives (deduplication state
  in the state store, no watermark, so nothing expires).
- ``start_daily_counts``: per-day specimen counts and volume by sample type, revised when late
  rows arrive for old days.
- ``start_last_draw``: latest draw date per patient.
- ``start_sample_curves``: the daily cumulative sample curves by cancer and sample type.

Aggregated results are kept in change tables (see ``cryoledger.sources.changes``): a micro-batch adds
only the keys that it changed, with their full values, and ``current_rows`` reads the latest of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cryoledger.plans.curate import build_draws
from cryoledger.plans.reports import curves_from_daily
from cryoledger.sources.changes import add_changes, latest_rows

RAW_DRAW_SCHEMA = (
    "pid bigint, vid string, spid string, collection_date string, proc_type string, "
    "feed string, exported_at timestamp_ntz"
)


def draw_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw draw export rows as they land in ``landing`` (Parquet files)."""
    reader = spark.readStream.schema(RAW_DRAW_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(landing)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


# What identifies a row of each table that the streams keep current.
TABLE_KEYS = {
    "daily_sample_counts": ("day", "proc_type"),
    "last_draw": ("pid",),
    "daily_samples": ("cancer_type", "proc_type", "day"),
}


def current_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table that a stream keeps current, as of the last finished micro-batch."""
    return latest_rows(spark, root, table, TABLE_KEYS[table])


def current_sample_curves(spark: SparkSession, root: str) -> DataFrame:
    """The daily sample curves, summed up from the daily counts."""
    return curves_from_daily(current_rows(spark, root, "daily_samples"))


def start_ingest(raw: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every curated draw (repeats included) to the Parquet table at ``table_path``."""
    writer = (
        build_draws(raw)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now).start(table_path)


def start_dedup(raw: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append one curated row per specimen id; later copies are dropped whatever their delay."""
    writer = (
        build_draws(raw)
        .dropDuplicates(["specimen_id"])
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now).start(table_path)


def _start_updating(aggregated: DataFrame, root: str, table: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, number: add_changes(batch, number, root, table, TABLE_KEYS[table]))
    )
    return _trigger(writer, available_now).start()


def start_daily_counts(raw: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``(day, proc_type) -> n_specimens, volume_ml`` over distinct specimens current."""
    specimens = build_draws(raw).where(F.col("proc_type").isNotNull()).dropDuplicates(["specimen_id"])
    counts = specimens.groupBy(F.to_date("collection_date").alias("day"), "proc_type").agg(
        F.count(F.lit(1)).alias("n_specimens"), F.sum("volume_drawn").alias("volume_ml")
    )
    return _start_updating(counts, root, "daily_sample_counts", checkpoint, available_now)


def start_last_draw(raw: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``pid -> last_draw`` current; an older late row never lowers it."""
    latest = build_draws(raw).groupBy("pid").agg(F.max("collection_date").alias("last_draw"))
    return _start_updating(latest, root, "last_draw", checkpoint, available_now)


def start_sample_curves(
    raw: DataFrame, enrolment: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the daily sample counts behind ``current_sample_curves`` current against a fixed enrolment table.

    Distinct samples are counted per series and day in streaming state.
    """
    types = enrolment.where(F.col("cancer_type").isNotNull()).select("pid", "cancer_type").distinct()
    curated = build_draws(raw).where(F.col("proc_type").isNotNull())
    kept = (
        curated.join(types, "pid")
        .select("cancer_type", "collection_date", "pid", "proc_type")
        .dropDuplicates(["cancer_type", "collection_date", "pid", "proc_type"])
    )
    daily = kept.groupBy(
        "cancer_type", "proc_type", F.to_date("collection_date").alias("day")
    ).agg(F.count(F.lit(1)).alias("samples"))
    return _start_updating(daily, root, "daily_samples", checkpoint, available_now)
