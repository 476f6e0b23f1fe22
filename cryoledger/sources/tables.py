"""Raw feed tables stored as Parquet, one file or folder per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw feed tables a source folder holds.
RAW_TABLES = (
    "id_feeds",
    "tracker_rows",
    "draw_feeds",
    "aliquot_rows",
    "metastases_rows",
    "dictionary_entries",
    "extract_p",
    "extract_d",
    "extract_v",
    "extract_v_blood",
    "extract_s",
    "rosters",
    "lookup_requests",
)


def raw_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``source_dir`` (``<source_dir>/<name>.parquet``)."""
    if name not in RAW_TABLES:
        raise ValueError(f"unknown raw table {name!r}")
    return spark.read.parquet(raw_path(source_dir, name))
