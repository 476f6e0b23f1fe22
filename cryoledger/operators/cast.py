"""Casting a text extract to the types its data dictionary declares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cryoledger.functions.types import spark_type_for


def latest_entries(entries: DataFrame) -> DataFrame:
    """One row per (extract, field): the dtype of the entry with the largest ``entry_no``."""
    return entries.groupBy("extract", "field").agg(
        F.max_by("dtype", "entry_no").alias("dtype")
    )


def resolve_dictionary(entries: DataFrame, extract: str) -> dict[str, str]:
    """Declared dtype of every field of one extract; a later entry overrides an earlier one.

    Collects the dictionary, one row per column of the extract, since it decides the output schema.
    """
    rows = (
        latest_entries(entries.where(F.col("extract") == F.lit(extract)))
        .select("field", "dtype")
        .collect()
    )
    return {r["field"]: r["dtype"] for r in rows}


def cast_by_dictionary(df: DataFrame, declared: dict[str, str]) -> DataFrame:
    """Cast every column of ``df`` to its declared type, keeping the column order.

    A column missing from the dictionary raises ``ValueError``; dictionary entries for absent
    columns are ignored. Null stays null; a non-null value that does not cast fails the job.
    """
    missing = [c for c in df.columns if c not in declared]
    if missing:
        raise ValueError(f"columns not in the data dictionary: {missing}")
    out = []
    for name in df.columns:
        source = F.col(name)
        target = spark_type_for(declared[name])
        if target == "string":
            out.append(source.cast("string").alias(name))
            continue
        cast = source.try_cast(target)
        bad = source.isNotNull() & cast.isNull()
        message = F.concat(F.lit(f"value of {name} is not {declared[name]}: "), source.cast("string"))
        out.append(F.when(bad, F.raise_error(message)).otherwise(cast).alias(name))
    return df.select(*out)
