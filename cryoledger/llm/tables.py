"""Reading input tables and writing intermediate ones for the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from cryoledger.session import new_work_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The table ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder on shared storage and read back.

    The written table cuts the lineage: a lost executor costs no earlier work, rows stay as they
    were first computed, and Spark plans later joins with the table's true size.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_fold(key: str, modulus: int, remainder: int):
    """Whether the row's key falls into one of ``modulus`` folds, by the CRC-32 of its text."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % modulus == remainder, F.lit(False))


def schema_with(df: DataFrame, column: str, kind: str | DataType) -> StructType:
    """The schema of ``df`` with one more column at its end."""
    return StructType([*df.schema.fields]).add(column, kind)
