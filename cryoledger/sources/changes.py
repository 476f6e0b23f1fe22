"""Tables that streams keep current by adding only what changed.

Each micro-batch writes the new values of the keys it touched to a folder named by the batch, so the
work of a batch follows its own size and not that of the table. Readers take the latest row of each
key. A batch that runs again after a failure adds the same rows under the same number, which changes
nothing. From time to time the latest rows are gathered into a base table, which bounds what readers
have to go through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.sources.sinks import committed_children, has_table, read_table, write_table

_BATCH = "_batch"


def _folder(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}/changes"


def _all_rows(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """Every row since the base table was written, and the base, with their batch numbers."""
    base = read_table(spark, root, table) if has_table(spark, root, table) else None
    first = base.select(_BATCH).first() if base is not None else None
    newer = [f for f in committed_children(spark, _folder(root, table)) if first is None or int(f) > first[0]]
    if not newer:
        return base
    changes = spark.read.parquet(*[f"{_folder(root, table)}/{f}" for f in newer])
    return changes if base is None else base.unionByName(changes)


def latest_rows(spark: SparkSession, root: str, table: str, keys: Sequence[str]) -> DataFrame:
    """The current row of each key."""
    rows = _all_rows(spark, root, table)
    if rows is None:
        raise FileNotFoundError(f"no table {table!r} under {root}")
    values = [c for c in rows.columns if c not in (*keys, _BATCH)]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), _BATCH).alias("_latest"))
    return latest.select(*keys, "_latest.*")


def add_changes(batch: DataFrame, number: int, root: str, table: str, keys: Sequence[str], gather_every: int = 500) -> None:
    """Add the rows of micro-batch ``number``, which replace earlier rows with the same ``keys``.

    Every ``gather_every`` batches the latest rows are written out as the new base.
    """
    batch.withColumn(_BATCH, F.lit(number).cast("long")).write.mode("append").parquet(f"{_folder(root, table)}/{number:012d}")
    if number % gather_every == gather_every - 1:
        latest = latest_rows(batch.sparkSession, root, table, keys)
        write_table(latest.withColumn(_BATCH, F.lit(number).cast("long")), root, table)
