"""Quick lookups of a few patients in the stored tables.

The ids are few, so they go into the scan itself: Parquet's statistics and Bloom filters then pass over
all row groups that can't hold them. Long lists belong in a table of requests, which
``cryoledger.plans.lookup`` answers with joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.plans.lookup import SUMMARY_KEYS
from cryoledger.sources.sinks import read_table

MOST_IDS = 200


def any_of(column: str, values: Sequence) -> Column:
    """Whether ``column`` is one of ``values``, as single comparisons.

    Spark hands a longer list of values to Parquet only as a range, which Bloom filters can't use.
    """
    values = list(dict.fromkeys(values))
    if len(values) > MOST_IDS:
        raise ValueError(f"at most {MOST_IDS} ids can be looked up at once; use a table of requests")
    return reduce(or_, [F.col(column) == F.lit(v) for v in values], F.lit(False))


def find_pids(spark: SparkSession, root: str, ids: Sequence, by: str = "pid") -> list[int]:
    """The patient ids behind ``ids``, which are patient ids or, with ``by="mrn"``, record numbers."""
    if by == "pid":
        return [int(i) for i in ids]
    if by != "mrn":
        raise ValueError(f"unknown kind of id {by!r}")
    rows = read_table(spark, root, "identity").where(any_of("mrn", [str(i) for i in ids]) & F.col("pid").isNotNull())
    return [r.pid for r in rows.select("pid").distinct().collect()]


def find_aliquots(spark: SparkSession, root: str, ids: Sequence, by: str = "pid") -> DataFrame:
    """All stored aliquots of a few patients, ordered by patient and collection date."""
    held = read_table(spark, root, "aliquots").where(any_of("pid", find_pids(spark, root, ids, by)))
    return held.orderBy("pid", F.col("collection_date").asc_nulls_last())


def count_aliquots(spark: SparkSession, root: str, ids: Sequence, by: str = "pid") -> DataFrame:
    """The number of a few patients' aliquots per specimen, collection date and processing type."""
    held = find_aliquots(spark, root, ids, by).dropna(subset=list(SUMMARY_KEYS))
    return held.groupBy(*SUMMARY_KEYS).agg(F.count(F.lit(1)).alias("aliquot_count"))
