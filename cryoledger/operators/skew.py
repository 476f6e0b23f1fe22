"""Joins in which one key may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cryoledger.session import shared_dir


def spread_join(rows: DataFrame, other: DataFrame, on: str, spread_by: Sequence[str], shares: int = 8) -> DataFrame:
    """Inner join on ``on`` that deals the rows of each key to ``shares`` groups by ``spread_by``.

    ``other``, the smaller side, is repeated once for each share. No task has to take all rows of a key,
    whatever Spark does about skew at runtime.
    """
    share = F.pmod(F.xxhash64(*spread_by), F.lit(shares)).cast("int")
    repeated = other.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    return rows.withColumn("_share", share).join(repeated, [on, "_share"]).drop("_share")


def dealt_join(
    rows: DataFrame, other: DataFrame, on: str, spread_by: Sequence[str], sizes: DataFrame, task_rows: int = 5_000_000
) -> DataFrame:
    """Inner join on ``on`` whose result may be far larger than both sides, dealt to tasks by the size of the result.

    ``sizes`` says how many rows each key gives at most, as ``n``. A key that gives more than ``task_rows`` has its
    ``rows`` dealt to several tasks by ``spread_by``; only its rows of ``other`` are repeated. There are fewer such
    keys than tasks, so their list is short.
    """
    spark = rows.sparkSession
    total = sizes.agg(F.sum("n")).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // task_rows + 1)
    found = sizes.where(F.col("n") > task_rows).select(on, F.ceil(F.col("n") / task_rows).cast("int")).collect()
    large = F.broadcast(spark.createDataFrame(found, T.StructType([rows.schema[on], T.StructField("_shares", T.IntegerType())])))
    shares = F.coalesce("_shares", F.lit(1))
    dealt = rows.join(large, on, "left").withColumn("_share", F.pmod(F.xxhash64(*spread_by), shares).cast("int"))
    repeated = other.join(large, on, "left").withColumn("_share", F.explode(F.sequence(F.lit(0), shares - 1)))
    # Left to itself, Spark counts the bytes of both sides and joins them in very few tasks.
    deal = lambda side: side.drop("_shares").repartition(tasks, on, "_share")
    return deal(dealt).join(deal(repeated), [on, "_share"]).drop("_share")


def ordered_join(rows: DataFrame, other: DataFrame, on: str, time: str, task_rows: int = 5_000_000) -> DataFrame:
    """Inner join on ``on`` whose result is in order of ``on`` and the timestamp ``time``, nulls last.

    The result may be far larger than both sides, so only ``rows`` are sorted, and each then meets its rows of ``other``.
    Tasks follow one another in this order. A key's rows are dealt in shares of one day, so that each task gives
    ``task_rows`` rows at most, or those of a single share if these are more.
    """
    shared_dir(rows.sparkSession)
    other = other.checkpoint()
    rows = rows.withColumn("_share", F.coalesce(F.unix_date(F.to_date(time)), F.lit(2**31 - 1)))
    sizes = rows.groupBy(on, "_share").agg(F.count(F.lit(1)).alias("n")).join(other.groupBy(on).agg(F.count(F.lit(1)).alias("times")), on)
    # Each range of shares counts on from the sum of the ranges before it.
    sizes = sizes.select(on, "_share", (F.col("n") * F.col("times")).alias("n"))
    ranged = sizes.repartitionByRange(on, "_share").withColumn("_range", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("_range").agg(F.sum("n").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = totals.select("_range", before.alias("_before"))
    within = F.sum("n").over(Window.partitionBy("_range").orderBy(on, "_share")) - F.col("n")
    total = totals.agg(F.sum("n")).first()[0] or 1
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // task_rows + 1)
    task = F.floor((F.col("_before") + within) * tasks / total).cast("int").alias("_task")
    dealt = ranged.join(F.broadcast(starts), "_range").select(on, "_share", task)
    left = rows.join(dealt, [on, "_share"]).drop("_share").repartitionById(tasks, "_task")
    right = other.join(dealt.select(on, "_task").distinct(), on).repartitionById(tasks, "_task")
    # A merge join keeps the order of its left side. Spark leaves out a sort before a join unless what follows
    # the sort depends on it, as numbering does.
    left = left.sortWithinPartitions("_task", on, F.col(time).asc_nulls_last()).where(F.monotonically_increasing_id() >= 0)
    return left.join(right.hint("merge"), ["_task", on]).drop("_task")
