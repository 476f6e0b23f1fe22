"""Cumulative enrolment (accrual) and sample-collection reports.

Every report first reduces a large table to counts per (series, period) with a partial
(map-side) aggregation, so only small per-period counts cross the network. The zero-filled grid
and the running totals then work on that small table, with windows partitioned by series.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cryoledger import codebooks as cb
from cryoledger.functions import as_of_timestamp, month_end
from cryoledger.operators import running_total, zero_filled_grid

# ---------------------------------------------------------------------------- accruals


def consented(enrolment: DataFrame, by: str) -> DataFrame:
    """Enrolment rows counted as accruals: biobank consent exactly Yes, dated, category set."""
    kept = enrolment.where(
        (F.col("consent_biobank") == F.lit(cb.CONSENTED)) & F.col("initial_visit").isNotNull()
    )
    if by == "cancer_type":
        kept = kept.where(F.col("cancer_type").isNotNull())
    return kept


def monthly_accruals(enrolment: DataFrame, by: str) -> DataFrame:
    """New consented enrolments per category (``by``) and month end; observed cells only.

    Rows are counted, not patients: identity fan-out, tracker repeats and a patient in two
    clinic sheets all count.
    """
    return (
        consented(enrolment, by)
        .groupBy(F.col(by), month_end(F.col("initial_visit")).alias("month"))
        .agg(F.count(F.lit(1)).alias("accruals"))
    )


def accruals(enrolment: DataFrame, by: str) -> DataFrame:
    """Cumulative consented enrolments per category and month over all history.

    Months are those with any accrual; every category gets a value at every such month, 0
    before its first accrual.
    """
    monthly = monthly_accruals(enrolment, by)
    grid = zero_filled_grid(monthly, ["month"], [by], "accruals")
    curve = running_total(grid, [by], ["month"], "accruals", "cumulative")
    return curve.select(by, "month", F.col("cumulative").cast("bigint").alias("accruals"))


def recent_accruals(
    curve: DataFrame, as_of: str | dt.datetime, days: int = cb.RECENT_ACCRUAL_DAYS
) -> DataFrame:
    """Rows of an accrual curve whose month end (at midnight) is after ``as_of - days``.

    The values keep all earlier history; months after ``as_of`` stay.
    """
    start = as_of_timestamp(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    return curve.where(F.col("month").cast("timestamp_ntz") > start)


def recent_accruals_wide(recent: DataFrame, by: str) -> DataFrame:
    """One row per category and one column per month end (``yyyy-MM-dd``), as the meeting
    table shows it. The month columns are the recent months, a calendar-bounded set."""
    labelled = recent.withColumn("month_label", F.date_format("month", "yyyy-MM-dd"))
    return labelled.groupBy(by).pivot("month_label").agg(F.first("accruals"))


def consent_status_by_clinic(enrolment: DataFrame) -> DataFrame:
    """Enrolment rows and distinct patients per clinic and biobank consent value."""
    return enrolment.groupBy("clinic", "consent_biobank").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("pid").alias("n_pids")
    )


# ---------------------------------------------------------------------------- draws


def monthly_draws_by_type(draws: DataFrame) -> DataFrame:
    """Draws and volume drawn per month end and sample type (exact text)."""
    return (
        draws.where(F.col("proc_type").isNotNull())
        .groupBy(month_end(F.col("collection_date")).alias("month"), "proc_type")
        .agg(F.count(F.lit(1)).alias("n_draws"), F.sum("volume_drawn").alias("volume_ml"))
    )


def approx_distinct_patients_by_month(draws: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct patients per month end and sample type (Apache DataSketches HLL).

    Each task builds one sketch per group and sketches are merged after the shuffle, so the
    cost per group is bounded (about 2^lg_k registers) whatever the number of patients. Small
    groups stay in the sketch's exact coupon mode; large ones have a relative standard error
    of about 0.8% at ``lg_k`` 14, well inside 5%.
    """
    return (
        draws.where(F.col("proc_type").isNotNull())
        .groupBy(month_end(F.col("collection_date")).alias("month"), "proc_type")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("pid", lg_k)).cast("double").alias("n_patients"))
    )


# ---------------------------------------------------------------------------- sample curves


def samples(draws: DataFrame, enrolment: DataFrame) -> DataFrame:
    """Distinct samples ``(cancer_type, collection_date, pid, proc_type)``, none null.

    A draw takes the cancer type of every enrolment row of its pid (a pid without one is
    dropped). Only distinct (pid, cancer_type) pairs join, so repeated enrolment rows cannot
    multiply the draws.
    """
    types = enrolment.where(F.col("cancer_type").isNotNull()).select("pid", "cancer_type").distinct()
    dated = draws.where(F.col("proc_type").isNotNull()).select("pid", "collection_date", "proc_type")
    return dated.join(types, "pid").select("cancer_type", "collection_date", "pid", "proc_type").distinct()


def daily_sample_counts(kept: DataFrame) -> DataFrame:
    """Samples per (cancer_type, proc_type) series and calendar day."""
    return kept.groupBy(
        "cancer_type", "proc_type", F.to_date("collection_date").alias("day")
    ).agg(F.count(F.lit(1)).alias("samples"))


def curves_from_daily(daily: DataFrame) -> DataFrame:
    """Running sample counts per series on every day of ``daily`` (controls included in the
    days, then the control series dropped)."""
    grid = zero_filled_grid(daily, ["day"], ["cancer_type", "proc_type"], "samples")
    curve = running_total(grid, ["cancer_type", "proc_type"], ["day"], "samples", "cumulative")
    return curve.where(F.col("cancer_type") != F.lit(cb.CONTROL)).select(
        "cancer_type", "proc_type", "day", F.col("cumulative").cast("bigint").alias("samples")
    )


def _daily_curves(kept: DataFrame) -> DataFrame:
    """Running sample counts per (cancer_type, proc_type) series on every sample day."""
    return curves_from_daily(daily_sample_counts(kept))


def sample_curves_daily(draws: DataFrame, enrolment: DataFrame) -> DataFrame:
    """Cumulative distinct samples per cancer type and sample type at the end of each day.

    A patient counts again on each new collection date.
    """
    return _daily_curves(samples(draws, enrolment))


def first_samples(draws: DataFrame, enrolment: DataFrame) -> DataFrame:
    """One sample per (pid, proc_type): the smallest cancer type (as text), then the earliest
    date. A single aggregation by (pid, proc_type); no pair of samples is ever formed."""
    first = samples(draws, enrolment).groupBy("pid", "proc_type").agg(
        F.min(F.struct("cancer_type", "collection_date")).alias("first")
    )
    return first.select(
        F.col("first.cancer_type").alias("cancer_type"),
        F.col("first.collection_date").alias("collection_date"),
        "pid",
        "proc_type",
    )


def first_sample_curves(draws: DataFrame, enrolment: DataFrame) -> DataFrame:
    """Cumulative unique samples: each patient once per sample type, at its first collection."""
    return _daily_curves(first_samples(draws, enrolment))


def sample_curves_visit(draws: DataFrame, enrolment: DataFrame) -> DataFrame:
    """Cumulative distinct samples per series at every visit point ``(collection_date, pid)``.

    Points come from all samples, controls included; each series has a value at every point.
    Points are cut into blocks of their order. A block starts from what each series had before it
    and counts on alone, so no task holds a whole series and the long result is never shuffled.
    """
    series = ["cancer_type", "proc_type"]
    points = samples(draws, enrolment).groupBy("collection_date", "pid").agg(F.collect_set(F.struct(*series)).alias("own"))
    # The checkpoint keeps each point in its block if a task runs again.
    points = points.repartitionByRange("collection_date", "pid").withColumn("block", F.spark_partition_id()).checkpoint()
    counts = points.select("block", F.inline("own")).groupBy("block", *series).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(*series).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        zero_filled_grid(counts, ["block"], series, "n")
        .where(F.col("cancer_type") != F.lit(cb.CONTROL))
        .select("block", *series, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )
    in_block = Window.partitionBy("block", *series).orderBy("collection_date", "pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    here = F.array_contains("own", F.struct(*series)).cast("bigint")
    return points.repartition("block").join(starts, "block").select(
        *series, "collection_date", "pid", (F.col("before") + F.sum(here).over(in_block)).alias("samples")
    )


# ---------------------------------------------------------------------------- weekly report


def weekly_report(
    enrolment: DataFrame,
    draws: DataFrame,
    diseases: Sequence[str] = cb.REPORT_DISEASES,
) -> DataFrame:
    """The weekly meeting figures as one long table ``(panel, series, period, value)``.

    Panels: accruals by disease, accruals by clinic, and the daily sample curve of each report
    disease (series = sample type). Undecoded cancer codes stay in the disease accrual panel but
    get no sample panel.
    """
    by_disease = accruals(enrolment, "cancer_type").select(
        F.lit("accruals_by_disease").alias("panel"),
        F.col("cancer_type").alias("series"),
        F.col("month").alias("period"),
        F.col("accruals").alias("value"),
    )
    by_clinic = accruals(enrolment, "clinic").select(
        F.lit("accruals_by_clinic").alias("panel"),
        F.col("clinic").alias("series"),
        F.col("month").alias("period"),
        F.col("accruals").alias("value"),
    )
    curves = sample_curves_daily(draws, enrolment).where(F.col("cancer_type").isin(*diseases))
    sample_panels = curves.select(
        F.concat(F.lit("samples_"), F.col("cancer_type")).alias("panel"),
        F.col("proc_type").alias("series"),
        F.col("day").alias("period"),
        F.col("samples").alias("value"),
    )
    return by_disease.unionByName(by_clinic).unionByName(sample_panels)
