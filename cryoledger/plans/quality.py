"""Data-quality reports for staff: unmatched rows, unknown codes, identity conflicts, namesakes
and linked study ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cryoledger import codebooks as cb
from cryoledger.operators.components import connected_components


def unmatched_enrolment(enrolment: DataFrame) -> DataFrame:
    """Enrolment rows without an MRN, which lookups by MRN or name cannot reach."""
    return enrolment.where(F.col("mrn").isNull()).select(
        "pid", "first_name", "last_name", "clinic", "initial_visit", "cancer_type"
    )


def code_labels(oncologists: Sequence[str] = cb.DEFAULT_ONCOLOGISTS) -> dict[str, tuple[str, ...]]:
    """Labels each decoded tracker column may hold."""
    return {
        "cancer_type": tuple(cb.CANCER_TYPE.values()),
        "consent_biobank": tuple(cb.CONSENT_BIOBANK.values()),
        "consent_blood": tuple(cb.CONSENT_BLOOD.values()),
        "oncologist": tuple(oncologists),
    }


def unknown_code_rows(enrolment: DataFrame, oncologists: Sequence[str] = cb.DEFAULT_ONCOLOGISTS) -> DataFrame:
    """One row per enrolment row and coded column whose value has no label."""
    labels = code_labels(oncologists)
    cells = F.inline(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("code")) for c in labels])
    )
    known = None
    for column, values in labels.items():
        test = F.col("column_name") == F.lit(column)
        known = (
            F.when(test, F.col("code").isin(*values))
            if known is None
            else known.when(test, F.col("code").isin(*values))
        )
    return (
        enrolment.select("pid", "clinic", cells)
        .where(F.col("code").isNotNull() & ~known)
        .select("pid", "clinic", "column_name", "code")
    )


def identity_conflicts(identity: DataFrame) -> DataFrame:
    """Pids whose identity rows disagree on MRN, name or disease feed."""
    per_pid = identity.where(F.col("pid").isNotNull()).groupBy("pid").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("mrn").alias("n_mrn"),
        F.countDistinct("first_name", "last_name").alias("n_names"),
        F.countDistinct("db").alias("n_db"),
    )
    return per_pid.where((F.col("n_mrn") > 1) | (F.col("n_names") > 1) | (F.col("n_db") > 1))


def namesakes(enrolment: DataFrame) -> DataFrame:
    """Exact name pairs held by enrolment rows of at least two distinct pids."""
    return (
        enrolment.where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
        .groupBy("first_name", "last_name")
        .agg(F.countDistinct("pid").alias("n_pids"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_pids") >= 2)
    )


def linked_patient_groups(identity: DataFrame) -> DataFrame:
    """Every identity pid with its group (smallest pid sharing an MRN chain) and group size."""
    groups = connected_components(
        identity.select("pid"), identity.select("pid", "mrn"), node="pid", key="mrn"
    ).withColumnRenamed("component", "group_id")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_pids"))
    return groups.join(sizes, "group_id").select("pid", "group_id", "n_pids")
