"""One entry point per job: ``job(spark, source_dir) -> DataFrame``.

``source_dir`` holds the raw feed tables (``<source_dir>/<table>.parquet``). Jobs that store
tables write them under ``root``, by default one folder for each ``source_dir`` in the shared
checkpoint folder (see ``curated_root``), where a later run replaces them, also in another session.
The reference time of look-back reports is ``DEFAULT_AS_OF`` unless given.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from secrets import token_bytes

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cryoledger.plans import curate, inventory, lookup, merge, quality, releases, reports, reviews
from cryoledger.session import lasting_dir
from cryoledger.sources.deliveries import read_delivery
from cryoledger.sources.sinks import has_table, read_table, write_parts, write_table
from cryoledger.sources.tables import RAW_TABLES, read_raw

# Reference time of the look-back reports when none is given: after the last export.
DEFAULT_AS_OF = "2026-07-01 00:00:00"


def _raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_raw(spark, source_dir, name)


def identity_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return curate.build_identity(_raw(spark, source_dir, "id_feeds"))


def enrolment_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return curate.build_enrolment(_raw(spark, source_dir, "tracker_rows"), identity_of(spark, source_dir))


def aliquots_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return curate.build_aliquots(_raw(spark, source_dir, "aliquot_rows"), identity_of(spark, source_dir))


def draws_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return curate.build_draws(_raw(spark, source_dir, "draw_feeds"))


def _requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return _raw(spark, source_dir, "lookup_requests")


# ---------------------------------------------------------------------------- curation


def curated_root(spark: SparkSession, source_dir: str) -> str:
    """Where the curated tables of one source folder lie unless a job is given another root."""
    return f"{lasting_dir(spark)}/curated-{sha256(source_dir.rstrip('/').encode()).hexdigest()[:16]}"


def _replace(spark: SparkSession, source_dir: str, root: str | None, table: str, rows: DataFrame) -> DataFrame:
    """Write ``rows`` as the table's new version and return the stored table."""
    return spark.read.parquet(write_table(rows, root or curated_root(spark, source_dir), table, curate.LOOKUP_COLUMNS.get(table, ())))


def build_identity(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the stored identity table."""
    return _replace(spark, source_dir, root, "identity", identity_of(spark, source_dir))


def build_enrolment(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the stored enrolment table, ordered by first visit."""
    return _replace(spark, source_dir, root, "enrolment", enrolment_of(spark, source_dir).orderBy(F.col("initial_visit").asc_nulls_last())).orderBy(F.col("initial_visit").asc_nulls_last())


def build_aliquots(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the stored aliquot table."""
    return _replace(spark, source_dir, root, "aliquots", aliquots_of(spark, source_dir))


def build_draws(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the stored draws table."""
    return _replace(spark, source_dir, root, "draws", draws_of(spark, source_dir))


def _extract(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return curate.build_extract(
        _raw(spark, source_dir, f"extract_{name}"), _raw(spark, source_dir, "dictionary_entries"), name
    )


def build_extract_p(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the stored patient extract."""
    return _replace(spark, source_dir, root, "extract_p", _extract(spark, source_dir, "p"))


def build_extract_d(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the stored diagnosis extract."""
    return _replace(spark, source_dir, root, "extract_d", _extract(spark, source_dir, "d"))


def build_extract_v(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the stored visit extract."""
    return _replace(spark, source_dir, root, "extract_v", _extract(spark, source_dir, "v"))


def build_extract_s(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the stored specimen extract."""
    return _replace(spark, source_dir, root, "extract_s", _extract(spark, source_dir, "s"))


def dictionary_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    return curate.dictionary_schema(_raw(spark, source_dir, "dictionary_entries"))


def metastases_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return curate.build_metastases(_raw(spark, source_dir, "metastases_rows"))


def refresh_all(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the eight curated tables, replacing their previous versions, and report their row counts."""
    raw = {name: _raw(spark, source_dir, name) for name in RAW_TABLES}
    return curate.refresh(spark, raw, root or curated_root(spark, source_dir))


def refresh_changes(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the eight curated tables as one snapshot and report what changed since the one before."""
    raw = {name: _raw(spark, source_dir, name) for name in RAW_TABLES}
    return curate.refresh_with_changes(spark, raw, root or curated_root(spark, source_dir))


def refresh_from_files(spark: SparkSession, delivery: str, root: str | None = None) -> DataFrame:
    """Rebuild the eight curated tables from the files in ``delivery`` and report how well each column is filled."""
    root = root or curated_root(spark, delivery)
    return curate.filled_counts(spark, root, curate.refresh_tables(spark, read_delivery(spark, delivery), root))


def identity_upsert(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Merge the identity exports into the stored keyed identity table and return it."""
    return merge.upsert_identity(spark, root or curated_root(spark, source_dir), _raw(spark, source_dir, "id_feeds"))


# ---------------------------------------------------------------------------- lookups


def roster_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return lookup.roster_names(_raw(spark, source_dir, "rosters"))


def resolve_pids_by_mrn(spark: SparkSession, source_dir: str) -> DataFrame:
    return lookup.resolve_pids_by_mrn(_requests(spark, source_dir), identity_of(spark, source_dir))


def resolve_pids_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    return lookup.resolve_pids_by_name(_requests(spark, source_dir), identity_of(spark, source_dir))


def resolve_pids_by_name_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    return lookup.resolve_pids_by_name(
        _requests(spark, source_dir), identity_of(spark, source_dir), exact=True
    )


def aliquot_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return lookup.aliquot_detail(
        _requests(spark, source_dir), identity_of(spark, source_dir), _raw(spark, source_dir, "aliquot_rows")
    )


def aliquot_summary(spark: SparkSession, source_dir: str, available_only: bool = False) -> DataFrame:
    return lookup.aliquot_summary(
        _requests(spark, source_dir), identity_of(spark, source_dir), _raw(spark, source_dir, "aliquot_rows"), available_only
    )


def aliquot_summary_available(spark: SparkSession, source_dir: str) -> DataFrame:
    return aliquot_summary(spark, source_dir, available_only=True)


def aliquot_summary_all_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    return lookup.summarise_aliquots(_raw(spark, source_dir, "aliquot_rows"), identity_of(spark, source_dir))


def schedule_prep(spark: SparkSession, source_dir: str) -> DataFrame:
    return lookup.schedule_prep(
        _raw(spark, source_dir, "rosters"), enrolment_of(spark, source_dir), draws_of(spark, source_dir)
    )


def patient_visit_summary(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return lookup.patient_visit_summary(enrolment_of(spark, source_dir), draws_of(spark, source_dir), as_of)


def last_draw_by_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    return lookup.last_draw_by_patient(draws_of(spark, source_dir))


def recent_volume_by_patient(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return lookup.recent_volume_by_patient(draws_of(spark, source_dir), as_of)


def draw_inventory_by_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    return lookup.draw_inventory_by_patient(draws_of(spark, source_dir))


# ---------------------------------------------------------------------------- data quality


def unmatched_enrolment(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unmatched_enrolment(enrolment_of(spark, source_dir))


def unknown_code_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unknown_code_rows(enrolment_of(spark, source_dir))


def identity_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.identity_conflicts(identity_of(spark, source_dir))


def namesakes(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.namesakes(enrolment_of(spark, source_dir))


def linked_patient_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.linked_patient_groups(identity_of(spark, source_dir))


# ---------------------------------------------------------------------------- inventory


def aliquot_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.aliquot_status_summary(_raw(spark, source_dir, "aliquot_rows"))


def available_aliquots_by_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.available_aliquots_by_patient(_raw(spark, source_dir, "aliquot_rows"))


def draws_without_aliquots(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.draws_without_aliquots(draws_of(spark, source_dir), _raw(spark, source_dir, "aliquot_rows"))


def specimen_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.specimen_inventory(_raw(spark, source_dir, "aliquot_rows"), draws_of(spark, source_dir))


def box_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.box_occupancy(_raw(spark, source_dir, "aliquot_rows"))


# ---------------------------------------------------------------------------- reports


def accruals_by_disease(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.accruals(enrolment_of(spark, source_dir), "cancer_type")


def accruals_by_clinic(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.accruals(enrolment_of(spark, source_dir), "clinic")


def monthly_accruals_by_disease(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_accruals(enrolment_of(spark, source_dir), "cancer_type")


def monthly_accruals_by_clinic(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_accruals(enrolment_of(spark, source_dir), "clinic")


def recent_accruals_by_disease(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.recent_accruals(accruals_by_disease(spark, source_dir), as_of)


def recent_accruals_by_clinic(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.recent_accruals(accruals_by_clinic(spark, source_dir), as_of)


def recent_accruals_wide(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.recent_accruals_wide(recent_accruals_by_disease(spark, source_dir, as_of), "cancer_type")


def consent_status_by_clinic(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.consent_status_by_clinic(enrolment_of(spark, source_dir))


def monthly_draws_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_draws_by_type(draws_of(spark, source_dir))


def approx_distinct_patients_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_distinct_patients_by_month(draws_of(spark, source_dir))


def sample_curves_visit(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sample_curves_visit(draws_of(spark, source_dir), enrolment_of(spark, source_dir))


def sample_curves_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sample_curves_daily(draws_of(spark, source_dir), enrolment_of(spark, source_dir))


def first_sample_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.first_sample_curves(draws_of(spark, source_dir), enrolment_of(spark, source_dir))


def weekly_report(spark: SparkSession, source_dir: str, root: str | None = None, panels: Sequence[str] | None = None) -> DataFrame:
    """Rebuild the draws and enrolment tables (not identity), then write and return the weekly report.

    The report is stored in one part for each panel; with ``panels`` only these are replaced.
    """
    root = root or curated_root(spark, source_dir)
    draws = build_draws(spark, source_dir, root)
    enrolment = build_enrolment(spark, source_dir, root)
    write_parts(reports.weekly_report(enrolment, draws), root, "weekly_report", "panel", panels)
    return read_table(spark, root, "weekly_report")


# ---------------------------------------------------------------------------- reviews


def metastasis_by_disease(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.metastasis_by_disease(_raw(spark, source_dir, "metastases_rows"))


def extract_visit_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    entries = _raw(spark, source_dir, "dictionary_entries")
    blood_visits = curate.build_extract(_raw(spark, source_dir, "extract_v_blood"), entries, "v")
    return reviews.visit_timeline(_extract(spark, source_dir, "v"), blood_visits, draws_of(spark, source_dir))


def samples_without_consent(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.samples_without_consent(_raw(spark, source_dir, "aliquot_rows"), _raw(spark, source_dir, "tracker_rows"))


def peak_volume_by_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.peak_volume_by_patient(draws_of(spark, source_dir))


def freeze_delay_by_processor(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.freeze_delay_by_processor(_raw(spark, source_dir, "aliquot_rows"))


def annotated_specimens(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.annotated_specimens(
        draws_of(spark, source_dir),
        _extract(spark, source_dir, "p"),
        _extract(spark, source_dir, "d"),
        _raw(spark, source_dir, "metastases_rows"),
    )


def patient_timeline(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the curated tables that hold dated events and read the timeline from them."""
    return reviews.patient_timeline(
        build_enrolment(spark, source_dir, root),
        build_draws(spark, source_dir, root),
        build_extract_d(spark, source_dir, root),
        build_extract_v(spark, source_dir, root),
        _replace(spark, source_dir, root, "metastases", metastases_table(spark, source_dir)),
    )


def aliquot_requests_fulfilment(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the identity and aliquot tables and answer every request from them."""
    identity, aliquots = build_identity(spark, source_dir, root), build_aliquots(spark, source_dir, root)
    return reviews.requests_fulfilment(_requests(spark, source_dir), identity, aliquots)


def roster_name_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.roster_name_suggestions(_raw(spark, source_dir, "rosters"), _raw(spark, source_dir, "tracker_rows"))


# ---------------------------------------------------------------------------- releases


def freezer_repacking(spark: SparkSession, source_dir: str) -> DataFrame:
    return releases.freezer_repacking(_raw(spark, source_dir, "aliquot_rows"))


def serial_sample_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    return releases.serial_sample_sets(_raw(spark, source_dir, "aliquot_rows"))


def sample_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    return releases.sample_catalogue(
        _raw(spark, source_dir, "aliquot_rows"), _extract(spark, source_dir, "p"), _extract(spark, source_dir, "d")
    )


def matched_controls(spark: SparkSession, source_dir: str) -> DataFrame:
    return releases.matched_controls(
        _extract(spark, source_dir, "p"), _extract(spark, source_dir, "d"), _raw(spark, source_dir, "metastases_rows"), _raw(spark, source_dir, "aliquot_rows")
    )


def release_pick_list(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the identity and aliquot tables and serve every request from them."""
    identity, aliquots = build_identity(spark, source_dir, root), build_aliquots(spark, source_dir, root)
    return releases.release_pick_list(_requests(spark, source_dir), identity, aliquots)


def research_release(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    secret: bytes | None = None,
    diseases: Sequence[str] | None = None,
) -> DataFrame:
    """Write the specimen release, one part for each disease, and return it.

    With ``diseases`` only their parts are replaced. Which subject is which patient is stored apart, in
    ``<root>-keys``. So is the secret behind the ids where none is given: the first release draws one,
    and later ones use it again.
    """
    root = root or curated_root(spark, source_dir)
    keys = f"{root.rstrip('/')}-keys"
    if secret is None:
        if not has_table(spark, keys, "secret"):
            write_table(spark.createDataFrame([(bytearray(token_bytes(32)),)], "secret binary"), keys, "secret")
        secret = bytes(read_table(spark, keys, "secret").first()[0])
    rows = releases.research_release(
        annotated_specimens(spark, source_dir), _raw(spark, source_dir, "draw_feeds"), _extract(spark, source_dir, "p"), secret
    )
    write_parts(rows.select("subject", "pid", "disease").distinct(), keys, "subjects", "disease", diseases)
    write_parts(rows.drop("pid"), root, "research_release", "disease", diseases)
    return read_table(spark, root, "research_release")
