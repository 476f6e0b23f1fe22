"""Code books of the clinic tracker and the blood-draw feeds.

These are site configuration: the jobs take them as parameters and these are only the defaults.
"""

from __future__ import annotations

# Disease database of each identity, draw and metastasis feed, by feed code.
DISEASE_BY_FEED = {"p": "Prostate", "r": "Renal", "b": "Bladder", "t": "Testicular"}

# Diseases that get their own sample panel in the weekly report, in report order.
REPORT_DISEASES = ("Prostate", "Renal", "Bladder", "Testicular")

# Tracker code books: numeric code -> label.
CANCER_TYPE = {0: "Control", 1: "Prostate", 2: "Renal", 3: "Bladder", 4: "Testicular"}
CONSENT_BIOBANK = {0: "No", 1: "Yes", 2: "Re-Approach", 3: "No_SeeComment"}
CONSENT_BLOOD = {0: "No", 1: "Yes"}

# Oncologist codes 1 to 4; the labels are supplied by the site, these are placeholders.
DEFAULT_ONCOLOGISTS = ("OncA", "OncB", "OncC", "OncD")

CONTROL = "Control"
CONSENTED = "Yes"
NOT_FOUND = "NotFoundInCRT"

# Sample-type spellings merged into one name (exact, case-sensitive text).
SAMPLE_SYNONYMS = {
    "PBMC/DNA": "PBMC",
    "PBMCs": "PBMC",
    "PAXgene": "PAX",
    "RNA (Tempus or PAXgene)": "PAX",
}

# Millilitres of blood drawn for one sample of each normalised type.
VOLUME_ML = {
    "Plasma": 10.0,
    "Serum": 6.0,
    "Whole Blood (for DNA)": 0.0,
    "PAX": 2.5,
    "PBMC": 42.0,
}

# The five blood sample types counted in visit preparation, with their output column names.
INVENTORY_TYPES = (
    ("n_whole_blood", "Whole Blood (for DNA)"),
    ("n_plasma", "Plasma"),
    ("n_serum", "Serum"),
    ("n_pax", "PAX"),
    ("n_pbmc", "PBMC"),
)

# Sample types that are processed into aliquots, so every such draw should reach the freezer.
PROCESSED_TYPES = ("Plasma", "Serum", "PBMC", "Urine", "Buffy Coat")

# Text marking an aliquot as unavailable (case-sensitive substring of the status note).
UNAVAILABLE_MARK = "Not Available"

# Look-back windows in days.
VOLUME_LOOKBACK_DAYS = 56
RECENT_ACCRUAL_DAYS = 200


def oncologist_codes(labels=DEFAULT_ONCOLOGISTS) -> dict[int, str]:
    """Oncologist code book from the site's four labels, codes 1 to 4."""
    labels = tuple(labels)
    if len(labels) != 4:
        raise ValueError(f"expected four oncologist labels, got {len(labels)}")
    return {i + 1: label for i, label in enumerate(labels)}
