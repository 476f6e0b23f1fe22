"""A hand-worked case. All people, ids and dates are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cryoledger.operators import dealt_join
from cryoledger.plans import curate, reports

D = dt.datetime
AS_OF = "2020-03-01 12:00:00"


@pytest.fixture(scope="module")
def case(spark):
    id_feeds = spark.createDataFrame(
        [
            (1, "00101", "Ann", "Lee", "p", D(2020, 1, 1)),
            (2, "00102", "Bo", "Van Dam", "r", D(2020, 1, 1)),
            (3, "00103", "Ann", "Van Dam", "b", D(2020, 1, 1)),
        ],
        "pid long, mrn string, first_name string, last_name string, feed string, exported_at timestamp_ntz",
    )
    tracker = spark.createDataFrame(
        [
            (1, "Ann", "Lee", D(2019, 7, 10), 1.0, 1.0, 1.0, None, 1.0, "s1", "ClinicA"),
            (2, "Bo", "Van Dam", D(2019, 9, 5), 2.0, 1.0, 1.0, None, 2.0, "s1", "ClinicB"),
            (3, "Ann", "Van Dam", D(2019, 9, 20), 3.0, 2.0, 1.0, None, 3.0, "s2", "ClinicB"),
            (4, "Cy", "Poe", D(2019, 9, 25), 0.0, 1.0, 0.0, None, 4.0, "s2", "ClinicC"),
        ],
        "pid long, first_name string, last_name string, initial_visit timestamp_ntz, cancer_type double, "
        "consent_biobank double, consent_blood double, most_recent_blood timestamp_ntz, oncologist double, "
        "consented_by string, sheet string",
    )
    draw_feeds = spark.createDataFrame(
        [
            (1, "V1", "S1", "2020-01-04", "Plasma"),
            (1, "V2", "S2", "2020-01-05", "PBMCs"),
            (1, "V2", "S3", "1/5/2020", "PBMC/DNA"),
            (1, "V3", "S4", "2020-02-10 00:00:00", "Plasma"),
            (2, "V4", "S5", "2020-02-10", "Urine"),
            (2, "V5", "S6", None, "Serum"),
            (4, "V6", "S7", "2020-02-20", "PAXgene"),
        ],
        "pid long, vid string, spid string, collection_date string, proc_type string",
    ).withColumn("feed", F.lit("p")).withColumn("exported_at", F.lit(D(2020, 3, 1)).cast("timestamp_ntz"))
    aliquot_rows = spark.createDataFrame(
        [
            (1, "S1", "Prostate", D(2020, 1, 4), "Plasma", 1.0, "09:00", "10:00", 1, "Box 1", "t", None, None),
            (1, "S1", "Prostate", D(2020, 1, 4), "Plasma", 1.0, "09:00", "10:00", 2, "Box 1", "t", None, "Not Available - shipped"),
            (1, "S1", "Prostate", D(2020, 1, 4), "Plasma", 1.0, "09:00", "10:00", 3, "Box 1", "t", None, "not available"),
            (4, "S7", "Control", D(2020, 2, 20), "PAX", 1.0, "09:00", "10:00", 4, "Box 1", "t", None, None),
        ],
        "pid long, specimen_id string, disease_db string, collection_date timestamp_ntz, processing_type string, "
        "volume_ml double, draw_time string, freeze_time string, position long, box string, processor string, "
        "comment string, status string",
    )
    identity = curate.build_identity(id_feeds)
    enrolment = curate.build_enrolment(tracker, identity)
    return {
        "identity": identity,
        "enrolment": enrolment,
        "draws": curate.build_draws(draw_feeds),
        "aliquots": aliquot_rows,
        "names": spark.createDataFrame(
            [(1, D(2020, 1, 1), "Names", v) for v in ["Ann Lee", "Bo Van Dam", "Zed"]],
            "request_id long, requested_at timestamp_ntz, kind string, value string",
        ),
        "pids": spark.createDataFrame(
            [(7, D(2020, 1, 1), "PID", v) for v in ["1", "4", "4"]],
            "request_id long, requested_at timestamp_ntz, kind string, value string",
        ),
        "roster": spark.createDataFrame(
            [(1, "ClinicA", dt.date(2020, 3, 1), "Ann Lee\nBo Van Dam\nZed")],
            "roster_id long, clinic string, clinic_date date, names_raw string",
        ),
    }


def test_join_is_dealt_by_the_size_of_its_result(spark):
    """Made-up rows: 200 of key 0 meet 300 others, so 60,000 rows come from a few kilobytes."""
    rows = spark.range(210).selectExpr("if(id < 200, 0, id) as pid", "id as specimen")
    other = spark.range(305).selectExpr("if(id < 300, 0, id - 100) as pid", "id as request")
    sizes = spark.createDataFrame([(0, 60_000), (200, 1), (204, 1)], "pid long, n long")
    found = dealt_join(rows, other, "pid", ["specimen"], sizes, task_rows=3000)
    tasks = found.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 60_005 and max(r["count"] for r in tasks) < 20_000
    assert found.distinct().count() == 60_005


def test_accruals_and_recent_window(case):
    curve = reports.accruals(case["enrolment"], "cancer_type")
    got = {(r.cancer_type, r.month): r.accruals for r in curve.collect()}
    m7, m9 = dt.date(2019, 7, 31), dt.date(2019, 9, 30)
    assert got == {
        ("Control", m7): 0, ("Prostate", m7): 1, ("Renal", m7): 0,
        ("Control", m9): 1, ("Prostate", m9): 1, ("Renal", m9): 1,
    }
    recent = reports.recent_accruals(curve, AS_OF).collect()
    assert sorted((r.cancer_type, r.month, r.accruals) for r in recent) == [
        ("Control", m9, 1), ("Prostate", m9, 1), ("Renal", m9, 1)
    ]


def _series(df):
    out = {}
    for r in df.orderBy("day").collect():
        out.setdefault((r.cancer_type, r.proc_type), []).append(r.samples)
    return out


def test_sample_curves_by_day(case):
    daily = _series(reports.sample_curves_daily(case["draws"], case["enrolment"]))
    assert daily == {
        ("Prostate", "Plasma"): [1, 1, 2, 2],
        ("Prostate", "PBMC"): [0, 1, 1, 1],
        ("Renal", "Urine"): [0, 0, 1, 1],
    }
    first = _series(reports.first_sample_curves(case["draws"], case["enrolment"]))
    assert first[("Prostate", "Plasma")] == [1, 1, 1, 1]
    assert first[("Prostate", "PBMC")] == [0, 1, 1, 1]
    assert first[("Renal", "Urine")] == [0, 0, 1, 1]


def test_sample_curves_by_visit(case):
    got = {}
    for r in reports.sample_curves_visit(case["draws"], case["enrolment"]).orderBy("collection_date", "pid").collect():
        got.setdefault((r.cancer_type, r.proc_type), []).append((r.collection_date.day, r.pid, r.samples))
    assert got == {
        ("Prostate", "Plasma"): [(4, 1, 1), (5, 1, 1), (10, 1, 2), (10, 2, 2), (20, 4, 2)],
        ("Prostate", "PBMC"): [(4, 1, 0), (5, 1, 1), (10, 1, 1), (10, 2, 1), (20, 4, 1)],
        ("Renal", "Urine"): [(4, 1, 0), (5, 1, 0), (10, 1, 0), (10, 2, 1), (20, 4, 1)],
    }
