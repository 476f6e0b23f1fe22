"""Hand-worked reviews. All patients, names, dates and times are made up for the tests."""

import datetime as dt

from cryoledger.plans import reviews

D = dt.datetime


def test_names_one_character_apart_are_suggested(spark):
    rosters = spark.createDataFrame(
        [(1, "A", dt.date(2020, 1, 1), "Ann Lee\nAnn  LEA\nBo Poé\nX\n\nAn Lee\nBob Lee")],
        "roster_id long, clinic string, clinic_date date, names_raw string",
    )
    tracker = spark.createDataFrame(
        [(1, "Ann", "Lee"), (1, "Ann", "Lee"), (2, "Bo", "Poe"), (3, "ann", "lee "), (None, "Bob", "Lee"), (4, "Cy", None)],
        "pid long, first_name string, last_name string",
    )
    rows = reviews.roster_name_suggestions(rosters, tracker).collect()
    assert sorted((r.line_no, r.pid, r.name, r.distance) for r in rows) == [
        (1, 1, "ann lee", 1), (1, 3, "ann lee", 1), (2, 2, "bo poe", 1), (5, 1, "ann lee", 1), (5, 3, "ann lee", 1),
    ]


def test_peak_volume_spans_both_ends(spark):
    days = [("S1", D(2020, 1, 1, 23)), ("S1", D(2020, 1, 1, 23)), ("S2", D(2020, 2, 26, 1)), ("S3", D(2020, 2, 27)), ("S4", D(2020, 6, 1))]
    draws = spark.createDataFrame([(1, s, at, 10.0) for s, at in days], "pid long, specimen_id string, collection_date timestamp_ntz, volume_drawn double")
    assert [tuple(r) for r in reviews.peak_volume_by_patient(draws).collect()] == [(1, 20.0, dt.date(2020, 2, 26))]


def test_freezing_after_midnight_is_on_the_next_day(spark):
    rows = [("B", 1, "23:50", "00:10"), ("B", 1, "23:50", "00:10"), ("B", 2, "09:00", "09:00"), ("B", 3, "09:00", None)]
    aliquots = spark.createDataFrame(
        [(*r, "Plasma", None) for r in rows],
        "box string, position long, draw_time string, freeze_time string, processing_type string, processor string",
    )
    assert [tuple(r) for r in reviews.freeze_delay_by_processor(aliquots).collect()] == [("Plasma", None, 2, 10.0, 20)]
