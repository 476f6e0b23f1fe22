"""Stored tables are replaced or merged by later runs, and files in other dialects read right."""

import pytest

from cryoledger import jobs
from cryoledger.operators import zero_filled_grid
from cryoledger.sources.sinks import committed_versions, has_table, read_table, table_folders


def test_a_second_run_replaces_or_merges(spark, sf001, scratch):
    rows = jobs.build_identity(spark, sf001, scratch).count()
    jobs.build_identity(spark, sf001, scratch)
    assert len(committed_versions(spark, f"{scratch}/identity")) == 2
    assert read_table(spark, scratch, "identity").count() == rows
    first = jobs.identity_upsert(spark, sf001, scratch)
    assert sorted(first.collect(), key=str) == sorted(jobs.identity_upsert(spark, sf001, scratch).collect(), key=str)


def test_weekly_report_leaves_identity_alone(spark, sf001, scratch):
    assert jobs.weekly_report(spark, sf001, scratch).count() > 0
    assert has_table(spark, scratch, "enrolment") and not has_table(spark, scratch, "identity")


def test_one_panel_is_replaced_alone(spark, sf001, scratch):
    rows = jobs.weekly_report(spark, sf001, scratch).collect()
    before = set(table_folders(spark, scratch, "weekly_report"))
    again = jobs.weekly_report(spark, sf001, scratch, panels=["samples_Renal"]).collect()
    assert sorted(again) == sorted(rows)
    assert len(before - set(table_folders(spark, scratch, "weekly_report"))) == 1


def test_grid_fills_null_and_many_series(spark):
    cells = spark.range(12_000).selectExpr("id % 2 as day", "nullif(id, 0) as series", "1L as n")
    grid = zero_filled_grid(cells, ["day"], ["series"], "n")
    assert grid.count() == 24_000
    assert sorted(r.n for r in grid.where("series is null").collect()) == [0, 1]
