"""Stored tables: published in one step, kept between sessions, replaced part by part."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

from cryoledger import jobs
from cryoledger.plans import curate
from cryoledger.sources.sinks import (
    TableChanged,
    has_table,
    publish,
    read_table,
    snapshots,
    stage_table,
    table_folders,
    write_parts,
    write_table,
)


def _numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "x long")


def test_tables_appear_together(spark, scratch):
    write_table(_numbers(spark, 1), scratch, "a")
    staged = {name: stage_table(_numbers(spark, 2, 3), scratch, name) for name in "ab"}
    assert read_table(spark, scratch, "a").count() == 1 and not has_table(spark, scratch, "b")
    number = publish(spark, scratch, staged)
    assert [read_table(spark, scratch, name).count() for name in "ab"] == [2, 2]
    assert read_table(spark, scratch, "a", number - 1).count() == 1


def test_a_stopped_refresh_leaves_the_old_tables(spark, sf001, scratch, monkeypatch):
    jobs.refresh_all(spark, sf001, scratch)
    before = {name: table_folders(spark, scratch, name) for name in curate.CURATED_TABLES}
    monkeypatch.setattr(curate, "build_draws", lambda rows: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        jobs.refresh_all(spark, sf001, scratch)
    assert {name: table_folders(spark, scratch, name) for name in curate.CURATED_TABLES} == before
    monkeypatch.undo()
    again = jobs.refresh_changes(spark, sf001, scratch).collect()
    assert len(again) == 8 and all(r.rows_added == r.rows_removed == 0 < r.rows_after for r in again)


def test_numbers_taken_by_another_writer(spark, scratch, monkeypatch):
    write_table(_numbers(spark, 1), scratch, "a")
    write_table(_numbers(spark, 1), scratch, "b")
    with pytest.raises(TableChanged):
        write_table(_numbers(spark, 2), scratch, "b", read_at=1)
    write_table(_numbers(spark, 2), scratch, "a", read_at=1)
    from cryoledger.sources import sinks

    seen = [[1], snapshots(spark, scratch)]  # the first look misses what another writer has just published
    monkeypatch.setattr(sinks, "snapshots", lambda *_: seen.pop(0))
    assert publish(spark, scratch, {"c": {"": "c/x"}}) == 4
    monkeypatch.undo()
    assert read_table(spark, scratch, "b").first().x == 1 and has_table(spark, scratch, "c")


def test_one_part_is_replaced_alone(spark, scratch):
    rows = spark.createDataFrame([("Renal", 1), ("Bladder", 2), ("a/b %", 3)], "disease string, n long")
    write_parts(rows, scratch, "report", "disease")
    others = set(table_folders(spark, scratch, "report"))
    write_parts(rows.withColumn("n", rows.n * 10), scratch, "report", "disease", only=["Renal"])
    assert len(others & set(table_folders(spark, scratch, "report"))) == 2
    assert sorted(map(tuple, read_table(spark, scratch, "report").collect())) == [("Bladder", 2), ("Renal", 10), ("a/b %", 3)]
    write_parts(rows.limit(0), scratch, "report", "disease", only=["a/b %"])
    assert read_table(spark, scratch, "report").count() == 2
    write_parts(rows.limit(0), scratch, "report", "disease")
    assert read_table(spark, scratch, "report").count() == 0


def test_changes_count_repeated_rows(spark):
    rows = lambda *r: spark.createDataFrame(r, "x long, y string")
    before, after = rows((1, None), (1, None), (2, "a")), rows(*[(1, None)] * 5, (2, "b"))
    assert curate.table_changes(before, after) == (3, 6, 4, 1)
    assert curate.table_changes(None, after) == (0, 6, 6, 0)


def test_a_later_session_replaces_and_merges(sf001, scratch):
    code = f"""
from pyspark.sql import SparkSession
from cryoledger import jobs
from cryoledger.session import RECOMMENDED_CONF
from cryoledger.sources.sinks import snapshots
spark = SparkSession.builder.master("local[2]").config(map=RECOMMENDED_CONF | {{"spark.checkpoint.dir": {scratch!r}}}).getOrCreate()
spark.sparkContext.setLogLevel("OFF")
print("found", jobs.build_identity(spark, {sf001!r}).count(), jobs.identity_upsert(spark, {sf001!r}).count(),
      len(snapshots(spark, jobs.curated_root(spark, {sf001!r}))))
"""
    run = lambda: subprocess.run(
        [sys.executable, "-c", code], capture_output=True, text=True, check=True, env=os.environ | {"PYTHONPATH": str(Path(__file__).parents[1])}
    ).stdout.split()[-3:]
    first, second = run(), run()
    assert first[:2] == second[:2] and (first[2], second[2]) == ("2", "4")
