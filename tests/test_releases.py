"""Releases to researchers, and quick lookups in the stored tables. All patients are made up."""

import datetime as dt
import hashlib
import hmac
import os
import re
from collections import defaultdict

import pytest

from cryoledger import jobs
from cryoledger.plans.stored_lookup import any_of, count_aliquots, find_aliquots
from cryoledger.sources.sinks import read_table, table_folders, write_table

SECRET = b"made up for this test"


@pytest.fixture()
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def test_release_identifies_nobody(spark, sf01, scratch):
    rows = jobs.research_release(spark, sf01, f"{scratch}/out", SECRET).collect()
    assert rows and rows[0].__fields__ == ["subject", "sample", "disease", "sex", "born", "stage", "proc_type", "day"]
    groups = defaultdict(set)
    for r in rows:
        groups[r.disease, r.sex, r.born, r.stage].add(r.subject)
    assert min(map(len, groups.values())) >= 5 and min(r.day for r in rows) == 0
    known = {r.subject: r.pid for r in read_table(spark, f"{scratch}/out-keys", "subjects").collect()}
    assert {r.subject for r in rows} == set(known)
    assert all(s == hmac.new(SECRET, f"subject:{pid}".encode(), hashlib.sha256).hexdigest() for s, pid in known.items())
    specimens = {r.specimen_id: r for r in jobs.annotated_specimens(spark, sf01).collect()}
    sample = {hmac.new(SECRET, f"sample:{i}".encode(), hashlib.sha256).hexdigest(): r for i, r in specimens.items()}
    assert all((sample[r.sample].proc_type, sample[r.sample].pid) == (r.proc_type, known[r.subject]) for r in rows)


def test_one_disease_is_released_again(spark, sf01, scratch):
    first = jobs.research_release(spark, sf01, f"{scratch}/out").collect()
    folders = set(table_folders(spark, f"{scratch}/out", "research_release"))
    again = jobs.research_release(spark, sf01, f"{scratch}/out", diseases=[first[0].disease]).collect()
    assert sorted(again, key=str) == sorted(first, key=str)  # the same secret is used again
    assert len(folders - set(table_folders(spark, f"{scratch}/out", "research_release"))) == 1


def _rows_scanned(df) -> int:
    """Rows that the scan of a filtered table had to read."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


@pytest.fixture()
def small_row_groups(spark):
    spark.conf.set("parquet.block.size", "30000")
    yield
    spark.conf.unset("parquet.block.size")


def test_lookup_passes_over_most_row_groups(spark, scratch, small_row_groups):
    people = spark.range(40_000).selectExpr("id as pid", "cast(xxhash64(id) as string) as mrn", "'Ann' as first_name", "'Lee' as last_name")
    write_table(people.repartition(2), scratch, "identity", ["pid", "mrn"])
    held = people.selectExpr("*", "'s' as specimen_id", "'Plasma' as processing_type", "timestamp_ntz'2020-01-01' as collection_date")
    write_table(held.union(held).repartition(2), scratch, "aliquots", ["pid", "mrn"])
    wanted = people.where("pid in (5, 31000)").collect()
    found = find_aliquots(spark, scratch, [r.mrn for r in wanted], by="mrn")
    assert sorted(r.pid for r in found.collect()) == [5, 5, 31000, 31000]
    assert {(r.pid, r.aliquot_count) for r in count_aliquots(spark, scratch, [5, 5, -1]).collect()} == {(5, 2)}
    by_mrn = read_table(spark, scratch, "identity").where(any_of("mrn", [r.mrn for r in wanted]))
    by_pid = read_table(spark, scratch, "aliquots").where(any_of("pid", [5, 31000]))
    assert (by_mrn.count(), by_pid.count()) == (2, 4)
    assert _rows_scanned(by_mrn) < 10_000 and _rows_scanned(by_pid) < 20_000
    with pytest.raises(ValueError):
        find_aliquots(spark, scratch, range(1000))
