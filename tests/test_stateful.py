"""Identity merge, connected components and the draw streams, on small made-up rows."""

import datetime as dt
import itertools
import os

from pyspark.sql import functions as F

from cryoledger.operators.components import connected_components
from cryoledger.plans.curate import build_draws
from cryoledger.plans.merge import merge_identity
from cryoledger.sources.changes import add_changes, latest_rows
from cryoledger.streaming import draws as streams

D = dt.datetime
ID_SCHEMA = "pid long, mrn string, first_name string, last_name string, feed string, exported_at timestamp_ntz"


def test_identity_merge_is_order_free_and_idempotent(spark):
    a = spark.createDataFrame([(1, "001", "Ann", "Lee", "p", D(2020, 1, 1)), (2, "002", "Bo", "Poe", "r", D(2020, 1, 1))], ID_SCHEMA)
    b = spark.createDataFrame([(1, "009", "Ann", "Lee", "p", D(2021, 1, 1)), (1, None, "Ann", "Lee", "p", D(2021, 1, 1)),
                               (None, "003", "X", "Y", "b", D(2021, 1, 1))], ID_SCHEMA)
    results = set()
    for order in itertools.permutations([a, b, a]):
        table = None
        for batch in order:
            table = merge_identity(table, batch).checkpoint()
        results.add(tuple(sorted(tuple(r) for r in table.collect())))
    assert len(results) == 1
    rows = sorted(results.pop())
    assert rows[0][:3] == (1, "Prostate", "009")
    assert rows[1][:3] == (2, "Renal", "002")


def test_components_match_brute_force(spark):
    links = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (5, "d"), (6, "d"), (6, "e"), (7, "e"), (8, "e"), (9, None)]
    nodes = spark.createDataFrame([(p,) for p in range(1, 11)], "pid long")
    got = {r.pid: r.component for r in connected_components(
        nodes, spark.createDataFrame(links, "pid long, mrn string"), "pid", "mrn").collect()}
    # brute force: repeated relaxation over the link list
    label = {p: p for p in range(1, 11)}
    changed = True
    while changed:
        changed = False
        for (p1, k1), (p2, k2) in itertools.product(links, links):
            if k1 is not None and k1 == k2 and label[p1] != min(label[p1], label[p2]):
                label[p1] = min(label[p1], label[p2])
                changed = True
    assert got == label


RAW = [
    (1, "V1", "S1", "2020-01-04", "Plasma", "p", D(2020, 1, 5)),
    (1, "V2", "S2", "1/5/2020", "PBMCs", "p", D(2020, 1, 6)),
    (2, "V3", "S3", None, "Serum", "r", D(2020, 1, 6)),
    (1, "V1", "S1", "2020-01-04", "Plasma", "p", D(2022, 6, 1)),
    (1, "V0", "S0", "2019-12-01", "Serum", "p", D(2022, 6, 2)),
]


def _land(spark, landing, rows):
    spark.createDataFrame(rows, streams.RAW_DRAW_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_streams_survive_a_restart(spark, scratch):
    landing = f"file://{scratch}/landing"
    outputs = {}
    for step, rows in enumerate([RAW[:3], RAW[3:]]):
        _land(spark, landing, rows)
        for name, start in [
            ("ingest", lambda raw, n: streams.start_ingest(raw, f"file://{scratch}/{n}/table", f"file://{scratch}/{n}/cp")),
            ("dedup", lambda raw, n: streams.start_dedup(raw, f"file://{scratch}/{n}/table", f"file://{scratch}/{n}/cp")),
            ("last", lambda raw, n: streams.start_last_draw(raw, f"file://{scratch}/{n}/tables", f"file://{scratch}/{n}/cp")),
            ("daily", lambda raw, n: streams.start_daily_counts(raw, f"file://{scratch}/{n}/tables", f"file://{scratch}/{n}/cp")),
        ]:
            start(streams.draw_stream(spark, landing, files_per_trigger=1), name).awaitTermination()
    batch = build_draws(spark.createDataFrame(RAW, streams.RAW_DRAW_SCHEMA))
    ingest = spark.read.parquet(f"file://{scratch}/ingest/table")
    assert sorted(map(tuple, ingest.collect())) == sorted(map(tuple, batch.collect()))
    dedup = spark.read.parquet(f"file://{scratch}/dedup/table")
    assert sorted(r.specimen_id for r in dedup.collect()) == ["S0", "S1", "S2"]
    last = streams.current_rows(spark, f"file://{scratch}/last/tables", "last_draw")
    assert {r.pid: r.last_draw for r in last.collect()} == {1: D(2020, 1, 5)}
    daily = streams.current_rows(spark, f"file://{scratch}/daily/tables", "daily_sample_counts")
    assert sorted((r.day, r.proc_type, r.n_specimens, r.volume_ml) for r in daily.collect()) == [
        (dt.date(2019, 12, 1), "Serum", 1, 6.0),
        (dt.date(2020, 1, 4), "Plasma", 1, 10.0),
        (dt.date(2020, 1, 5), "PBMC", 1, 42.0),
    ]


def test_changes_add_up_to_the_current_table(spark, scratch):
    rows = lambda *r: spark.createDataFrame(r, "k long, v string")
    current = lambda: sorted(map(tuple, latest_rows(spark, scratch, "t", ["k"]).collect()))
    add = lambda number, *r: add_changes(rows(*r), number, scratch, "t", ["k"], gather_every=3)
    add(0, (1, "a"), (2, "a"))
    add(1, (2, "b"), (3, None))
    before = os.listdir(f"{scratch}/t/changes/000000000000")
    add(1, (2, "b"), (3, None))  # the batch runs again after a failure
    assert current() == [(1, "a"), (2, "b"), (3, None)]
    add(2, (1, "c"))  # gathers all rows so far
    add(3, (3, "d"))
    add(10, (4, "e"))
    assert current() == [(1, "c"), (2, "b"), (3, "d"), (4, "e")]
    assert os.listdir(f"{scratch}/t/changes/000000000000") == before
    os.makedirs(f"{scratch}/t/changes/000000000011")  # not finished yet
    assert len(current()) == 4
