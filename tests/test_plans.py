"""Plan shape and laws: pushdown, no Python in the hot path, partitioned windows, one draws
scan in visit preparation, curve laws and partitioning independence."""

import os

from cryoledger import jobs
from cryoledger.plans import curate


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(jobs.recent_volume_by_patient(spark, sf001))
    assert "PushedFilters: [IsNotNull(collection_date)]" in plan
    assert "ReadSchema: struct<pid:bigint,collection_date:string,proc_type:string>" in plan


def test_no_python_in_relational_jobs(spark, sf001):
    for name in ["build_aliquots", "aliquot_summary", "schedule_prep", "sample_curves_daily",
                 "specimen_inventory", "identity_conflicts", "patient_visit_summary"]:
        plan = _plan(getattr(jobs, name)(spark, sf001))
        for marker in ["BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"]:
            assert marker not in plan, (name, marker)


def test_windows_are_partitioned(spark, sf001):
    for name in ["accruals_by_disease", "sample_curves_daily", "sample_curves_visit"]:
        plan = _plan(getattr(jobs, name)(spark, sf001))
        for line in plan.splitlines():
            if "Window [" in line:
                assert "windowspecdefinition(" in line and "windowspecdefinition(month" not in line


def test_schedule_prep_scans_draws_once(spark, sf001):
    plan = _plan(jobs.schedule_prep(spark, sf001))
    assert plan.count("draw_feeds.parquet") == 1


def test_curve_laws(spark, sf001):
    daily = jobs.sample_curves_daily(spark, sf001)
    first = jobs.first_sample_curves(spark, sf001)
    d = {(r.cancer_type, r.proc_type, r.day): r.samples for r in daily.collect()}
    f = {(r.cancer_type, r.proc_type, r.day): r.samples for r in first.collect()}
    for series in {k[:2] for k in d}:
        values = [d[k] for k in sorted(k for k in d if k[:2] == series)]
        assert values == sorted(values)
    for key, value in f.items():
        assert value <= d[key]


def test_available_never_exceeds_all_and_exact_is_subset(spark, sf001):
    for r in jobs.available_aliquots_by_patient(spark, sf001).collect():
        assert r.n_available <= r.n_all
    loose = {(r.request_id, r.pid) for r in jobs.resolve_pids_by_name(spark, sf001).collect()}
    exact = {(r.request_id, r.pid) for r in jobs.resolve_pids_by_name_exact(spark, sf001).collect()}
    assert exact <= loose


def test_partitioning_changes_no_result(spark, sf001):
    before = sorted(map(tuple, jobs.accruals_by_clinic(spark, sf001).collect()))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        after = sorted(map(tuple, jobs.accruals_by_clinic(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


def test_no_task_takes_all_aliquots_of_one_patient(spark, sf001):
    """With every join dealt out by its keys, rows of one pid are split by a further key."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for name in ["aliquot_summary", "aliquot_summary_available", "aliquot_detail"]:
            plan = _plan(getattr(jobs, name)(spark, sf001))
            large = plan[: plan.index("aliquot_rows.parquet")].splitlines()
            dealt = [line for line in large if "Exchange hashpartitioning(" in line]
            assert dealt and all("_share" in line or "specimen_id" in line for line in dealt), (name, dealt)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_grid_collects_no_series(spark, sf001):
    plan = _plan(jobs.sample_curves_daily(spark, sf001))
    assert "collect_list" not in plan and "collect_set" not in plan


def test_compared_rows_travel_as_hashes(spark):
    """Two made-up rows differ only in which column is null."""
    before, after = (spark.createDataFrame([row], "a string, b string") for row in [("x", None), (None, "x")])
    plan = _plan(curate.row_counts(before, after))
    assert "Exchange hashpartitioning(_mark0" in plan
    assert curate.table_changes(before, after) == (1, 1, 1, 1)
    assert curate.table_changes(before, before) == (1, 1, 0, 0)


def test_draws_do_not_multiply_with_rosters(spark, sf001):
    """No join brings draws and rosters together before the draws are counted per patient."""
    plan = _plan(jobs.schedule_prep(spark, sf001))
    assert "HashAggregate(keys=[roster_id" not in plan and "HashAggregate(keys=[pid" in plan


def test_catalogue_subtotals_remember_no_patients(spark, sf001):
    plan = _plan(jobs.sample_catalogue(spark, sf001))
    subtotals = [line for line in plan[: plan.index("Expand")].splitlines() if "Aggregate(keys=[" in line]
    assert subtotals and not any("pid" in line.split("functions=")[0] for line in subtotals)
