"""Physical plan checks: no Python in the plans, filters and columns reach the scan."""

from __future__ import annotations

import pytest

from tracelens.plans import disk, machines, quality, tasks, usage

# Python evaluation nodes, and scans of RDDs fed from Python.
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "ExistingRDD")

JOBS = [
    machines.cpu_capacity_distribution_job,
    machines.machine_downtime_job,
    tasks.scheduling_class_distribution_job,
    tasks.eviction_probability_job,
    disk.disk_usage_ratio_job,
    tasks.job_task_summary_job,
    disk.cpu_memory_usage_ratio_job,
    disk.disk_ratio_percentiles_job,
    usage.machine_hourly_utilization_job,
    quality.late_arrivals_job,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, small_trace, job):
    plan = _plan(job(spark, small_trace))
    assert not any(node in plan for node in PYTHON_NODES)


def test_disk_ratio_pushes_filters_and_prunes_columns(spark, small_trace):
    plan = _plan(disk.disk_usage_ratio_job(spark, small_trace))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    events = [s for s in scans if "task_events" in s][0]
    assert "In(event_type, [2,4])" in events or "In(event_type, [4,2])" in events
    assert "user_name" not in events.split("ReadSchema")[1]
    usage_scan = [s for s in scans if "task_usage" in s][0]
    assert "mean_cpu_usage_rate" not in usage_scan.split("ReadSchema")[1]


def test_no_broadcast_of_growing_sides_in_disk_join(spark, small_trace):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(disk.task_disk_ratios_job(spark, small_trace))
        assert "SortMergeJoin" in plan
        # Both per-task aggregates are already partitioned by the task key, so the
        # join adds no exchange of its own.
        join_part = plan.split("SortMergeJoin")[1]
        assert join_part.count("Exchange hashpartitioning(job_id") == 2
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
