"""The five core analyses on hand-made logs, read from comma-separated text.

Each answer must hold whether the files are read whole or cut into tiny splits.
"""

from __future__ import annotations

import math
import os

import pytest

from tests import golden
from tracelens.plans.disk import disk_usage_ratio
from tracelens.plans.machines import cpu_capacity_distribution, machine_downtime
from tracelens.plans.tasks import eviction_probability, scheduling_class_distribution
from tracelens.sources.csv_text import read_csv_log


def _write_logs(folder: str) -> dict[str, str]:
    paths = {}
    for name, text in golden.LOGS.items():
        path = f"{folder}/{name}.csv"
        with open(path, "w") as f:
            f.write(text)
        paths[name] = path
    return paths


@pytest.fixture(params=["whole", "tiny_splits"])
def logs(request, spark, workdir):
    paths = _write_logs(workdir)
    if request.param == "tiny_splits":
        spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
    out = {name: read_csv_log(spark, path, name) for name, path in paths.items()}
    yield out
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_reads_split_into_many_partitions(spark, workdir):
    paths = _write_logs(workdir)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        df = read_csv_log(spark, paths["task_events"], "task_events")
        assert df.rdd.getNumPartitions() > 5
        assert df.count() == 23
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_cpu_capacity_distribution(logs):
    rows = [tuple(r) for r in cpu_capacity_distribution(logs["machine_events"]).collect()]
    assert rows == golden.CPU_CAPACITY


def test_machine_downtime(logs):
    row = machine_downtime(logs["machine_events"]).collect()[0]
    running, down, pct = golden.DOWNTIME
    assert (int(row.time_running), int(row.time_down)) == (running, down)
    assert math.isclose(row.pct_lost, pct)
    # The trace is in microseconds; 1550 us is below one second.
    assert row.time_running_hms == "0h:0m:0s"


def test_scheduling_class_distribution(logs):
    df = scheduling_class_distribution(logs["job_events"], logs["task_events"])
    assert sorted(tuple(r) for r in df.collect()) == golden.CLASS_COUNTS


def test_eviction_probability(logs):
    rows = [tuple(r) for r in eviction_probability(logs["task_events"]).collect()]
    assert [r[:3] for r in rows] == [r[:3] for r in golden.EVICTION]
    for got, want in zip(rows, golden.EVICTION):
        assert math.isclose(got[3], want[3])


def test_disk_usage_ratio(logs):
    rows = disk_usage_ratio(logs["task_events"], logs["task_usage"]).collect()
    got = sorted((r.event_type, r.n_tasks, r.avg_ratio) for r in rows)
    for (e, n, a), (we, wn, wa) in zip(got, golden.DISK_RATIO):
        assert (e, n) == (we, wn)
        assert math.isclose(a, wa)
    assert all(math.isclose(r.avg_pct, 100 * r.avg_ratio) for r in rows)


def test_converted_csv_trace_gives_the_same_answers(spark, workdir):
    from tracelens.plans import disk, machines, tasks
    from tracelens.sources.csv_text import convert_csv_trace

    for name, text in golden.LOGS.items():
        os.makedirs(f"{workdir}/raw/{name}")
        # Two shards per log, so order must follow file names, then lines.
        lines = text.splitlines(keepends=True)
        half = len(lines) // 2
        for part, chunk in (("part-00001", lines[half:]), ("part-00000", lines[:half])):
            with open(f"{workdir}/raw/{name}/{part}.csv", "w") as f:
                f.writelines(chunk)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        convert_csv_trace(spark, f"{workdir}/raw", f"{workdir}/trace")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    trace = f"{workdir}/trace"
    rows = [tuple(r) for r in machines.cpu_capacity_distribution_job(spark, trace).collect()]
    assert rows == golden.CPU_CAPACITY
    row = machines.machine_downtime_job(spark, trace).collect()[0]
    assert (int(row.time_running), int(row.time_down)) == golden.DOWNTIME[:2]
    evictions = [tuple(r)[:3] for r in tasks.eviction_probability_job(spark, trace).collect()]
    assert evictions == [r[:3] for r in golden.EVICTION]
    ratios = sorted((r.event_type, r.n_tasks, round(r.avg_ratio, 9))
                    for r in disk.disk_usage_ratio_job(spark, trace).collect())
    assert ratios == [(e, n, round(a, 9)) for e, n, a in golden.DISK_RATIO]
