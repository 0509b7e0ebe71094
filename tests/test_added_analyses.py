"""Worked examples of the removal-rate and CPU-percentile analyses."""

from __future__ import annotations

from pyspark.sql import functions as F

from tracelens.plans import disk, machines
from tracelens.schemas import MICROS_PER_DAY as DAY


def test_machine_removal_rates(spark):
    rows = [(0, 1, 0, "p"), (2 * DAY, 1, 1, "p"), (3 * DAY, 1, 1, "p"), (4 * DAY, 1, 0, "p"),
            (4 * DAY + 5, 1, 1, "p"), (DAY, 2, 0, None), (2 * DAY, 2, 2, "p"), (5 * DAY, 3, 1, None)]
    events = spark.createDataFrame(
        rows, "timestamp long, machine_id long, event_type int, platform_id string").withColumn(
        "pos", F.struct(F.lit("f").alias("file"), F.monotonically_increasing_id().alias("row")))
    found = {(r.platform_id, r.day): (r.n_machines, r.n_removals)
             for r in machines.machine_removal_rates(events).collect()}
    assert found == {("p", 0): (1, 0), ("p", 1): (2, 0), ("p", 2): (2, 1), ("p", 3): (1, 0),
                     ("p", 4): (2, 1), (None, 5): (1, 1)} | {("p", d): (1, 0) for d in range(5, 30)}


def test_cpu_percentiles_per_class_cover_all_finished_tasks(spark, odd_trace):
    found = disk.cpu_usage_percentiles_by_class_job(spark, odd_trace).collect()
    whole = disk.cpu_memory_usage_ratio_job(spark, odd_trace).collect()
    finished = [r for r in whole if "cpu" in map(str, r) and r["event_type"] == 4]
    assert sum(r.n_tasks for r in found if r["quantile"] == 0.5) == finished[0]["n_tasks"]
    by_class = {}
    for r in found:
        by_class.setdefault(r.scheduling_class, []).append((r["quantile"], r.value))
    assert all(len(v) == 3 and sorted(v) == sorted(v, key=lambda x: x[1]) for v in by_class.values())
