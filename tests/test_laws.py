"""Consistency laws between analyses, checked on the odd tables (nulls, repeats)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tracelens.operators import all_present
from tracelens.plans import disk, machines, tasks
from tracelens.sources.trace_tables import read_trace


@pytest.fixture(scope="module")
def logs(spark, odd_trace):
    return read_trace(spark, odd_trace)


def _total(df, col):
    return sum(int(r[0] or 0) for r in df.select(col).collect())


def test_capacity_counts_cover_every_machine_with_a_complete_row(logs):
    me = logs["machine_events"]
    complete = me.where(all_present(machines.REQUIRED_MACHINE_FIELDS))
    n = complete.select("machine_id").distinct().count()
    assert _total(machines.cpu_capacity_distribution(me), "n_machines") == n
    assert _total(machines.memory_capacity_distribution(me), "n_machines") == n
    assert _total(machines.machine_capacity_matrix(me), "n_machines") == n


def test_downtime_totals_agree_across_breakdowns(logs):
    me = logs["machine_events"]
    whole = machines.machine_downtime(me).first()
    span = me.groupBy("machine_id").agg(
        (F.max("timestamp").cast("decimal(38,0)") - F.min("timestamp").cast("decimal(38,0)"))
        .alias("s"))
    assert int(whole.time_running) + int(whole.time_down) == _total(span, "s")
    for part in (machines.machine_time_in_state(me), machines.daily_machine_downtime(me),
                 machines.machine_downtime_by_platform(me)):
        assert _total(part, "time_running") == int(whole.time_running)
        assert _total(part, "time_down") == int(whole.time_down)
    intervals = machines.machine_state_intervals(me)
    assert _total(intervals, "duration") == _total(span, "s")


def test_class_counts_add_up_to_both_logs(logs):
    je, te = logs["job_events"], logs["task_events"]
    dist = tasks.scheduling_class_distribution(je, te)
    assert _total(dist, "n_events") == je.count() + te.count()
    assert _total(tasks.scheduling_class_first_char_counts(je, te), "n_events") == (
        je.count() + te.count())
    matrix = tasks.class_event_type_matrix(te).groupBy("scheduling_class").agg(
        F.sum("n_events").alias("n"))
    task_share = te.groupBy("scheduling_class").count()
    assert matrix.exceptAll(task_share.withColumnRenamed("count", "n")).count() == 0


def test_transitions_reproduce_eviction_counts(logs):
    te = logs["task_events"]
    pairs = tasks.event_transition_counts(te)
    n_tasks = te.select("job_id", "task_index").distinct().count()
    assert _total(pairs, "n_pairs") == te.count() - n_tasks
    opened = pairs.where(F.col("from_event_type").isin(1, 8))
    evicted = opened.where("to_event_type = 2").groupBy("scheduling_class").agg(
        F.sum("n_pairs").alias("e"))
    ended = opened.where(F.col("to_event_type").isin(4, 5, 6)).groupBy("scheduling_class").agg(
        F.sum("n_pairs").alias("n"))
    probs = {r.scheduling_class: r for r in tasks.eviction_probability(te).collect()}
    for r in evicted.collect():
        assert probs[r.scheduling_class].n_evicted == r.e
    for r in ended.collect():
        assert probs[r.scheduling_class].n_not_evicted == r.n
    for r in probs.values():
        assert 0.0 <= r.probability <= 1.0
    by_priority = tasks.eviction_probability_by_priority(te)
    assert _total(by_priority, "n_evicted") == sum(r.n_evicted for r in probs.values())
    assert _total(by_priority, "n_not_evicted") == sum(r.n_not_evicted for r in probs.values())


def test_disk_ratios_average_to_the_cohort_means(logs):
    te, tu = logs["task_events"], logs["task_usage"]
    cohorts = {r.event_type: r for r in disk.disk_usage_ratio(te, tu).collect()}
    per_task = disk.task_disk_ratios(te, tu).groupBy("event_type").agg(
        F.count(F.lit(1)).alias("n"), F.avg("ratio").alias("a")).collect()
    for r in per_task:
        assert cohorts[r.event_type].n_tasks == r.n
        assert math.isclose(cohorts[r.event_type].avg_ratio, r.a, rel_tol=1e-9)
    by_class = disk.disk_usage_ratio_by_class(te, tu).groupBy("event_type").agg(
        F.sum("n_tasks").alias("n")).collect()
    for r in by_class:
        assert cohorts[r.event_type].n_tasks == r.n
