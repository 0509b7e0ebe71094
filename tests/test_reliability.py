"""Causes of evictions, survival of runs and slow machines, on small made-up logs."""

from __future__ import annotations

import pytest

from tracelens.plans.reliability import (
    CAUSE_MICROS,
    eviction_causes,
    eviction_survival,
    slow_machines,
)
from tracelens.schemas import AFTER_WINDOW, TRACE_END

SUBMIT, SCHEDULE, EVICT, FINISH = 0, 1, 2, 4
NOON = 1_000 * CAUSE_MICROS


def _tasks(spark, rows):
    """Task events of (time, job, task, machine, event, priority), all in class 1."""
    schema = ("timestamp bigint, job_id bigint, task_index int, machine_id bigint, event_type int, "
              "priority int, scheduling_class int, pos bigint")
    return spark.createDataFrame([(*row, 1, place) for place, row in enumerate(rows)], schema)


def _causes(spark, tasks, removals=()):
    machines = spark.createDataFrame(list(removals), "timestamp bigint, machine_id bigint, event_type int")
    return {row.cause: (row.n_evictions, row.pct)
            for row in eviction_causes(_tasks(spark, tasks), machines).collect()}


@pytest.mark.parametrize("distance, cause", [
    (-CAUSE_MICROS - 1, "unknown"), (-CAUSE_MICROS, "preempted"), (0, "preempted"),
    (CAUSE_MICROS, "preempted"), (CAUSE_MICROS + 1, "unknown")])
@pytest.mark.parametrize("offset", [0, 1, CAUSE_MICROS - 1])
def test_causes_lie_within_five_minutes(spark, distance, cause, offset):
    evicted = NOON + offset
    tasks = [(evicted, 1, 0, 7, EVICT, 2), (evicted + distance, 2, 0, 7, SCHEDULE, 3)]
    assert _causes(spark, tasks) == {cause: (1, 100.0)}


def test_own_restart_and_lower_priorities_are_no_preemption(spark):
    tasks = [(NOON, 1, 0, 7, EVICT, 2), (NOON + 5, 1, 0, 7, SCHEDULE, 9),
             (NOON + 6, 1, 0, 7, SCHEDULE, 9), (NOON + 7, 2, 0, 7, SCHEDULE, 2)]
    assert _causes(spark, tasks) == {"unknown": (1, 100.0)}
    assert _causes(spark, [*tasks, (NOON + 1, 1, 1, 7, SCHEDULE, 9)]) == {"preempted": (1, 100.0)}


def test_removal_comes_before_preemption_and_repeats_count(spark):
    tasks = [(NOON, 1, 0, 7, EVICT, 2)] * 3 + [(NOON, 2, 0, 7, SCHEDULE, 3), (0, 3, 0, 7, EVICT, 1)]
    assert _causes(spark, tasks, [(NOON - 9, 7, 1), (0, 7, 1)]) == {
        "machine_removed": (3, 75.0), "unknown": (1, 25.0)}
    assert _causes(spark, tasks, [(NOON - 9, 7, 0), (NOON, 8, 1)]) == {
        "preempted": (3, 75.0), "unknown": (1, 25.0)}


def test_survival_learns_from_runs_that_were_not_evicted(spark):
    rows = []
    for job, (event, length) in enumerate([(EVICT, 10), (FINISH, 10), (EVICT, 20), (None, 0), (EVICT, 30)]):
        rows.append((NOON, job, 0, 7, SCHEDULE, 1))
        if event is not None:
            rows.append((NOON + length, job, 0, 7, event, 1))
    got = {r.duration: (r.n_at_risk, r.n_evicted, round(r.survival, 12))
           for r in eviction_survival(_tasks(spark, rows)).collect()}
    assert got == {10: (5, 1, 0.8), 20: (3, 1, round(0.8 * 2 / 3, 12)), 30: (2, 1, round(0.8 / 3, 12))}


def test_survival_ends_at_zero_when_the_longest_runs_are_evicted(spark):
    rows = [(NOON, 1, 0, 7, SCHEDULE, 1), (NOON + 5, 1, 0, 7, EVICT, 1),
            (0, 2, 0, 7, SCHEDULE, 1), (NOON, 2, 0, 7, EVICT, 1),  # start unknown
            (TRACE_END, 3, 0, 7, SCHEDULE, 1), (AFTER_WINDOW, 3, 0, 7, EVICT, 1)]
    assert [tuple(r) for r in eviction_survival(_tasks(spark, rows)).collect()] == [(1, 5, 1, 1, 0.0)]


def test_slow_machines_are_judged_by_their_jobs_other_runs(spark):
    rows = []
    for task, (machine, seconds) in enumerate([(1, 10), (1, 10), (2, 15), (3, 16), (3, 40)]):
        rows += [(NOON, 1, task, machine, SCHEDULE, 1), (NOON + seconds * 10**6, 1, task, machine, FINISH, 1)]
    rows += [(NOON, 2, 0, 3, SCHEDULE, 1), (NOON + 9 * 10**9, 2, 0, 3, FINISH, 1)]  # runs nowhere else
    got = {r.machine_id: tuple(r)[1:] for r in slow_machines(_tasks(spark, rows)).collect()}
    assert got == {1: (2, 0, 0.0, 0.0), 2: (1, 0, 0.0, 0.0), 3: (2, 1, 0.5, 25.0)}


def test_logs_without_rows_give_no_rows(spark):
    nothing = _tasks(spark, [])
    assert _causes(spark, []) == {}
    assert eviction_survival(nothing).collect() == [] == slow_machines(nothing).collect()
