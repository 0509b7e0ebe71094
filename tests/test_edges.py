"""Edge cases: empty logs, lone events, overflow-sized times, odd class values."""

from __future__ import annotations

from pyspark.sql import functions as F

from tracelens.functions.columns import format_duration
from tracelens.plans.disk import disk_usage_ratio
from tracelens.plans.machines import cpu_capacity_distribution, machine_downtime
from tracelens.plans.tasks import (
    eviction_probability,
    scheduling_class_distribution,
    scheduling_class_first_char_counts,
)
from tracelens.schemas import AFTER_WINDOW, JOB_EVENTS, MACHINE_EVENTS, TASK_EVENTS, TASK_USAGE

POS = "pos struct<file:string,row:bigint>"


def _log(spark, schema, rows, with_pos=True):
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    if with_pos:
        ddl += ", " + POS
    return spark.createDataFrame(rows, ddl)


def _machine(ts, mid, ev, row, cpu=0.5):
    return (ts, mid, ev, "p", cpu, 0.5, ("f", row))


def test_empty_logs(spark):
    me = _log(spark, MACHINE_EVENTS, [])
    je = _log(spark, JOB_EVENTS, [])
    te = _log(spark, TASK_EVENTS, [])
    tu = _log(spark, TASK_USAGE, [], with_pos=False)
    assert cpu_capacity_distribution(me).count() == 0
    assert scheduling_class_distribution(je, te).count() == 0
    assert eviction_probability(te).count() == 0
    row = machine_downtime(me).collect()[0]
    assert (int(row.time_running), int(row.time_down), row.pct_lost) == (0, 0, None)
    assert row.time_running_hms == row.time_down_hms == "0h:0m:0s"
    ratios = {r.event_type: (r.n_tasks, r.avg_ratio) for r in disk_usage_ratio(te, tu).collect()}
    assert ratios == {4: (0, 0.0), 2: (0, 0.0)}


def test_lone_events_add_nothing(spark):
    me = _log(spark, MACHINE_EVENTS, [_machine(5, 1, 0, 0), _machine(9, 2, 1, 1)])
    row = machine_downtime(me).collect()[0]
    assert (int(row.time_running), int(row.time_down), row.pct_lost) == (0, 0, None)


def test_before_and_after_window_times_do_not_overflow(spark):
    rows = [_machine(0, 1, 0, 0), _machine(AFTER_WINDOW, 1, 1, 1),
            _machine(0, 2, 0, 2), _machine(AFTER_WINDOW, 2, 2, 3)]
    row = machine_downtime(_log(spark, MACHINE_EVENTS, rows)).collect()[0]
    assert int(row.time_running) == 2 * AFTER_WINDOW
    assert int(row.time_down) == 0 and row.pct_lost == 0.0


def test_out_of_order_rows_give_the_sorted_answer(spark):
    ordered = [_machine(10, 1, 0, 0), _machine(20, 1, 1, 1), _machine(50, 1, 0, 2)]
    shuffled = [ordered[2], ordered[0], ordered[1]]
    shuffled = [r[:-1] + (("f", i),) for i, r in enumerate(shuffled)]
    a = machine_downtime(_log(spark, MACHINE_EVENTS, ordered)).collect()[0]
    b = machine_downtime(_log(spark, MACHINE_EVENTS, shuffled)).collect()[0]
    assert (a.time_running, a.time_down) == (b.time_running, b.time_down) == (10, 30)


def test_class_seen_only_on_closing_row(spark):
    rows = [(0, None, 1, 0, None, 1, "u", 0, 0, None, None, None, None, ("f", 0)),
            (5, None, 1, 0, None, 2, "u", 7, 0, None, None, None, None, ("f", 1))]
    got = [tuple(r) for r in eviction_probability(_log(spark, TASK_EVENTS, rows)).collect()]
    assert got == [(0, 1, 0, 1.0), (7, 0, 0, 0.0)]


def test_class_ten_and_null_are_own_groups(spark):
    te = _log(spark, TASK_EVENTS, [
        (0, None, 1, 0, None, 0, "u", c, 0, None, None, None, None, ("f", i))
        for i, c in enumerate([1, 10, None, 1])])
    je = _log(spark, JOB_EVENTS, [])
    whole = {r.scheduling_class: r.n_events
             for r in scheduling_class_distribution(je, te).collect()}
    assert whole == {1: 2, 10: 1, None: 1}
    first = {r.class_char: r.n_events
             for r in scheduling_class_first_char_counts(je, te).collect()}
    assert first == {"1": 3, None: 1}


def test_capacity_compared_as_number(spark):
    me = _log(spark, MACHINE_EVENTS, [_machine(0, 1, 0, 0, cpu=0.5), _machine(0, 2, 0, 1, cpu=0.50)])
    assert [tuple(r) for r in cpu_capacity_distribution(me).collect()] == [(0.5, 2)]


def test_format_duration(spark):
    df = spark.createDataFrame([(90_061_000_000,), (0,), (59_999_999,)], "t bigint")
    got = [r.s for r in df.select(format_duration("t").alias("s")).collect()]
    assert got == ["25h:1m:1s", "0h:0m:0s", "0h:0m:59s"]
    ns = df.select(format_duration(F.col("t") * 1000, "ns").alias("s")).collect()[0].s
    assert ns == "25h:1m:1s"
