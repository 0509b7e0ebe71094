"""Task runs: which usage they had, what was lost when they ended, where they ran together.

A run starts when a task is placed on a machine and ends with its next end event. Usage
windows name no run, so they take their place in the task's sequence of events by the time
at which they end, before events of the same time; scans along that sequence then tell the
run. The scans share busy tasks out over the cluster (see `operators.scans`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.functions.columns import percentage, safe_ratio
from tracelens.operators.scans import cut_sequences, scan
from tracelens.plans.common import on_trace
from tracelens.schemas import (
    MICROS_PER_SECOND,
    RUNNING_STATES,
    TASK_EVENTS,
    TASK_KEY,
    TRACE_END,
    TaskEvent,
)
from tracelens.session import materialize

KEY = list(TASK_KEY)
ORDER = ["time", "is_event", "pos"]
STARTS = [int(event) for event in RUNNING_STATES]
ENDS = [int(event) for event in (TaskEvent.EVICT, TaskEvent.FAIL, TaskEvent.FINISH,
                                 TaskEvent.KILL, TaskEvent.LOST)]
REPAIRED = ("user_name", "scheduling_class", "priority", "resource_req_cpu", "resource_req_ram",
            "resource_req_disk", "constraint")


def _windows_and_events(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """One sequence per task: its usage, added up per end time, and its events."""
    seconds = (F.col("end_time") - F.col("start_time")) / MICROS_PER_SECOND
    usage = task_usage.where(F.col("end_time") > F.col("start_time")).groupBy(
        *KEY, F.col("end_time").alias("time")).agg(
            F.count("*").alias("n_windows"),
            F.sum(F.coalesce(F.col("mean_cpu_usage_rate") * seconds, F.lit(0.0))).alias("cpu_seconds"),
            F.max("mean_local_disk_space_used").alias("peak_disk")).withColumn("is_event", F.lit(0))
    events = task_events.select(*KEY, F.col("timestamp").alias("time"), "pos", "event_type",
                                "scheduling_class", "resource_req_disk", F.lit(1).alias("is_event"))
    return cut_sequences(events.unionByName(usage, allowMissingColumns=True), KEY, ORDER)


def _if_end(*columns: str) -> Column:
    return F.when(F.col("event_type").isin(ENDS), F.struct(*columns))


def task_runs(task_events: DataFrame) -> DataFrame:
    """One row per run: where and in which class it started, and when and how it ended.

    `end_time` and `end_event_type` are NULL for a run without an end event.
    """
    order = ["timestamp", "pos"]
    cut = cut_sequences(
        task_events.select(*KEY, *order, "machine_id", "event_type", "scheduling_class"), KEY, order)
    starts = F.col("event_type").isin(STARTS)
    rows = scan(cut, KEY, order,
                earlier={"running": F.when(starts, True).when(F.col("event_type").isin(ENDS), False)},
                later={"ended": _if_end("timestamp", "event_type")})
    return rows.where(starts & ~F.coalesce("running", F.lit(False))).select(
        *KEY, "machine_id", "scheduling_class", F.col("timestamp").alias("start_time"),
        F.col("ended.timestamp").alias("end_time"), F.col("ended.event_type").alias("end_event_type"))


def run_usage(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Per run of a task: its times and outcome, measured CPU time and disk against the request.

    A usage window belongs to the run in which it ends; windows outside all runs are left
    out. A run without an end event is open and has no end time.
    """
    rows = scan(
        _windows_and_events(task_events, task_usage), KEY, ORDER,
        earlier={"last_mark": F.when(F.col("event_type").isin(ENDS), F.lit(False)).when(
            F.col("event_type").isin(STARTS), F.lit(True))},
        later={"next_end": _if_end("time", "pos", "event_type")})
    running = F.col("event_type").isin(STARTS) | F.col("last_mark")
    ended = F.coalesce(_if_end("time", "pos", "event_type"), "next_end")
    runs = rows.where(running).groupBy(*KEY, ended.alias("ended")).agg(
        F.min(F.when(F.col("event_type").isin(STARTS), F.col("time"))).alias("start_time"),
        F.coalesce(F.sum("n_windows"), F.lit(0)).alias("n_windows"),
        F.coalesce(F.sum("cpu_seconds"), F.lit(0.0)).alias("cpu_seconds"),
        F.max("peak_disk").alias("peak_disk"), F.max("resource_req_disk").alias("requested_disk"))
    in_order = Window.partitionBy(*KEY).orderBy(F.col("ended").asc_nulls_last())
    return runs.select(
        *KEY, F.row_number().over(in_order).cast("bigint").alias("run"), "start_time",
        F.col("ended.time").alias("end_time"), F.col("ended.event_type").alias("end_event_type"),
        "n_windows", "cpu_seconds", "peak_disk", "requested_disk",
        F.when(F.col("peak_disk").isNotNull(), safe_ratio("peak_disk", "requested_disk"))
        .alias("disk_ratio"))


def work_lost_by_outcome(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Measured CPU time by how the task's next end event turned out, per scheduling class.

    Class and outcome are those of the end event that follows the usage window; both are
    NULL where none does, as for tasks still running.
    """
    rows = scan(_windows_and_events(task_events, task_usage), KEY, ORDER,
                later={"closing": _if_end("scheduling_class", "event_type")})
    lost = rows.where(F.col("is_event") == 0).groupBy(
        F.col("closing.scheduling_class").alias("scheduling_class"),
        F.col("closing.event_type").alias("outcome")).agg(
            F.sum("n_windows").alias("n_windows"), F.sum("cpu_seconds").alias("cpu_seconds"))
    # one row per class and outcome from here on
    of_class = F.sum("cpu_seconds").over(Window.partitionBy("scheduling_class"))
    return lost.select("*", percentage("cpu_seconds", of_class).alias("cpu_pct"))


def repaired_task_events(task_events: DataFrame) -> DataFrame:
    """The task log without exact copies and with gaps filled, written as a table.

    Owner, class, priority, requests and constraint take the task's nearest earlier stored
    value where they are missing, else the nearest later one. Other columns stay as stored.
    """
    columns = TASK_EVENTS.fieldNames()
    single = task_events.groupBy(*columns).agg(F.min("pos").alias("pos"))
    order = ["timestamp", "pos"]
    rows = scan(cut_sequences(single, KEY, order), KEY, order,
                earlier={f"earlier_{name}": F.col(name) for name in REPAIRED},
                later={f"later_{name}": F.col(name) for name in REPAIRED})
    return materialize(rows.select(*(
        F.coalesce(name, f"earlier_{name}", f"later_{name}").alias(name) if name in REPAIRED
        else F.col(name) for name in columns)), "repaired-task-events")


def placement_constraint_violations(task_events: DataFrame) -> DataFrame:
    """Constrained tasks that shared a machine with another task of their job, and how long.

    Per job and machine, the number of running tasks changes at the starts and ends of their
    stays. Adding up the time with two or more of them gives, for any stay, its shared time
    as a difference, so no pairs of tasks are formed.
    """
    order = ["timestamp", "pos"]
    placed = cut_sequences(task_events.select(*KEY, *order, "machine_id", "event_type", "constraint"),
                           KEY, order)
    end = F.least(F.coalesce("next_time", F.lit(TRACE_END)), F.lit(TRACE_END))
    stays = materialize(
        scan(placed, KEY, order, later={"next_time": F.col("timestamp")})
        .where(F.col("event_type").isin(STARTS) & F.col("machine_id").isNotNull())
        .select(*KEY, "machine_id", F.col("timestamp").alias("start"), end.alias("end"),
                (F.col("constraint") == 1).alias("constrained"))
        .where(F.col("start") < F.col("end")), "task-stays")

    place = ["job_id", "machine_id"]
    changes = stays.select(*place, F.explode(F.array(
        F.struct(F.col("start").alias("time"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("time"), F.lit(-1).alias("change")))).alias("_at")).select(
            *place, "_at.*").groupBy(*place, "time").agg(F.sum("change").alias("change"))
    cut = cut_sequences(changes, place, ["time"])
    counted = scan(cut, place, ["time"], sums={"before": F.col("change")},
                   later={"next_time": F.col("time")})
    shared = F.col("before") + F.col("change") >= 2
    moments = scan(
        counted.withColumn("shared", shared), place, ["time"],
        sums={"shared_before": F.when(F.col("shared"), F.col("next_time") - F.col("time")).otherwise(0)},
        later={"next_shared": F.when(F.col("shared"), F.col("time"))}).select(
            *place, "time", "shared_before",
            F.when(F.col("shared"), F.col("time")).otherwise(F.col("next_shared")).alias("shared_from"))
    moments = materialize(moments, "shared-moments")

    starts = moments.select(*place, F.col("time").alias("start"), "shared_from",
                            F.col("shared_before").alias("until_start"))
    ends = moments.select(*place, F.col("time").alias("end"), F.col("shared_before").alias("until_end"))
    together = stays.where("constrained").join(starts, [*place, "start"]).join(ends, [*place, "end"])
    return together.where(F.col("until_end") > F.col("until_start")).groupBy(*KEY, "machine_id").agg(
        F.min("shared_from").alias("first_shared"),
        F.sum(F.col("until_end") - F.col("until_start")).alias("shared_time"))


run_usage_job = on_trace(run_usage, "task_events", "task_usage")
work_lost_by_outcome_job = on_trace(work_lost_by_outcome, "task_events", "task_usage")
repaired_task_events_job = on_trace(repaired_task_events, "task_events")
placement_constraint_violations_job = on_trace(placement_constraint_violations, "task_events")


# Expected results in DuckDB SQL over views named after the logs.

RUN_USAGE_SQL = """
WITH t AS (SELECT *, row_number() OVER () AS pos FROM task_events),
e AS (SELECT *, coalesce(sum((event_type BETWEEN 2 AND 6)::INT) OVER (
        PARTITION BY job_id, task_index ORDER BY timestamp, pos
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS part FROM t),
s AS (SELECT job_id, task_index, part, min((timestamp, pos)) AS first_row
      FROM e WHERE event_type IN (1, 8) GROUP BY ALL),
r AS (SELECT e.job_id, e.task_index, part, first_row[1] AS start_time,
             max(timestamp) FILTER (WHERE event_type BETWEEN 2 AND 6) AS end_time,
             max(event_type) FILTER (WHERE event_type BETWEEN 2 AND 6) AS end_event_type,
             max(resource_req_disk) AS requested_disk
      FROM e JOIN s USING (job_id, task_index, part) WHERE (timestamp, pos) >= first_row GROUP BY ALL),
u AS (SELECT r.job_id, r.task_index, part, count(*) AS n_windows,
             sum(coalesce(mean_cpu_usage_rate * (u.end_time - u.start_time) / 1e6, 0)) AS cpu_seconds,
             max(mean_local_disk_space_used) AS peak_disk
      FROM r JOIN task_usage u ON r.job_id = u.job_id AND r.task_index = u.task_index
        AND u.start_time < u.end_time AND r.start_time < u.end_time
        AND (r.end_time IS NULL OR u.end_time <= r.end_time) GROUP BY ALL)
SELECT job_id, task_index, row_number() OVER (PARTITION BY job_id, task_index ORDER BY part) AS run,
       start_time, end_time, end_event_type, coalesce(n_windows, 0) AS n_windows,
       coalesce(cpu_seconds, 0) AS cpu_seconds, peak_disk, requested_disk,
       CASE WHEN peak_disk IS NULL OR requested_disk IS NULL THEN NULL WHEN requested_disk = 0 THEN 0
            ELSE peak_disk / requested_disk END AS disk_ratio
FROM r LEFT JOIN u USING (job_id, task_index, part)"""

WORK_LOST_BY_OUTCOME_SQL = """
WITH t AS (SELECT *, row_number() OVER () AS pos FROM task_events WHERE event_type BETWEEN 2 AND 6),
u AS (SELECT *, row_number() OVER () AS n FROM task_usage WHERE end_time > start_time),
m AS (SELECT n, min((timestamp, pos, event_type, scheduling_class)) AS closing
      FROM u JOIN t ON u.job_id = t.job_id AND u.task_index = t.task_index AND timestamp >= end_time
      GROUP BY n),
s AS (SELECT closing[4]::INT AS scheduling_class, closing[3]::INT AS outcome, count(*) AS n_windows,
             sum(coalesce(mean_cpu_usage_rate * (end_time - start_time) / 1e6, 0)) AS cpu_seconds
      FROM u LEFT JOIN m USING (n) GROUP BY 1, 2),
c AS (SELECT *, sum(cpu_seconds) OVER (PARTITION BY scheduling_class) AS total FROM s)
SELECT scheduling_class, outcome, n_windows, cpu_seconds,
       CASE WHEN total <> 0 THEN 100 * cpu_seconds / total END AS cpu_pct FROM c"""


_COLUMNS = [f'"{name}"' for name in TASK_EVENTS.fieldNames()]  # one of them is a reserved word


def _filled(name: str) -> str:
    part = "OVER (PARTITION BY job_id, task_index ORDER BY timestamp, pos ROWS BETWEEN"
    return (f"coalesce(last_value({name} IGNORE NULLS) {part} UNBOUNDED PRECEDING AND CURRENT ROW), "
            f"first_value({name} IGNORE NULLS) {part} CURRENT ROW AND UNBOUNDED FOLLOWING)) AS {name}")


REPAIRED_TASK_EVENTS_SQL = f"""
WITH t AS (SELECT *, row_number() OVER () AS pos FROM task_events),
d AS (SELECT {", ".join(_COLUMNS)}, min(pos) AS pos FROM t GROUP BY ALL)
SELECT {", ".join(_filled(n) if n.strip('"') in REPAIRED else n for n in _COLUMNS)} FROM d"""

PLACEMENT_CONSTRAINT_VIOLATIONS_SQL = f"""
WITH t AS (SELECT *, row_number() OVER () AS pos FROM task_events),
n AS (SELECT *, least(coalesce(lead(timestamp) OVER (PARTITION BY job_id, task_index
        ORDER BY timestamp, pos), {TRACE_END}), {TRACE_END}) AS stop FROM t),
s AS (SELECT * FROM n WHERE event_type IN (1, 8) AND machine_id IS NOT NULL AND timestamp < stop),
o AS (SELECT a.job_id, a.task_index, a.machine_id, greatest(a.timestamp, b.timestamp) AS lo,
             least(a.stop, b.stop) AS hi
      FROM s a JOIN s b ON a.job_id = b.job_id AND a.machine_id = b.machine_id
        AND a.task_index <> b.task_index AND a.timestamp < b.stop AND b.timestamp < a.stop
      WHERE a."constraint" = 1),
w AS (SELECT *, max(hi) OVER (PARTITION BY job_id, task_index, machine_id ORDER BY lo, hi
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered FROM o)
SELECT job_id, task_index, machine_id, min(lo)::BIGINT AS first_shared,
       sum(greatest(0, hi - greatest(lo, coalesce(covered, lo))))::BIGINT AS shared_time
FROM w GROUP BY 1, 2, 3"""
