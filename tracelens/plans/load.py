"""Load of the cluster: capacity against requests and use, and what evictions coincide with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelens.functions.columns import floor_div
from tracelens.operators.scans import cut_sequences, scan
from tracelens.plans.common import on_trace
from tracelens.schemas import (
    AFTER_WINDOW,
    BEFORE_WINDOW,
    MICROS_PER_HOUR,
    RUNNING_STATES,
    TASK_KEY,
    MachineEvent,
    TaskEvent,
)
from tracelens.session import materialize

KEY = list(TASK_KEY)
ORDER = ["timestamp", "pos"]
HOURS = 696  # full hours inside the trace window
SLOT_MICROS, FIRST_SLOT = 300_000_000, 600_000_000
# Sums of changes are exact, so that what leaves takes away all that it had added.
EXACT = "decimal(38,18)"

RESOURCES = {
    "cpu": ("resource_req_cpu", "mean_cpu_usage_rate"),
    "memory": ("resource_req_ram", "canonical_memory_usage"),
    "disk": ("resource_req_disk", "mean_local_disk_space_used"),
}


def _first_hour_from(time: str | Column) -> Column:
    """First full hour at or after a time, from 1 to one past the last."""
    time = F.col(time) if isinstance(time, str) else time
    hour = floor_div(time, MICROS_PER_HOUR)
    later = (hour * MICROS_PER_HOUR < time).cast("bigint")
    return F.least(F.greatest(hour + later, F.lit(1)), F.lit(HOURS + 1))


def _changes(events: DataFrame, keys: list[str], present: Column, values: dict[str, str]) -> DataFrame:
    """Changes per hour of the summed latest values of all keys that are present."""
    cut = cut_sequences(events.select(*keys, *ORDER, "event_type", *values.values()), keys, ORDER)
    rows = scan(cut, keys, ORDER, earlier={f"old_{name}": F.col(c) for name, c in values.items()},
                later={"next_time": F.col("timestamp")})
    stays = rows.where(present).select(
        _first_hour_from("timestamp").alias("start"),
        _first_hour_from(F.coalesce("next_time", F.lit(AFTER_WINDOW))).alias("end"),
        *(F.coalesce(column, f"old_{name}", F.lit(0.0)).cast(EXACT).alias(name)
          for name, column in values.items()))
    both = F.array(*(F.struct(F.col(at).alias("hour"), *((F.col(n) * sign).cast(EXACT).alias(n)
                                                         for n in values))
                     for at, sign in (("start", 1), ("end", -1))))
    return stays.where(F.col("start") < F.col("end")).select(F.inline(both)).groupBy("hour").agg(
        *(F.sum(name).alias(name) for name in values))


def hourly_overcommitment(machine_events: DataFrame, task_events: DataFrame,
                          task_usage: DataFrame) -> DataFrame:
    """Capacity, requests of running tasks and use at every full hour of the trace.

    A machine or task counts with its latest values from one event to its next. Only changes
    are added up, so the work follows the number of events, not hours times tasks.
    """
    capacity = _changes(machine_events, ["machine_id"], F.col("event_type") != int(MachineEvent.REMOVE),
                        {"capacity_cpu": "capacity_cpu", "capacity_mem": "capacity_mem"})
    requested = _changes(task_events, KEY, F.col("event_type").isin([int(e) for e in RUNNING_STATES]),
                         {"requested_cpu": "resource_req_cpu", "requested_mem": "resource_req_ram"})
    start, end = _first_hour_from("start_time"), _first_hour_from("end_time")
    used = task_usage.where(start < end).distinct().select(
        F.explode(F.sequence(start, end - 1)).alias("hour"), "mean_cpu_usage_rate",
        "canonical_memory_usage").groupBy("hour").agg(
            F.coalesce(F.sum("mean_cpu_usage_rate"), F.lit(0.0)).alias("used_cpu"),
            F.coalesce(F.sum("canonical_memory_usage"), F.lit(0.0)).alias("used_mem"))

    hours = task_usage.sparkSession.range(1, HOURS + 1).withColumnRenamed("id", "hour")
    table = hours.join(capacity, "hour", "left").join(requested, "hour", "left").join(used, "hour", "left")
    so_far = Window.orderBy("hour")  # over one row per hour

    def running(name: str) -> Column:
        return F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("double").alias(name)

    def committed(kind: str) -> Column:
        return F.when(F.col(f"capacity_{kind}") != 0,
                      F.col(f"requested_{kind}") / F.col(f"capacity_{kind}")).alias(f"{kind}_committed")

    sums = table.select("hour", *(
        column for kind in ("cpu", "mem") for column in (
            running(f"capacity_{kind}"), running(f"requested_{kind}"),
            F.coalesce(f"used_{kind}", F.lit(0.0)).alias(f"used_{kind}"))))
    return sums.select("*", committed("cpu"), committed("mem"))


def _mean_ranks(values: DataFrame, column: str) -> DataFrame:
    """Per resource and value: the mean of the ranks that tasks with this value take up."""
    counts = values.groupBy("resource", column).agg(F.count("*").alias("tasks"))
    ranked = scan(cut_sequences(counts, ["resource"], [column]), ["resource"], [column],
                  sums={"before": F.col("tasks")})
    return ranked.select("resource", column, (F.col("before") + (F.col("tasks") + 1) / 2)
                         .alias(f"{column}_rank"))


def request_usage_correlation(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Linear and rank correlation between tasks' largest requests and largest use.

    Ranks come from counts per distinct value and a running sum over them, so tasks are never
    sorted in one place. Both coefficients are NULL where one side has a single value.
    """
    requested = task_events.groupBy(*KEY).agg(
        *(F.max(request).alias(f"{name}_requested") for name, (request, _) in RESOURCES.items()))
    used = task_usage.groupBy(*KEY).agg(
        *(F.max(use).alias(f"{name}_used") for name, (_, use) in RESOURCES.items()))
    each = F.array(*(F.struct(F.lit(name).alias("resource"), F.col(f"{name}_requested").alias("requested"),
                              F.col(f"{name}_used").alias("used")) for name in RESOURCES))
    values = materialize(requested.join(used, KEY).select(F.inline(each)).dropna(), "requests-and-use")
    ranked = values.join(_mean_ranks(values, "requested"), ["resource", "requested"]).join(
        _mean_ranks(values, "used"), ["resource", "used"])
    varied = (F.min("requested") < F.max("requested")) & (F.min("used") < F.max("used"))
    found = ranked.groupBy("resource").agg(
        F.count("*").alias("n_tasks"),
        F.when(varied, F.corr("requested", "used")).alias("pearson"),
        F.when(varied, F.corr("requested_rank", "used_rank")).alias("spearman"))
    names = task_events.sparkSession.createDataFrame([(name,) for name in RESOURCES], "resource string")
    return names.join(found, "resource", "left").select(
        "resource", F.coalesce("n_tasks", F.lit(0)).alias("n_tasks"), "pearson", "spearman")


def evictions_at_load_peaks(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Load of machines in five-minute slots with an eviction against slots without one.

    Load is a slot's CPU or memory time over the machine's mean slot, so 1 is usual; it is
    left out of the means for machines that were idle in all their slots.
    """
    def slot(time: str) -> Column:
        return floor_div(F.col(time) - FIRST_SLOT, SLOT_MICROS).alias("slot")

    span = F.col("end_time") - F.col("start_time")
    usage = task_usage.where(span > 0).groupBy("machine_id", slot("start_time")).agg(
        F.sum(F.coalesce(F.col("mean_cpu_usage_rate") * span, F.lit(0.0))).alias("cpu"),
        F.sum(F.coalesce(F.col("canonical_memory_usage") * span, F.lit(0.0))).alias("memory"))
    evictions = task_events.where(
        (F.col("event_type") == int(TaskEvent.EVICT)) & F.col("machine_id").isNotNull()
        & ~F.col("timestamp").isin(BEFORE_WINDOW, AFTER_WINDOW)).select(
            "machine_id", slot("timestamp")).distinct().withColumn("evicted", F.lit(True))
    # a machine has a few thousand slots at most
    machine = Window.partitionBy("machine_id")
    slots = usage.join(evictions, ["machine_id", "slot"], "full").select(
        "machine_id", F.coalesce("evicted", F.lit(False)).alias("had_eviction"),
        F.coalesce("cpu", F.lit(0.0)).alias("cpu"), F.coalesce("memory", F.lit(0.0)).alias("memory"))

    def load(name: str) -> Column:
        mean = F.avg(name).over(machine)
        return F.when(mean != 0, F.col(name) / mean).alias(f"{name}_load")

    return slots.select("had_eviction", load("cpu"), load("memory")).groupBy("had_eviction").agg(
        F.count("*").alias("n_slots"), F.avg("cpu_load").alias("mean_cpu_load"),
        F.avg("memory_load").alias("mean_memory_load"))


hourly_overcommitment_job = on_trace(hourly_overcommitment, "machine_events", "task_events", "task_usage")
request_usage_correlation_job = on_trace(request_usage_correlation, "task_events", "task_usage",
                                         ordered=False)
evictions_at_load_peaks_job = on_trace(evictions_at_load_peaks, "task_events", "task_usage",
                                       ordered=False)


# Expected results in DuckDB SQL over views named after the logs.

HOURLY_OVERCOMMITMENT_SQL = """
WITH h AS (SELECT unnest(generate_series(1, 696)) AS hour, hour * 3600000000 AS t),
me AS (SELECT *, row_number() OVER () AS pos FROM machine_events),
te AS (SELECT *, row_number() OVER () AS pos FROM task_events),
mf AS (SELECT machine_id, timestamp, pos, event_type,
         last_value(capacity_cpu IGNORE NULLS) OVER w AS cpu, last_value(capacity_mem IGNORE NULLS) OVER w AS mem,
         lead(timestamp) OVER (PARTITION BY machine_id ORDER BY timestamp, pos) AS stop FROM me
       WINDOW w AS (PARTITION BY machine_id ORDER BY timestamp, pos ROWS UNBOUNDED PRECEDING)),
tf AS (SELECT timestamp, event_type,
         last_value(resource_req_cpu IGNORE NULLS) OVER w AS cpu,
         last_value(resource_req_ram IGNORE NULLS) OVER w AS mem,
         lead(timestamp) OVER (PARTITION BY job_id, task_index ORDER BY timestamp, pos) AS stop FROM te
       WINDOW w AS (PARTITION BY job_id, task_index ORDER BY timestamp, pos ROWS UNBOUNDED PRECEDING)),
c AS (SELECT hour, sum(cpu) AS cpu, sum(mem) AS mem FROM h JOIN mf ON timestamp <= t
        AND (stop IS NULL OR stop > t) WHERE event_type <> 1 GROUP BY 1),
r AS (SELECT hour, sum(cpu) AS cpu, sum(mem) AS mem FROM h JOIN tf ON timestamp <= t
        AND (stop IS NULL OR stop > t) WHERE event_type IN (1, 8) GROUP BY 1),
u AS (SELECT hour, sum(mean_cpu_usage_rate) AS cpu, sum(canonical_memory_usage) AS mem
      FROM h JOIN (SELECT DISTINCT * FROM task_usage) ON start_time <= t AND t < end_time GROUP BY 1)
SELECT h.hour, coalesce(c.cpu, 0) AS capacity_cpu, coalesce(r.cpu, 0) AS requested_cpu,
       coalesce(u.cpu, 0) AS used_cpu, coalesce(c.mem, 0) AS capacity_mem,
       coalesce(r.mem, 0) AS requested_mem, coalesce(u.mem, 0) AS used_mem,
       CASE WHEN c.cpu <> 0 THEN coalesce(r.cpu, 0) / c.cpu END AS cpu_committed,
       CASE WHEN c.mem <> 0 THEN coalesce(r.mem, 0) / c.mem END AS mem_committed
FROM h LEFT JOIN c USING (hour) LEFT JOIN r USING (hour) LEFT JOIN u USING (hour)"""

REQUEST_USAGE_CORRELATION_SQL = """
WITH v AS (""" + " UNION ALL ".join(f"""
  SELECT '{name}' AS resource, max({request}) AS x, y FROM task_events JOIN
    (SELECT job_id, task_index, max({use}) AS y FROM task_usage GROUP BY ALL) USING (job_id, task_index)
  GROUP BY job_id, task_index, y HAVING x IS NOT NULL AND y IS NOT NULL"""
                                    for name, (request, use) in RESOURCES.items()) + """),
k AS (SELECT *, rank() OVER (PARTITION BY resource ORDER BY x)
             + (count(*) OVER (PARTITION BY resource, x) - 1) / 2.0 AS rx,
             rank() OVER (PARTITION BY resource ORDER BY y)
             + (count(*) OVER (PARTITION BY resource, y) - 1) / 2.0 AS ry FROM v)
SELECT resource, count(*) AS n_tasks, corr(x, y) AS pearson, corr(rx, ry) AS spearman
FROM k GROUP BY resource"""

EVICTIONS_AT_LOAD_PEAKS_SQL = """
WITH u AS (SELECT machine_id, (start_time - 600000000) // 300000000 AS slot,
                  coalesce(mean_cpu_usage_rate, 0) * (end_time - start_time) AS cpu,
                  coalesce(canonical_memory_usage, 0) * (end_time - start_time) AS mem, 0 AS e
           FROM task_usage WHERE end_time > start_time
           UNION ALL
           SELECT machine_id, floor((timestamp - 600000000) / 300000000), 0, 0, 1 FROM task_events
           WHERE event_type = 2 AND machine_id IS NOT NULL AND timestamp NOT IN (0, 9223372036854775807)),
s AS (SELECT machine_id, slot, sum(cpu) AS cpu, sum(mem) AS mem, max(e) = 1 AS e FROM u GROUP BY 1, 2),
m AS (SELECT *, avg(cpu) OVER (PARTITION BY machine_id) AS ac,
             avg(mem) OVER (PARTITION BY machine_id) AS am FROM s)
SELECT e AS had_eviction, count(*) AS n_slots, avg(CASE WHEN ac <> 0 THEN cpu / ac END) AS mean_cpu_load,
       avg(CASE WHEN am <> 0 THEN mem / am END) AS mean_memory_load FROM m GROUP BY 1"""
