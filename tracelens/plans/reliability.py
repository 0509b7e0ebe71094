"""How reliably tasks run: what evicts them, how long they last, and which machines are slow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelens.functions.columns import floor_div, percentage, to_seconds
from tracelens.operators.scans import cut_sequences, scan
from tracelens.plans.common import on_trace
from tracelens.plans.runs import task_runs
from tracelens.schemas import (
    AFTER_WINDOW,
    BEFORE_WINDOW,
    TASK_KEY,
    TRACE_END,
    MachineEvent,
    TaskEvent,
)
from tracelens.session import materialize

KEY = list(TASK_KEY)
# Causes are looked for this long before and after an eviction: one measurement window.
CAUSE_MICROS = 300_000_000


def _is_real_time(column: str = "timestamp") -> Column:
    return ~F.col(column).isin(BEFORE_WINDOW, AFTER_WINDOW)


def _possible_causes(task_events: DataFrame, machine_events: DataFrame) -> DataFrame:
    """Per machine and time slot: removals and task starts in this slot and the two beside it.

    Slots are as long as the time looked at, so an eviction reaches the end of the slot before
    and the start of the slot after its own. For "a start of another task" two tasks a priority
    are enough: those that started last, and those that started first. A list thus holds a few
    entries for each priority, however many tasks start on the machine.
    """
    slot = floor_div("timestamp", CAUSE_MICROS).alias("slot")
    times = [F.min("timestamp").alias("first"), F.max("timestamp").alias("last")]
    removals = machine_events.where(
        (F.col("event_type") == int(MachineEvent.REMOVE)) & _is_real_time()).groupBy(
            "machine_id", slot).agg(*times)
    starts = task_events.where(
        (F.col("event_type") == int(TaskEvent.SCHEDULE)) & _is_real_time()
        & F.col("machine_id").isNotNull() & F.col("priority").isNotNull()).groupBy(
            "machine_id", slot, "priority", *KEY).agg(*times)
    group = Window.partitionBy("machine_id", "slot", "priority")
    outer = None
    for order in (F.col("last").desc(), F.col("first")):
        two = starts.withColumn("place", F.row_number().over(group.orderBy(order, *KEY))).where(
            "place <= 2").drop("place")
        outer = two if outer is None else outer.unionByName(two)
    near = outer.unionByName(removals, allowMissingColumns=True)
    return near.select("machine_id", F.struct("first", "last", "priority", *KEY).alias("sign"),
                       F.explode(F.array(*(F.col("slot") + step for step in (-1, 0, 1)))).alias("slot")
                       ).groupBy("machine_id", "slot").agg(F.collect_set("sign").alias("signs"))


def eviction_causes(task_events: DataFrame, machine_events: DataFrame) -> DataFrame:
    """Evictions per scheduling class and likely cause.

    The cause is `machine_removed` if the machine was removed within five minutes of the
    eviction, else `preempted` if another task of higher priority started there, else `unknown`.
    """
    evictions = task_events.where(F.col("event_type") == int(TaskEvent.EVICT)).groupBy(
        "scheduling_class", "machine_id", "timestamp", "priority", *KEY).agg(
            F.count("*").alias("n")).withColumn("slot", floor_div("timestamp", CAUSE_MICROS))

    def is_near(sign: Column) -> Column:
        return ((sign["last"] >= F.col("timestamp") - CAUSE_MICROS)
                & (sign["first"] - CAUSE_MICROS <= F.col("timestamp")))

    def is_removal(sign: Column) -> Column:
        return sign["job_id"].isNull() & is_near(sign)

    def is_preemption(sign: Column) -> Column:
        other = (sign["job_id"] != F.col("job_id")) | (sign["task_index"] != F.col("task_index"))
        return other & (sign["priority"] > F.col("priority")) & is_near(sign)

    judged = evictions.join(_possible_causes(task_events, machine_events),
                            ["machine_id", "slot"], "left")
    cause = (F.when(~_is_real_time(), "unknown")
             .when(F.exists("signs", is_removal), "machine_removed")
             .when(F.exists("signs", is_preemption), "preempted").otherwise("unknown"))
    counts = judged.groupBy("scheduling_class", cause.alias("cause")).agg(
        F.sum("n").alias("n_evictions"))
    # one row per class and cause from here on
    of_class = F.sum("n_evictions").over(Window.partitionBy("scheduling_class"))
    return counts.select("*", percentage("n_evictions", of_class).alias("pct"))


def eviction_survival(task_events: DataFrame) -> DataFrame:
    """Share of runs not yet evicted after a given time, per scheduling class (Kaplan-Meier).

    Runs that ended otherwise, or still ran at the end of the trace, count as at risk for as
    long as they were seen. Runs whose start is unknown are left out.
    """
    seen = task_runs(task_events).where(
        (F.col("start_time") != BEFORE_WINDOW) & (F.col("start_time") < TRACE_END))
    stop = F.least(F.coalesce("end_time", F.lit(TRACE_END)), F.lit(TRACE_END))
    evicted = (F.col("end_event_type") == int(TaskEvent.EVICT)) & (F.col("end_time") <= TRACE_END)
    group, order = ["scheduling_class"], ["duration"]
    durations = cut_sequences(
        seen.groupBy("scheduling_class", (stop - F.col("start_time")).alias("duration")).agg(
            F.count("*").alias("n_runs"), F.count_if(evicted).alias("n_evicted")), group, order)
    totals = durations.groupBy(F.col("scheduling_class").alias("of_class")).agg(
        F.sum("n_runs").alias("n_class"))
    at_risk = scan(durations, group, order, sums={"n_shorter": F.col("n_runs")}).where(
        "n_evicted > 0").join(totals, F.col("scheduling_class").eqNullSafe(F.col("of_class"))).withColumn(
            "n_at_risk", F.col("n_class") - F.col("n_shorter"))
    # the product of all shares so far, as a sum of logarithms; only a last row can reach 0
    kept = F.when(F.col("n_evicted") < F.col("n_at_risk"),
                  F.log1p(-F.col("n_evicted") / F.col("n_at_risk")))
    return scan(at_risk, group, order, sums={"log_before": kept}).select(
        "scheduling_class", "duration", "n_at_risk", "n_evicted",
        F.coalesce(F.exp(F.col("log_before") + kept), F.lit(0.0)).alias("survival"))


def slow_machines(task_events: DataFrame) -> DataFrame:
    """Machines by how many finished runs took over 1.5 times their job's usual (median) duration.

    Only jobs that ran on several machines can tell a slow machine from a long job.
    `lost_seconds` is what the slow runs took beyond the usual duration.
    """
    duration = F.col("end_time") - F.col("start_time")
    runs = materialize(
        task_runs(task_events).where(
            (F.col("end_event_type") == int(TaskEvent.FINISH)) & F.col("machine_id").isNotNull()
            & _is_real_time("start_time") & _is_real_time("end_time") & (duration > 0)).groupBy(
                "job_id", "machine_id", duration.alias("duration")).agg(F.count("*").alias("n")),
        "finished-runs")
    jobs = runs.groupBy("job_id").agg(
        F.sum("n").alias("n_job"), (F.min("machine_id") < F.max("machine_id")).alias("is_spread")).where(
            "is_spread")
    counts = runs.groupBy("job_id", "duration").agg(F.sum("n").alias("n"))
    ranked = scan(cut_sequences(counts, ["job_id"], ["duration"]), ["job_id"], ["duration"],
                  sums={"n_shorter": F.col("n")})
    middle = F.ceil(F.col("n_job") / 2)
    usual = ranked.join(jobs, "job_id").where(
        (F.col("n_shorter") < middle) & (middle <= F.col("n_shorter") + F.col("n"))).select(
            "job_id", F.col("duration").alias("usual"))
    is_slow = F.col("duration") * 2 > F.col("usual") * 3
    beyond = (F.col("duration") - F.col("usual")) * F.col("n")
    return runs.join(usual, "job_id").groupBy("machine_id").agg(
        F.sum("n").alias("n_runs"), F.sum(F.when(is_slow, F.col("n")).otherwise(0)).alias("n_slow"),
        to_seconds(F.sum(F.when(is_slow, beyond).otherwise(0))).alias("lost_seconds")).select(
            "machine_id", "n_runs", "n_slow", (F.col("n_slow") / F.col("n_runs")).alias("slow_share"),
            "lost_seconds")


eviction_causes_job = on_trace(eviction_causes, "task_events", "machine_events", ordered=False)
eviction_survival_job = on_trace(eviction_survival, "task_events")
slow_machines_job = on_trace(slow_machines, "task_events")


# Expected results in DuckDB SQL over views named after the logs.

EVICTION_CAUSES_SQL = f"""
WITH e AS (SELECT *, row_number() OVER () AS n FROM task_events WHERE event_type = 2),
r AS (SELECT * FROM e WHERE timestamp NOT IN (0, {AFTER_WINDOW})),
m AS (SELECT DISTINCT n FROM r JOIN machine_events m ON m.machine_id = r.machine_id AND m.event_type = 1
        AND m.timestamp NOT IN (0, {AFTER_WINDOW}) AND abs(m.timestamp - r.timestamp) <= {CAUSE_MICROS}),
p AS (SELECT DISTINCT n FROM r JOIN task_events t ON t.machine_id = r.machine_id AND t.event_type = 1
        AND t.priority > r.priority AND (t.job_id, t.task_index) <> (r.job_id, r.task_index)
        AND t.timestamp NOT IN (0, {AFTER_WINDOW}) AND abs(t.timestamp - r.timestamp) <= {CAUSE_MICROS}),
c AS (SELECT scheduling_class, CASE WHEN n IN (FROM m) THEN 'machine_removed'
               WHEN n IN (FROM p) THEN 'preempted' ELSE 'unknown' END AS cause, count(*) AS n_evictions
      FROM e GROUP BY 1, 2)
SELECT *, 100 * n_evictions / sum(n_evictions) OVER (PARTITION BY scheduling_class) AS pct FROM c"""

_RUNS = """
WITH t AS (SELECT *, row_number() OVER () AS pos FROM task_events),
e AS (SELECT *, coalesce(sum((event_type BETWEEN 2 AND 6)::INT) OVER (
        PARTITION BY job_id, task_index ORDER BY timestamp, pos
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS part FROM t),
r AS (SELECT job_id, task_index, part, min(timestamp) FILTER (WHERE event_type IN (1, 8)) AS start_time,
             arg_min(struct_pack(m := machine_id, c := scheduling_class), (timestamp, pos))
               FILTER (WHERE event_type IN (1, 8)) AS started,
             max(timestamp) FILTER (WHERE event_type BETWEEN 2 AND 6) AS end_time,
             max(event_type) FILTER (WHERE event_type BETWEEN 2 AND 6) AS end_event_type
      FROM e GROUP BY ALL HAVING start_time IS NOT NULL)"""

EVICTION_SURVIVAL_SQL = f"""{_RUNS},
s AS (SELECT started.c AS scheduling_class, least(coalesce(end_time, {TRACE_END}), {TRACE_END}) - start_time
               AS duration, coalesce(end_event_type = 2 AND end_time <= {TRACE_END}, false) AS evicted
      FROM r WHERE start_time <> 0 AND start_time < {TRACE_END}),
d AS (SELECT scheduling_class, duration, count(*) AS n, count(*) FILTER (WHERE evicted) AS n_evicted
      FROM s GROUP BY ALL),
a AS (SELECT *, sum(n) OVER (PARTITION BY scheduling_class ORDER BY duration DESC) AS n_at_risk FROM d)
SELECT scheduling_class, duration, n_at_risk::BIGINT AS n_at_risk, n_evicted,
       product(1 - n_evicted / n_at_risk) OVER (PARTITION BY scheduling_class ORDER BY duration) AS survival
FROM a WHERE n_evicted > 0"""

SLOW_MACHINES_SQL = f"""{_RUNS},
f AS (SELECT job_id, started.m AS machine_id, end_time - start_time AS duration FROM r
      WHERE end_event_type = 4 AND started.m IS NOT NULL AND start_time <> 0
        AND end_time <> {AFTER_WINDOW} AND end_time > start_time),
u AS (SELECT job_id, list_sort(list(duration))[((count(*) + 1) // 2)::INT] AS usual
      FROM f GROUP BY job_id HAVING count(DISTINCT machine_id) > 1)
SELECT machine_id, count(*) AS n_runs, count(*) FILTER (WHERE duration > 1.5 * usual) AS n_slow,
       n_slow / n_runs AS slow_share,
       coalesce(sum(duration - usual) FILTER (WHERE duration > 1.5 * usual), 0) / 1e6 AS lost_seconds
FROM f JOIN u USING (job_id) GROUP BY machine_id"""
