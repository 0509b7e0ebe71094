"""Jobs and the recurring programs they belong to: what they cost and where they run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelens.functions.columns import percentage, to_seconds
from tracelens.plans.common import on_trace
from tracelens.schemas import TaskEvent
from tracelens.session import materialize


def program_resource_costs(job_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Jobs, CPU time and memory time per program, and its share of all CPU time.

    A program is the logical name that its jobs share; a job without one, or without job
    events, belongs to the program NULL.
    """
    seconds = to_seconds(F.col("end_time") - F.col("start_time"))

    def cost(rate: str) -> Column:
        return F.when(F.col("end_time") > F.col("start_time"), F.col(rate) * seconds)

    named = job_events.select("job_id", "logical_job_name", F.when(
        F.col("logical_job_name").isNotNull(), F.struct("timestamp", "pos")).alias("place"))
    used = task_usage.select("job_id", cost("mean_cpu_usage_rate").alias("cpu"),
                             cost("canonical_memory_usage").alias("memory"))
    jobs = named.unionByName(used, allowMissingColumns=True).groupBy("job_id").agg(
        F.min_by("logical_job_name", "place").alias("logical_job_name"),
        F.sum("cpu").alias("cpu"), F.sum("memory").alias("memory"))
    programs = materialize(jobs.groupBy("logical_job_name").agg(
        F.count("*").alias("n_jobs"), F.coalesce(F.sum("cpu"), F.lit(0.0)).alias("cpu_seconds"),
        F.coalesce(F.sum("memory"), F.lit(0.0)).alias("memory_seconds")), "program-costs")
    total = programs.agg(F.sum("cpu_seconds")).scalar()
    return programs.select("*", percentage("cpu_seconds", total).alias("cpu_pct"))


def job_machine_spread(task_events: DataFrame) -> DataFrame:
    """On how many machines each job's tasks were placed, and the largest share on one of them.

    A task that was placed again elsewhere counts on each of its machines.
    """
    placed = task_events.where((F.col("event_type") == int(TaskEvent.SCHEDULE))
                               & F.col("machine_id").isNotNull())
    tasks = placed.select("job_id", "task_index").distinct().groupBy("job_id").agg(
        F.count("*").alias("n_tasks"))
    machines = placed.select("job_id", "machine_id", "task_index").distinct().groupBy(
        "job_id", "machine_id").agg(F.count("*").alias("n")).groupBy("job_id").agg(
            F.count("*").alias("n_machines"), F.max("n").alias("top_machine_tasks"))
    return tasks.join(machines, "job_id").select(
        "*", (F.col("top_machine_tasks") / F.col("n_tasks")).alias("top_machine_share"))


program_resource_costs_job = on_trace(program_resource_costs, "job_events", "task_usage")
job_machine_spread_job = on_trace(job_machine_spread, "task_events", ordered=False)


# Expected results in DuckDB SQL over views named after the logs.

PROGRAM_RESOURCE_COSTS_SQL = """
WITH e AS (SELECT *, row_number() OVER () AS pos FROM job_events),
n AS (SELECT job_id, arg_min(logical_job_name, (timestamp, pos)) AS logical_job_name
      FROM e WHERE logical_job_name IS NOT NULL GROUP BY job_id),
j AS (SELECT job_id FROM job_events UNION SELECT job_id FROM task_usage),
u AS (SELECT job_id, sum(mean_cpu_usage_rate * (end_time - start_time) / 1e6) AS cpu,
             sum(canonical_memory_usage * (end_time - start_time) / 1e6) AS memory
      FROM task_usage WHERE end_time > start_time GROUP BY job_id),
p AS (SELECT logical_job_name, count(*) AS n_jobs, coalesce(sum(cpu), 0) AS cpu_seconds,
             coalesce(sum(memory), 0) AS memory_seconds
      FROM j LEFT JOIN n USING (job_id) LEFT JOIN u USING (job_id) GROUP BY logical_job_name)
SELECT *, 100 * cpu_seconds / nullif(sum(cpu_seconds) OVER (), 0) AS cpu_pct FROM p"""

JOB_MACHINE_SPREAD_SQL = """
WITH p AS (SELECT job_id, machine_id, task_index FROM task_events
           WHERE event_type = 1 AND machine_id IS NOT NULL),
m AS (SELECT job_id, machine_id, count(DISTINCT task_index) AS n FROM p GROUP BY ALL),
t AS (SELECT job_id, count(DISTINCT task_index) AS n_tasks FROM p GROUP BY job_id)
SELECT job_id, n_tasks, count(*) AS n_machines, max(n) AS top_machine_tasks, max(n) / n_tasks AS top_machine_share
FROM m JOIN t USING (job_id) GROUP BY job_id, n_tasks"""
