"""Requested against used resources of finished and evicted tasks.

Used disk is a task's peak `mean_local_disk_space_used` over all its usage rows,
whatever run or machine. Requested disk, for cohort c (4 FINISH or 2 EVICT), is
the largest non-null `resource_req_disk` on the task's rows of event type c.
Both sides are reduced to one row per task before the join, and both come out
of their aggregation hash-partitioned by (job_id, task_index), so the join needs
no further shuffle. A task evicted and later finished is in both cohorts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.functions.columns import format_fixed, safe_ratio
from tracelens.operators.aggregates import approx_quantiles, cohort_means, nearest_rank_quantiles
from tracelens.operators.rows import filter_event_types, filter_present
from tracelens.plans.common import on_trace
from tracelens.schemas import MICROS_PER_HOUR, TASK_KEY, TaskEvent

KEY = list(TASK_KEY)
FINISH, EVICT = int(TaskEvent.FINISH), int(TaskEvent.EVICT)
COHORTS = (FINISH, EVICT)
QUANTILES = (0.5, 0.9, 0.99)


def _requests_per_task(task_events: DataFrame, request_col: str, *,
                       class_of_last: bool = False) -> DataFrame:
    """Per task: the largest non-null request on its FINISH and on its EVICT rows."""
    ev = F.col("event_type")
    aggs = [F.max(F.when(ev == c, F.col(request_col))).alias(f"req_{c}") for c in COHORTS]
    if class_of_last:
        order = F.struct("timestamp", "pos")
        aggs += [F.max_by(F.struct("scheduling_class"), F.when(ev == c, order)).alias(f"cls_{c}")
                 for c in COHORTS]
    return filter_event_types(task_events, *COHORTS).groupBy(*KEY).agg(*aggs)


def max_disk_request_per_task(task_events: DataFrame) -> DataFrame:
    """Per (task, FINISH or EVICT): the largest non-null disk request on those rows."""
    rows = filter_present(filter_event_types(task_events, *COHORTS), "resource_req_disk")
    return rows.groupBy(*KEY, "event_type").agg(F.max("resource_req_disk").alias("max_req_disk"))


def peak_disk_usage_per_task(task_usage: DataFrame) -> DataFrame:
    """Per task with usage rows: peak local disk used and number of windows."""
    return task_usage.groupBy(*KEY).agg(
        F.max("mean_local_disk_space_used").alias("peak_disk_used"),
        F.count(F.lit(1)).alias("n_windows"))


def _used_per_task(task_usage: DataFrame, used_col: str) -> DataFrame:
    return task_usage.groupBy(*KEY).agg(F.max(used_col).alias("used"))


def join_requested_used(requested: DataFrame, used: DataFrame) -> DataFrame:
    """Inner join of per-task requests and per-task usage on both key columns.

    Both sides hold one row per task, so the join is one-to-one; tasks without
    a usage value are dropped, and NULL keys never match. Both sides come out of
    their aggregation hash-partitioned by the key, so no side is re-shuffled,
    and neither is broadcast by hint since both grow with the task count.
    """
    return requested.join(filter_present(used, "used"), KEY)


def _ratios(task_events: DataFrame, task_usage: DataFrame, request_col: str, used_col: str, *,
            class_of_last: bool = False) -> DataFrame:
    """One row per (cohort, task) having both a request and a used value."""
    requested = _requests_per_task(task_events, request_col, class_of_last=class_of_last)
    joined = join_requested_used(requested, _used_per_task(task_usage, used_col))
    cohort_rows = F.array(*[
        F.struct(F.lit(c).alias("event_type"), F.col(f"req_{c}").alias("requested"),
                 *([F.col(f"cls_{c}.scheduling_class").alias("scheduling_class")]
                   if class_of_last else []))
        for c in COHORTS])
    return (joined.select(*KEY, "used", F.inline(cohort_rows))
            .where(F.col("requested").isNotNull())
            .select("event_type", *KEY, "requested", "used",
                    safe_ratio("used", "requested").alias("ratio"),
                    *(["scheduling_class"] if class_of_last else [])))


def task_disk_ratios(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Per (cohort, task): requested disk, peak used disk and used / requested.

    The ratio is 0.0 when the request is 0; ratios above 1 are kept. Tasks
    missing a request in the cohort or any usage value are left out.
    """
    return _ratios(task_events, task_usage, "resource_req_disk", "mean_local_disk_space_used")


def disk_usage_ratio(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Mean used-to-requested disk ratio of finished and of evicted tasks.

    Exactly two rows (event_type 4 and 2) with the cohort size, the unweighted
    mean ratio (0.0 for an empty cohort) and the same as a percentage.
    """
    means = cohort_means(task_disk_ratios(task_events, task_usage), "event_type", "ratio", COHORTS)
    return means.select("event_type", "n_tasks", "avg_ratio",
                        (F.col("avg_ratio") * 100).alias("avg_pct"))


def disk_ratio_report_lines(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Printable comparison lines: ratio to four decimals, percentage to two."""
    ratios = disk_usage_ratio(task_events, task_usage)
    label = (F.when(F.col("event_type") == FINISH, F.lit("Average ratio (FINISHED tasks) = "))
             .otherwise(F.lit("Average ratio (EVICTED tasks)  = ")))
    line = F.concat(label, format_fixed("avg_ratio", 4), F.lit("  ("),
                    format_fixed("avg_pct", 2), F.lit("%)"))
    return ratios.select("event_type", line.alias("line"))


def disk_ratio_percentiles(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of the ratio per cohort."""
    ratios = task_disk_ratios(task_events, task_usage)
    return nearest_rank_quantiles(ratios, ["event_type"], "ratio", QUANTILES)


def cpu_usage_percentiles_by_class(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Exact nearest-rank percentiles of peak CPU use over request, per scheduling class.

    Counts finished tasks that have a request and a usage value; a task's class is
    that of its last FINISH event.
    """
    ratios = _ratios(task_events, task_usage, "resource_req_cpu", "mean_cpu_usage_rate",
                     class_of_last=True).where(F.col("event_type") == FINISH)
    no_class = -1  # stands for NULL while groups are joined
    ratios = ratios.select(F.coalesce("scheduling_class", F.lit(no_class)).alias("_class"), "ratio")
    sizes = ratios.groupBy("_class").agg(F.count("ratio").alias("n_tasks"))
    return nearest_rank_quantiles(ratios, ["_class"], "ratio", QUANTILES).join(
        sizes, "_class").select(F.nullif("_class", F.lit(no_class)).alias("scheduling_class"),
                                "quantile", "n_tasks", "value")


def approx_disk_ratio_quantiles(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of the ratio per cohort, rank error <= 0.01%."""
    ratios = task_disk_ratios(task_events, task_usage)
    return approx_quantiles(ratios, ["event_type"], "ratio", QUANTILES)


def disk_usage_ratio_by_class(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Mean disk ratio per cohort and class of the task's last row of that type."""
    ratios = _ratios(task_events, task_usage, "resource_req_disk",
                     "mean_local_disk_space_used", class_of_last=True)
    return ratios.groupBy("event_type", "scheduling_class").agg(
        F.count(F.lit(1)).alias("n_tasks"), F.avg("ratio").alias("avg_ratio"))


def cpu_memory_usage_ratio(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Mean peak-use-over-request of CPU and memory for finished and evicted tasks.

    Per task, the largest request of each cohort and the peak use are joined
    once; one global aggregate then takes a count and a mean per (cohort,
    resource), and its single row is unpivoted into the four result rows.
    """
    ev = F.col("event_type")
    resources = {"cpu": ("resource_req_cpu", "mean_cpu_usage_rate"),
                 "memory": ("resource_req_ram", "canonical_memory_usage")}
    requested = filter_event_types(task_events, *COHORTS).groupBy(*KEY).agg(
        *[F.max(F.when(ev == c, F.col(req))).alias(f"{res}_req_{c}")
          for c in COHORTS for res, (req, _) in resources.items()])
    used = task_usage.groupBy(*KEY).agg(
        *[F.max(use).alias(f"{res}_used") for res, (_, use) in resources.items()])
    joined = requested.join(used, KEY)
    aggs, rows = [], []
    for c in COHORTS:
        for res in resources:
            req, use = F.col(f"{res}_req_{c}"), F.col(f"{res}_used")
            both = req.isNotNull() & use.isNotNull()
            aggs += [F.count_if(both).alias(f"_n_{res}_{c}"),
                     F.avg(F.when(both, safe_ratio(use, req))).alias(f"_a_{res}_{c}")]
            rows.append(F.struct(F.lit(c).cast("int").alias("event_type"),
                                 F.lit(res).alias("resource"),
                                 F.col(f"_n_{res}_{c}").cast("bigint").alias("n_tasks"),
                                 F.coalesce(F.col(f"_a_{res}_{c}"), F.lit(0.0)).alias("avg_ratio")))
    return joined.agg(*aggs).select(F.inline(F.array(*rows)))


def top_disk_overusers(task_events: DataFrame, task_usage: DataFrame, k: int = 20) -> DataFrame:
    """The `k` finished tasks with the highest used-to-requested disk ratio.

    A distributed top-k (each task keeps its k best rows before one small
    merge); ranks are then assigned over those k rows only.
    """
    ratios = task_disk_ratios(task_events, task_usage).where(F.col("event_type") == FINISH)
    order = [F.col("ratio").desc(), F.col("job_id").asc(), F.col("task_index").asc()]
    top = ratios.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      *KEY, "requested", "used", "ratio")


def finished_tasks_without_usage(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Tasks with a FINISH event and no usage row at all.

    Both sides are reduced to distinct tasks first (each task collapses its own
    repeats before the shuffle), so a task with a huge number of usage rows is
    one row in the anti-join.
    """
    finished = task_events.where(F.col("event_type") == FINISH).select(*KEY).distinct()
    return finished.join(task_usage.select(*KEY).distinct(), KEY, "left_anti")


def usage_without_task_events(task_usage: DataFrame, task_events: DataFrame) -> DataFrame:
    """Tasks with usage rows but no task event, with their number of usage rows.

    The task events are reduced to distinct tasks before the anti-join, so a
    task with a huge number of events is one row there.
    """
    counts = task_usage.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_windows"))
    return counts.join(task_events.select(*KEY).distinct(), KEY, "left_anti")


def disk_growth_forecast(task_usage: DataFrame, task_events: DataFrame) -> DataFrame:
    """Per task and machine: how fast local disk use grows, and when it passes the request.

    Growth is the slope of the least-squares line through the distinct measurements. Hours left
    are 0 where the last value has reached the request, and NULL where use does not grow.
    """
    place = [*KEY, "machine_id"]
    points = task_usage.select(*place, "end_time", F.col("mean_local_disk_space_used").alias("used")).where(
        F.col("used").isNotNull()).distinct()
    slope = F.regr_slope("used", F.col("end_time") / MICROS_PER_HOUR)
    growth = F.when(F.min("end_time") < F.max("end_time"),
                    F.when(F.abs(slope) <= 1e-9, F.lit(0.0)).otherwise(slope))
    lines = points.groupBy(*place).agg(
        F.count("*").alias("n_points"), F.max(F.struct("end_time", "used"))["used"].alias("last_used"),
        growth.alias("growth_per_hour"))
    requests = task_events.groupBy(*KEY).agg(F.max("resource_req_disk").alias("requested"))
    left = F.col("requested") - F.col("last_used")
    return lines.join(requests, KEY, "left").select(
        *place, "n_points", "last_used", "growth_per_hour", "requested",
        F.when(left <= 0, F.lit(0.0)).when(F.col("growth_per_hour") > 0, left / F.col("growth_per_hour"))
        .alias("hours_left"))


max_disk_request_per_task_job = on_trace(max_disk_request_per_task, "task_events", ordered=False)
peak_disk_usage_per_task_job = on_trace(peak_disk_usage_per_task, "task_usage", ordered=False)
task_disk_ratios_job = on_trace(task_disk_ratios, "task_events", "task_usage", ordered=False)
disk_usage_ratio_job = on_trace(disk_usage_ratio, "task_events", "task_usage", ordered=False)
disk_ratio_report_lines_job = on_trace(disk_ratio_report_lines, "task_events", "task_usage", ordered=False)
disk_ratio_percentiles_job = on_trace(disk_ratio_percentiles, "task_events", "task_usage", ordered=False)
approx_disk_ratio_quantiles_job = on_trace(approx_disk_ratio_quantiles, "task_events", "task_usage", ordered=False)
cpu_usage_percentiles_by_class_job = on_trace(
    cpu_usage_percentiles_by_class, "task_events", "task_usage")
disk_usage_ratio_by_class_job = on_trace(disk_usage_ratio_by_class, "task_events", "task_usage")
cpu_memory_usage_ratio_job = on_trace(cpu_memory_usage_ratio, "task_events", "task_usage", ordered=False)
top_disk_overusers_job = on_trace(top_disk_overusers, "task_events", "task_usage", ordered=False)
finished_tasks_without_usage_job = on_trace(finished_tasks_without_usage, "task_events", "task_usage", ordered=False)
usage_without_task_events_job = on_trace(usage_without_task_events, "task_usage", "task_events", ordered=False)
disk_growth_forecast_job = on_trace(disk_growth_forecast, "task_usage", "task_events", ordered=False)


# Expected-result SQL (DuckDB) over views named after the logs.
DISK_GROWTH_FORECAST_SQL = """
WITH p AS (SELECT DISTINCT job_id, task_index, machine_id, end_time, mean_local_disk_space_used AS used
           FROM task_usage WHERE mean_local_disk_space_used IS NOT NULL),
l AS (SELECT job_id, task_index, machine_id, count(*) AS n_points, max((end_time, used))[2] AS last_used,
             CASE WHEN count(DISTINCT end_time) > 1 THEN regr_slope(used, end_time / 3.6e9) END AS slope
      FROM p GROUP BY ALL),
g AS (SELECT *, CASE WHEN abs(slope) <= 1e-9 THEN 0 ELSE slope END AS growth_per_hour FROM l),
r AS (SELECT job_id, task_index, max(resource_req_disk) AS requested FROM task_events GROUP BY ALL)
SELECT job_id, task_index, machine_id, n_points, last_used, growth_per_hour, requested,
       CASE WHEN last_used >= requested THEN 0 WHEN growth_per_hour > 0
            THEN (requested - last_used) / growth_per_hour END AS hours_left
FROM g LEFT JOIN r USING (job_id, task_index)"""

MAX_DISK_REQUEST_PER_TASK_SQL = """
SELECT job_id, task_index, event_type, max(resource_req_disk) AS max_req_disk FROM task_events
WHERE event_type IN (4, 2) AND resource_req_disk IS NOT NULL GROUP BY 1, 2, 3"""

PEAK_DISK_USAGE_PER_TASK_SQL = """
SELECT job_id, task_index, max(mean_local_disk_space_used) AS peak_disk_used,
       count(*)::BIGINT AS n_windows FROM task_usage GROUP BY 1, 2"""

_RATIOS = """
WITH req AS (SELECT job_id, task_index, event_type, max(resource_req_disk) AS requested
             FROM task_events WHERE event_type IN (4, 2) AND resource_req_disk IS NOT NULL
             GROUP BY 1, 2, 3),
used AS (SELECT job_id, task_index, max(mean_local_disk_space_used) AS used FROM task_usage
         GROUP BY 1, 2 HAVING max(mean_local_disk_space_used) IS NOT NULL),
r AS (SELECT req.event_type, req.job_id, req.task_index, requested, used,
        CASE WHEN requested = 0 THEN 0.0 ELSE used / requested END AS ratio
      FROM req JOIN used ON req.job_id = used.job_id AND req.task_index = used.task_index)"""

TASK_DISK_RATIOS_SQL = _RATIOS + """
SELECT event_type, job_id, task_index, requested, used, ratio FROM r"""

DISK_USAGE_RATIO_SQL = _RATIOS + """,
c AS (SELECT * FROM (VALUES (4), (2)) v(event_type))
SELECT c.event_type, count(r.ratio)::BIGINT AS n_tasks, coalesce(avg(r.ratio), 0.0) AS avg_ratio,
       100 * coalesce(avg(r.ratio), 0.0) AS avg_pct
FROM c LEFT JOIN r ON c.event_type = r.event_type GROUP BY c.event_type"""

DISK_RATIO_PERCENTILES_SQL = _RATIOS + """,
q AS (SELECT * FROM (VALUES (0.5), (0.9), (0.99)) v(quantile)),
o AS (SELECT event_type, ratio, row_number() OVER (PARTITION BY event_type ORDER BY ratio) AS rn,
        count(*) OVER (PARTITION BY event_type) AS n FROM r)
SELECT o.event_type, q.quantile::DOUBLE AS quantile, o.ratio AS value
FROM o JOIN q ON o.rn = greatest(ceil(q.quantile * o.n), 1)"""

DISK_USAGE_RATIO_BY_CLASS_SQL = """
WITH t AS (SELECT *, row_number() OVER () AS pos FROM task_events),
req AS (SELECT job_id, task_index, event_type, max(resource_req_disk) AS requested,
          arg_max_null(scheduling_class, (timestamp, pos)) AS scheduling_class
        FROM t WHERE event_type IN (4, 2) GROUP BY 1, 2, 3),
used AS (SELECT job_id, task_index, max(mean_local_disk_space_used) AS used FROM task_usage
         GROUP BY 1, 2),
r AS (SELECT req.event_type, req.scheduling_class,
        CASE WHEN requested = 0 THEN 0.0 ELSE used / requested END AS ratio
      FROM req JOIN used ON req.job_id = used.job_id AND req.task_index = used.task_index
      WHERE requested IS NOT NULL AND used IS NOT NULL)
SELECT event_type, scheduling_class, count(*)::BIGINT AS n_tasks, avg(ratio) AS avg_ratio
FROM r GROUP BY 1, 2"""

CPU_MEMORY_USAGE_RATIO_SQL = """
WITH req AS (SELECT job_id, task_index, event_type, max(resource_req_cpu) AS cpu_req,
               max(resource_req_ram) AS mem_req
             FROM task_events WHERE event_type IN (4, 2) GROUP BY 1, 2, 3),
used AS (SELECT job_id, task_index, max(mean_cpu_usage_rate) AS cpu_used,
           max(canonical_memory_usage) AS mem_used FROM task_usage GROUP BY 1, 2),
j AS (SELECT req.*, cpu_used, mem_used FROM req JOIN used
      ON req.job_id = used.job_id AND req.task_index = used.task_index),
p AS (SELECT event_type, 'cpu' AS resource,
        CASE WHEN cpu_req = 0 THEN 0.0 ELSE cpu_used / cpu_req END AS ratio
      FROM j WHERE cpu_req IS NOT NULL AND cpu_used IS NOT NULL
      UNION ALL
      SELECT event_type, 'memory', CASE WHEN mem_req = 0 THEN 0.0 ELSE mem_used / mem_req END
      FROM j WHERE mem_req IS NOT NULL AND mem_used IS NOT NULL),
c AS (SELECT * FROM (VALUES (4, 'cpu'), (4, 'memory'), (2, 'cpu'), (2, 'memory')) v(event_type, resource))
SELECT c.event_type, c.resource, count(p.ratio)::BIGINT AS n_tasks,
       coalesce(avg(p.ratio), 0.0) AS avg_ratio
FROM c LEFT JOIN p ON c.event_type = p.event_type AND c.resource = p.resource
GROUP BY c.event_type, c.resource"""

TOP_DISK_OVERUSERS_SQL = _RATIOS + """
SELECT (row_number() OVER (ORDER BY ratio DESC, job_id, task_index))::INTEGER AS rank,
       job_id, task_index, requested, used, ratio
FROM r WHERE event_type = 4 ORDER BY rank LIMIT 20"""

FINISHED_TASKS_WITHOUT_USAGE_SQL = """
SELECT DISTINCT job_id, task_index FROM task_events t WHERE event_type = 4
AND NOT EXISTS (SELECT 1 FROM task_usage u WHERE u.job_id = t.job_id AND u.task_index = t.task_index)"""

USAGE_WITHOUT_TASK_EVENTS_SQL = """
SELECT job_id, task_index, count(*)::BIGINT AS n_windows FROM task_usage u
WHERE NOT EXISTS (SELECT 1 FROM task_events t WHERE u.job_id = t.job_id AND u.task_index = t.task_index)
GROUP BY 1, 2"""

DISK_RATIO_REPORT_LINES_SQL = """
WITH d AS (""" + DISK_USAGE_RATIO_SQL + """)
SELECT event_type,
       CASE WHEN event_type = 4 THEN 'Average ratio (FINISHED tasks) = '
            ELSE 'Average ratio (EVICTED tasks)  = ' END
         || printf('%.4f', avg_ratio) || '  (' || printf('%.2f', avg_pct) || '%)' AS line
FROM d"""
