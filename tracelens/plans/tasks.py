"""Task- and job-log analyses: eviction rates, transitions, waits and summaries.

A task is (job_id, task_index). Its events are ordered by timestamp, ties by
arrival position. A run starts at SCHEDULE or UPDATE_RUNNING; the pair of that
event and the next one of the task is evicted when the next is EVICT, and not
evicted when it is FINISH, KILL or LOST (FAIL is neither).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.functions.columns import format_fixed, leading_char, task_id
from tracelens.operators.aggregates import nearest_rank_quantiles, rate_table
from tracelens.operators.rows import sort_small_result
from tracelens.operators.sequences import classify_transitions, consecutive_pairs, first_per_key
from tracelens.plans.common import on_trace
from tracelens.schemas import (
    AFTER_WINDOW,
    BEFORE_WINDOW,
    NOT_EVICTED_ENDS,
    RUNNING_STATES,
    TASK_KEY,
    TaskEvent,
)
from tracelens.session import materialize

KEY = list(TASK_KEY)


def task_event_pairs(task_events: DataFrame) -> DataFrame:
    """Every task event with the previous event of the same task (NULL if first)."""
    pairs = consecutive_pairs(task_events, KEY, ["timestamp", "event_type", "scheduling_class"])
    return pairs.select(*KEY, "timestamp", "event_type", "scheduling_class",
                        "prev_timestamp", "prev_event_type", "prev_scheduling_class")


def labelled_runs(task_events: DataFrame, carry=("scheduling_class",)) -> DataFrame:
    """Task event pairs labelled `evicted` / `not_evicted` when they end a run.

    `carry` columns of the earlier event come along as `prev_<c>`.
    """
    pairs = consecutive_pairs(task_events, KEY, ["event_type", *carry])
    labelled = classify_transitions(pairs, RUNNING_STATES, [TaskEvent.EVICT], NOT_EVICTED_ENDS)
    return labelled.withColumnRenamed("hit", "evicted").withColumnRenamed("miss", "not_evicted")


def eviction_probability_by(task_events: DataFrame, group_col: str) -> DataFrame:
    """Eviction counts and probability per value of `group_col` of the run's start.

    Every value seen on any row appears (NULL as its own group), with 0.0 when
    it has no counted run. Each row contributes its own value with zero counts
    and, for its pair, the earlier row's value with the pair's labels, so a
    single aggregation covers both without a join.
    """
    pairs = labelled_runs(task_events, [group_col])
    prev_group = F.when(F.col("has_prev"), F.col(f"prev_{group_col}")).otherwise(F.col(group_col))
    both = pairs.select(F.inline(F.array(
        F.struct(F.col(group_col).alias("g"), F.lit(False).alias("e"), F.lit(False).alias("n")),
        F.struct(prev_group.alias("g"), F.col("evicted").alias("e"),
                 F.col("not_evicted").alias("n")),
    ))).withColumnRenamed("g", group_col)
    return rate_table(both, group_col, "e", "n")


def eviction_probability(task_events: DataFrame) -> DataFrame:
    """Share of task runs ending in eviction per scheduling class, sorted by class."""
    # One row per scheduling class (0-3 and NULL in the trace).
    return sort_small_result(eviction_probability_by(task_events, "scheduling_class"),
                             F.col("scheduling_class").asc_nulls_first())


def eviction_probability_by_priority(task_events: DataFrame) -> DataFrame:
    """Share of task runs ending in eviction per priority of the run's start."""
    return eviction_probability_by(task_events, "priority")


def eviction_probability_by_user(task_events: DataFrame) -> DataFrame:
    """Share of task runs ending in eviction per task owner (compared exactly)."""
    return eviction_probability_by(task_events, "user_name")


def eviction_report_lines(task_events: DataFrame) -> DataFrame:
    """Printable lines 'Scheduling Class <c>: <p>%' with two decimals."""
    probs = eviction_probability(task_events)
    label = F.coalesce(F.col("scheduling_class").cast("string"), F.lit("null"))
    line = F.concat(F.lit("Scheduling Class "), label, F.lit(": "),
                    format_fixed(F.col("probability") * 100, 2), F.lit("%"))
    return probs.select("scheduling_class", line.alias("line"))


def event_transition_counts(task_events: DataFrame) -> DataFrame:
    """Consecutive task event pairs counted by (earlier class, from type, to type)."""
    pairs = consecutive_pairs(task_events, KEY, ["event_type", "scheduling_class"])
    return (pairs.where("has_prev")
            .groupBy(F.col("prev_scheduling_class").alias("scheduling_class"),
                     F.col("prev_event_type").alias("from_event_type"),
                     F.col("event_type").alias("to_event_type"))
            .agg(F.count(F.lit(1)).alias("n_pairs")))


def scheduling_classes_seen(task_events: DataFrame) -> DataFrame:
    """Distinct scheduling classes in the task log (NULL once if present)."""
    return task_events.select("scheduling_class").distinct()


def _pooled_classes(job_events: DataFrame, task_events: DataFrame) -> DataFrame:
    return job_events.select("scheduling_class").unionByName(task_events.select("scheduling_class"))


def scheduling_class_distribution(job_events: DataFrame, task_events: DataFrame) -> DataFrame:
    """Job and task event rows pooled and counted per scheduling class."""
    return _pooled_classes(job_events, task_events).groupBy("scheduling_class").agg(
        F.count(F.lit(1)).alias("n_events"))


def scheduling_class_first_char_counts(job_events: DataFrame, task_events: DataFrame) -> DataFrame:
    """Pooled job and task event rows counted by the class's first character."""
    return (_pooled_classes(job_events, task_events)
            .groupBy(leading_char("scheduling_class").alias("class_char"))
            .agg(F.count(F.lit(1)).alias("n_events")))


def class_event_type_matrix(task_events: DataFrame) -> DataFrame:
    """Task event rows counted per (scheduling class, event type)."""
    return task_events.groupBy("scheduling_class", "event_type").agg(
        F.count(F.lit(1)).alias("n_events"))


def distinct_tasks_per_class(task_events: DataFrame) -> DataFrame:
    """Distinct tasks and jobs with at least one event in each scheduling class.

    Rows are first reduced to distinct (class, task) pairs, each task keeping
    its own repeats before the shuffle; counting tasks and distinct jobs over
    that smaller table needs one distinct aggregation instead of two, which
    would expand every row twice.
    """
    pairs = task_events.select("scheduling_class", *KEY).distinct()
    return pairs.groupBy("scheduling_class").agg(
        F.count(F.lit(1)).alias("n_tasks"), F.count_distinct("job_id").alias("n_jobs"))


def approx_distinct_tasks_per_class(task_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tasks per class from HyperLogLog++ sketches.

    Sketches are built per task and merged, so state is a few KB per class
    whatever the data size; repeated rows hash alike and cannot inflate it.
    """
    return task_events.groupBy("scheduling_class").agg(
        F.approx_count_distinct(F.xxhash64("job_id", "task_index"), rsd)
        .cast("double").alias("approx_tasks"))


def task_ids(task_events: DataFrame) -> DataFrame:
    """Each task with its text id '<job_id>_<task_index>' and event count."""
    return (task_events.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_events"))
            .select(*KEY, task_id().alias("task_id"), "n_events"))


def task_attempt_summary(task_events: DataFrame) -> DataFrame:
    """Per task: submits, schedules, evictions, failures, time span, last event."""
    ev = F.col("event_type")
    return task_events.groupBy(*KEY).agg(
        F.count_if(ev == int(TaskEvent.SUBMIT)).alias("n_submits"),
        F.count_if(ev == int(TaskEvent.SCHEDULE)).alias("n_schedules"),
        F.count_if(ev == int(TaskEvent.EVICT)).alias("n_evictions"),
        F.count_if(ev == int(TaskEvent.FAIL)).alias("n_failures"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.max_by("event_type", F.struct("timestamp", "pos")).alias("final_event_type"),
    )


def _inside_window(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~F.col(c).isin(BEFORE_WINDOW, AFTER_WINDOW)
    return cond


def task_wait_times_by_class(task_events: DataFrame) -> DataFrame:
    """Per class of the SUBMIT: waits from SUBMIT to the next event being SCHEDULE.

    Pairs touching time 0 or 2^63-1 are skipped. The median is the lower
    median (rank ceil(n/2)), computed exactly without sorting a class in one task.
    """
    pairs = consecutive_pairs(task_events, KEY, ["timestamp", "event_type", "scheduling_class"])
    waits = (pairs.where(F.col("has_prev")
                         & (F.col("prev_event_type") == int(TaskEvent.SUBMIT))
                         & (F.col("event_type") == int(TaskEvent.SCHEDULE))
                         & _inside_window("timestamp", "prev_timestamp"))
             .select(F.col("prev_scheduling_class").alias("scheduling_class"),
                     ((F.col("timestamp") - F.col("prev_timestamp")) / 1e6).alias("wait_s")))
    # Both the statistics and the median read the waits; compute them once.
    waits = materialize(waits, "task_waits")
    stats = waits.groupBy("scheduling_class").agg(
        F.count(F.lit(1)).alias("n_waits"), F.avg("wait_s").alias("mean_wait_s"),
        F.max("wait_s").alias("max_wait_s"))
    median = nearest_rank_quantiles(waits, ["scheduling_class"], "wait_s", [0.5],
                                    materialize=False)
    joined = stats.join(median, stats["scheduling_class"].eqNullSafe(median["scheduling_class"]),
                        "left")
    return joined.select(stats["scheduling_class"], "n_waits", "mean_wait_s", "max_wait_s",
                         F.col("value").alias("median_wait_s"))


def run_durations_by_outcome(task_events: DataFrame) -> DataFrame:
    """Per ending event type: runs, total and mean seconds from run start to end."""
    pairs = consecutive_pairs(task_events, KEY, ["timestamp", "event_type"])
    ends = [int(TaskEvent.EVICT), int(TaskEvent.FAIL), *[int(e) for e in NOT_EVICTED_ENDS]]
    runs = pairs.where(F.col("has_prev")
                       & F.col("prev_event_type").isin(*[int(s) for s in RUNNING_STATES])
                       & F.col("event_type").isin(*ends)
                       & _inside_window("timestamp", "prev_timestamp"))
    dur = (F.col("timestamp") - F.col("prev_timestamp")) / 1e6
    return runs.groupBy(F.col("event_type").alias("end_event_type")).agg(
        F.count(F.lit(1)).alias("n_runs"), F.sum(dur).alias("total_run_s"),
        F.avg(dur).alias("mean_run_s"))


# Task lifecycle: event types allowed to follow each event type.
ALLOWED_NEXT = {
    0: (1, 3, 5, 6, 7), 7: (1, 3, 5, 6, 7),
    1: (2, 3, 4, 5, 6, 8), 8: (2, 3, 4, 5, 6, 8),
    2: (0,), 3: (0,), 4: (0,), 5: (0,), 6: (0,),
}


def invalid_task_transitions(task_events: DataFrame) -> DataFrame:
    """Consecutive task events whose order breaks the task lifecycle."""
    pairs = consecutive_pairs(task_events, KEY, ["timestamp", "event_type"])
    allowed = F.lit(False)
    for before, nexts in ALLOWED_NEXT.items():
        allowed = allowed | ((F.col("prev_event_type") == before) & F.col("event_type").isin(*nexts))
    return (pairs.where(F.col("has_prev") & ~F.coalesce(allowed, F.lit(False)))
            .select(*KEY, "prev_timestamp", "prev_event_type", "timestamp", "event_type"))


def quarantine_invalid_task_transitions(task_events: DataFrame, out_path: str) -> DataFrame:
    """Write the task event pairs that break the lifecycle to a quarantine table."""
    invalid_task_transitions(task_events).write.mode("errorifexists").parquet(out_path)
    return task_events.sparkSession.read.parquet(out_path)


def invalid_task_transitions_job(spark, trace_dir: str) -> DataFrame:
    """Quarantine the trace's invalid task transitions into a fresh shared-folder table."""
    from tracelens.session import new_output_dir
    from tracelens.sources.trace_tables import read_log, table_path

    events = read_log(spark, table_path(trace_dir, "task_events"), "task_events")
    return quarantine_invalid_task_transitions(events, new_output_dir(spark, "task_quarantine"))


def machine_eviction_counts(task_events: DataFrame) -> DataFrame:
    """Per machine: SCHEDULE and EVICT rows and evictions per schedule."""
    ev = F.col("event_type")
    counts = (task_events.where(F.col("machine_id").isNotNull()
                                & ev.isin(int(TaskEvent.SCHEDULE), int(TaskEvent.EVICT)))
              .groupBy("machine_id").agg(
                  F.count_if(ev == int(TaskEvent.SCHEDULE)).alias("n_schedules"),
                  F.count_if(ev == int(TaskEvent.EVICT)).alias("n_evictions")))
    rate = F.when(F.col("n_schedules") > 0, F.col("n_evictions") / F.col("n_schedules"))
    return counts.select("*", rate.alias("eviction_rate"))


def top_evicted_users(task_events: DataFrame, k: int = 10) -> DataFrame:
    """The `k` owners with most EVICT rows, ties at the cut kept; rank is 1 + #more.

    The cut comes from a distributed top-k (each task keeps its k best), so
    only owners at or above the k-th count are ranked, against at most k
    distinct counts above them.
    """
    counts = (task_events.where(F.col("user_name").isNotNull()
                                & (F.col("event_type") == int(TaskEvent.EVICT)))
              .groupBy("user_name").agg(F.count(F.lit(1)).alias("n_evictions")))
    top = counts.orderBy(F.col("n_evictions").desc()).limit(k)
    cut = top.select(F.min("n_evictions")).scalar()
    kept = counts.where(F.col("n_evictions") >= cut)
    levels = kept.groupBy("n_evictions").agg(F.count(F.lit(1)).alias("_c"))
    above = Window.orderBy(F.col("n_evictions").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    levels = levels.select("n_evictions", (F.coalesce(F.sum("_c").over(above), F.lit(0)) + 1)
                           .cast("int").alias("rank"))
    return kept.join(F.broadcast(levels), "n_evictions").select("user_name", "n_evictions", "rank")


def approx_top_users(task_events: DataFrame, share: float = 0.02) -> DataFrame:
    """Owners holding at least `share` of the task events with a named owner.

    Owners are few, so per-owner counts are exact: each task pre-aggregates
    its rows per owner before the shuffle, and a hot owner costs one row per
    task. The total is a scalar subquery summing those counts, not a join.
    """
    named = task_events.where(F.col("user_name").isNotNull())
    counts = named.groupBy("user_name").agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.select(F.sum("_rows")).scalar()
    return (counts.where(F.col("_rows") >= F.lit(share) * total)
            .select("user_name", F.col("_rows").cast("double").alias("approx_rows")))


def job_task_summary(job_events: DataFrame, task_events: DataFrame) -> DataFrame:
    """Per job of the job log: first class and owner, last event, its tasks.

    Both sides are aggregated per job before the join; the task side counts
    distinct task indexes with Spark's distinct aggregation, which spreads a
    hot job's tasks over tasks by (job, task) before merging per job.
    """
    order = F.struct("timestamp", "pos")
    jobs = job_events.groupBy("job_id").agg(
        F.min_by(F.struct("scheduling_class", "user_name"), order).alias("_first"),
        F.max_by("event_type", order).alias("final_event_type"))
    tasks = task_events.groupBy("job_id").agg(
        F.count_distinct("task_index").alias("_n_tasks"),
        F.count(F.lit(1)).alias("_n_task_events"))
    joined = jobs.join(tasks, "job_id", "left")
    return joined.select(
        "job_id", F.col("_first.scheduling_class").alias("scheduling_class"),
        F.col("_first.user_name").alias("user_name"), "final_event_type",
        F.coalesce("_n_tasks", F.lit(0)).cast("bigint").alias("n_tasks"),
        F.coalesce("_n_task_events", F.lit(0)).cast("bigint").alias("n_task_events"))


def task_latest_state_snapshot(task_events: DataFrame) -> DataFrame:
    """Per task: its last event's state columns and its number of events."""
    cols = ["timestamp", "event_type", "machine_id", "scheduling_class", "priority"]
    last = first_per_key(task_events, KEY, cols, last=True)
    counts = task_events.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_events"))
    return last.join(counts, KEY)


def task_run_outcomes(task_events: DataFrame) -> DataFrame:
    """Per task with at least one ended run: its runs and how each ended.

    A run is a SCHEDULE or UPDATE_RUNNING event followed, as the task's next
    event, by EVICT, FAIL, FINISH, KILL or LOST; repeated runs of a rescheduled
    task each count. Tells tasks evicted again and again from ones that fail.
    """
    pairs = consecutive_pairs(task_events, KEY, ["timestamp", "event_type"])
    ends = {"n_evicted": TaskEvent.EVICT, "n_failed": TaskEvent.FAIL,
            "n_finished": TaskEvent.FINISH, "n_killed": TaskEvent.KILL, "n_lost": TaskEvent.LOST}
    runs = pairs.where(F.col("has_prev")
                       & F.col("prev_event_type").isin(*[int(s) for s in RUNNING_STATES])
                       & F.col("event_type").isin(*[int(e) for e in ends.values()]))
    return runs.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_runs"),
        *[F.count_if(F.col("event_type") == int(code)).alias(name) for name, code in ends.items()])


def user_daily_requests(task_events: DataFrame) -> DataFrame:
    """Per owner and trace day: SCHEDULE events and the resources they requested.

    Only events inside the trace window count (not at time 0 or 2^63-1); the
    day is the exact floor of the timestamp over one day of microseconds.
    """
    from tracelens.functions.columns import floor_div
    from tracelens.schemas import MICROS_PER_DAY

    scheduled = task_events.where((F.col("event_type") == int(TaskEvent.SCHEDULE))
                                  & _inside_window("timestamp"))
    return scheduled.groupBy("user_name", floor_div("timestamp", MICROS_PER_DAY).alias("day")).agg(
        F.count(F.lit(1)).alias("n_schedules"),
        F.sum("resource_req_cpu").alias("cpu_requested"),
        F.sum("resource_req_ram").alias("ram_requested"),
        F.sum("resource_req_disk").alias("disk_requested"))


def job_completion_times(job_events: DataFrame) -> DataFrame:
    """Per class of a job's first SUBMIT: how long completed jobs took.

    A job completed when its last job event (by time, then arrival position) is
    FAIL, FINISH, KILL or LOST. Its time is that event's timestamp minus its
    first SUBMIT's, in seconds; jobs whose SUBMIT or end lies outside the trace
    window (0 or 2^63-1) are left out. Per class: jobs, mean, exact lower median
    (rank ceil(n/2)) and longest time.
    """
    order = F.struct("timestamp", "pos")
    submit = F.col("event_type") == int(TaskEvent.SUBMIT)
    ends = [int(TaskEvent.FAIL), *[int(e) for e in NOT_EVICTED_ENDS]]
    per_job = job_events.groupBy("job_id").agg(
        F.min_by(F.struct("timestamp", "scheduling_class"), F.when(submit, order)).alias("_submit"),
        F.max_by(F.struct("timestamp", "event_type"), order).alias("_last"))
    done = per_job.where(F.col("_submit").isNotNull()
                         & F.col("_last.event_type").isin(*ends)
                         & ~F.col("_submit.timestamp").isin(BEFORE_WINDOW, AFTER_WINDOW)
                         & ~F.col("_last.timestamp").isin(BEFORE_WINDOW, AFTER_WINDOW))
    times = done.select(
        F.col("_submit.scheduling_class").alias("scheduling_class"),
        ((F.col("_last.timestamp") - F.col("_submit.timestamp")) / 1e6).alias("completion_s"))
    times = materialize(times, "job_completion_times")
    stats = times.groupBy("scheduling_class").agg(
        F.count(F.lit(1)).alias("n_jobs"), F.avg("completion_s").alias("mean_s"),
        F.max("completion_s").alias("max_s"))
    median = nearest_rank_quantiles(times, ["scheduling_class"], "completion_s", [0.5],
                                    materialize=False)
    joined = stats.join(median, stats["scheduling_class"].eqNullSafe(median["scheduling_class"]),
                        "left")
    return joined.select(stats["scheduling_class"], "n_jobs", "mean_s",
                         F.col("value").alias("median_s"), "max_s")


task_event_pairs_job = on_trace(task_event_pairs, "task_events")
job_completion_times_job = on_trace(job_completion_times, "job_events")
task_run_outcomes_job = on_trace(task_run_outcomes, "task_events")
user_daily_requests_job = on_trace(user_daily_requests, "task_events", ordered=False)
eviction_probability_job = on_trace(eviction_probability, "task_events")
eviction_probability_by_priority_job = on_trace(eviction_probability_by_priority, "task_events")
eviction_probability_by_user_job = on_trace(eviction_probability_by_user, "task_events")
eviction_report_lines_job = on_trace(eviction_report_lines, "task_events")
event_transition_counts_job = on_trace(event_transition_counts, "task_events")
scheduling_classes_seen_job = on_trace(scheduling_classes_seen, "task_events", ordered=False)
scheduling_class_distribution_job = on_trace(
    scheduling_class_distribution, "job_events", "task_events", ordered=False)
scheduling_class_first_char_counts_job = on_trace(
    scheduling_class_first_char_counts, "job_events", "task_events", ordered=False)
class_event_type_matrix_job = on_trace(class_event_type_matrix, "task_events", ordered=False)
distinct_tasks_per_class_job = on_trace(distinct_tasks_per_class, "task_events", ordered=False)
approx_distinct_tasks_per_class_job = on_trace(approx_distinct_tasks_per_class, "task_events", ordered=False)
task_ids_job = on_trace(task_ids, "task_events", ordered=False)
task_attempt_summary_job = on_trace(task_attempt_summary, "task_events")
task_wait_times_by_class_job = on_trace(task_wait_times_by_class, "task_events")
run_durations_by_outcome_job = on_trace(run_durations_by_outcome, "task_events")
machine_eviction_counts_job = on_trace(machine_eviction_counts, "task_events", ordered=False)
top_evicted_users_job = on_trace(top_evicted_users, "task_events", ordered=False)
approx_top_users_job = on_trace(approx_top_users, "task_events", ordered=False)
job_task_summary_job = on_trace(job_task_summary, "job_events", "task_events")


# Expected-result SQL (DuckDB) over views named after the logs; arrival position is
# the row number of an unordered scan, which follows file order.
_TASK_PAIRS = """
WITH t AS (SELECT *, row_number() OVER () AS pos FROM task_events),
p AS (SELECT *, lag(timestamp) OVER w AS prev_timestamp, lag(event_type) OVER w AS prev_event_type,
        lag(scheduling_class) OVER w AS prev_scheduling_class, lag(priority) OVER w AS prev_priority,
        lag(user_name) OVER w AS prev_user_name, lag(pos) OVER w AS prev_pos
      FROM t WINDOW w AS (PARTITION BY job_id, task_index ORDER BY timestamp NULLS FIRST, pos))"""

TASK_EVENT_PAIRS_SQL = _TASK_PAIRS + """
SELECT job_id, task_index, timestamp, event_type, scheduling_class,
       prev_timestamp, prev_event_type, prev_scheduling_class FROM p"""


def _eviction_sql(group: str) -> str:
    return _TASK_PAIRS + f""",
l AS (SELECT prev_{group} AS g,
        (prev_event_type IN (1, 8) AND event_type = 2) AS e,
        (prev_event_type IN (1, 8) AND event_type IN (4, 5, 6)) AS n
      FROM p WHERE prev_pos IS NOT NULL),
c AS (SELECT g, count(*) FILTER (WHERE e) AS ne, count(*) FILTER (WHERE n) AS nn FROM l GROUP BY g),
s AS (SELECT DISTINCT {group} AS g FROM task_events)
SELECT s.g AS {group}, coalesce(ne, 0)::BIGINT AS n_evicted, coalesce(nn, 0)::BIGINT AS n_not_evicted,
       CASE WHEN coalesce(ne, 0) + coalesce(nn, 0) = 0 THEN 0.0
            ELSE ne::DOUBLE / (ne + nn) END AS probability
FROM s LEFT JOIN c ON s.g IS NOT DISTINCT FROM c.g
ORDER BY s.g NULLS FIRST"""


EVICTION_PROBABILITY_SQL = _eviction_sql("scheduling_class")
EVICTION_PROBABILITY_BY_PRIORITY_SQL = _eviction_sql("priority")
EVICTION_PROBABILITY_BY_USER_SQL = _eviction_sql("user_name")

EVENT_TRANSITION_COUNTS_SQL = _TASK_PAIRS + """
SELECT prev_scheduling_class AS scheduling_class, prev_event_type AS from_event_type,
       event_type AS to_event_type, count(*)::BIGINT AS n_pairs
FROM p WHERE prev_pos IS NOT NULL GROUP BY 1, 2, 3"""

SCHEDULING_CLASSES_SEEN_SQL = "SELECT DISTINCT scheduling_class FROM task_events"

SCHEDULING_CLASS_DISTRIBUTION_SQL = """
SELECT scheduling_class, count(*)::BIGINT AS n_events FROM (
  SELECT scheduling_class FROM job_events UNION ALL SELECT scheduling_class FROM task_events)
GROUP BY scheduling_class"""

SCHEDULING_CLASS_FIRST_CHAR_COUNTS_SQL = """
SELECT left(scheduling_class::VARCHAR, 1) AS class_char, count(*)::BIGINT AS n_events FROM (
  SELECT scheduling_class FROM job_events UNION ALL SELECT scheduling_class FROM task_events)
GROUP BY 1"""

CLASS_EVENT_TYPE_MATRIX_SQL = """
SELECT scheduling_class, event_type, count(*)::BIGINT AS n_events FROM task_events GROUP BY 1, 2"""

DISTINCT_TASKS_PER_CLASS_SQL = """
SELECT scheduling_class, count(DISTINCT (job_id, task_index))::BIGINT AS n_tasks,
       count(DISTINCT job_id)::BIGINT AS n_jobs
FROM task_events GROUP BY 1"""

TASK_IDS_SQL = """
SELECT job_id, task_index, concat(job_id, '_', task_index) AS task_id, count(*)::BIGINT AS n_events
FROM task_events GROUP BY job_id, task_index"""

TASK_ATTEMPT_SUMMARY_SQL = """
WITH t AS (SELECT *, row_number() OVER () AS pos FROM task_events)
SELECT job_id, task_index,
  count(*) FILTER (WHERE event_type = 0)::BIGINT AS n_submits,
  count(*) FILTER (WHERE event_type = 1)::BIGINT AS n_schedules,
  count(*) FILTER (WHERE event_type = 2)::BIGINT AS n_evictions,
  count(*) FILTER (WHERE event_type = 3)::BIGINT AS n_failures,
  min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
  arg_max_null(event_type, (timestamp, pos)) AS final_event_type
FROM t GROUP BY job_id, task_index"""

TASK_WAIT_TIMES_BY_CLASS_SQL = _TASK_PAIRS + """,
w AS (SELECT prev_scheduling_class AS scheduling_class, (timestamp - prev_timestamp) / 1e6 AS wait_s
      FROM p WHERE prev_pos IS NOT NULL AND prev_event_type = 0 AND event_type = 1
      AND timestamp NOT IN (0, 9223372036854775807)
      AND prev_timestamp NOT IN (0, 9223372036854775807)),
r AS (SELECT *, row_number() OVER (PARTITION BY scheduling_class ORDER BY wait_s) AS rn,
        count(*) OVER (PARTITION BY scheduling_class) AS n FROM w)
SELECT scheduling_class, count(*)::BIGINT AS n_waits, avg(wait_s) AS mean_wait_s,
       max(wait_s) AS max_wait_s, max(wait_s) FILTER (WHERE rn = ceil(n / 2.0)) AS median_wait_s
FROM r GROUP BY scheduling_class"""

RUN_DURATIONS_BY_OUTCOME_SQL = _TASK_PAIRS + """
SELECT event_type AS end_event_type, count(*)::BIGINT AS n_runs,
       sum((timestamp - prev_timestamp) / 1e6) AS total_run_s,
       avg((timestamp - prev_timestamp) / 1e6) AS mean_run_s
FROM p WHERE prev_pos IS NOT NULL AND prev_event_type IN (1, 8) AND event_type IN (2, 3, 4, 5, 6)
  AND timestamp NOT IN (0, 9223372036854775807) AND prev_timestamp NOT IN (0, 9223372036854775807)
GROUP BY event_type"""

INVALID_TASK_TRANSITIONS_SQL = _TASK_PAIRS + """
SELECT job_id, task_index, prev_timestamp, prev_event_type, timestamp, event_type
FROM p WHERE prev_pos IS NOT NULL AND NOT coalesce(
  (prev_event_type IN (0, 7) AND event_type IN (1, 3, 5, 6, 7))
  OR (prev_event_type IN (1, 8) AND event_type IN (2, 3, 4, 5, 6, 8))
  OR (prev_event_type IN (2, 3, 4, 5, 6) AND event_type = 0), false)"""

MACHINE_EVICTION_COUNTS_SQL = """
SELECT machine_id, count(*) FILTER (WHERE event_type = 1)::BIGINT AS n_schedules,
       count(*) FILTER (WHERE event_type = 2)::BIGINT AS n_evictions,
       CASE WHEN count(*) FILTER (WHERE event_type = 1) = 0 THEN NULL ELSE
         (count(*) FILTER (WHERE event_type = 2))::DOUBLE / count(*) FILTER (WHERE event_type = 1)
       END AS eviction_rate
FROM task_events WHERE machine_id IS NOT NULL AND event_type IN (1, 2) GROUP BY machine_id"""

TOP_EVICTED_USERS_SQL = """
WITH c AS (SELECT user_name, count(*)::BIGINT AS n_evictions FROM task_events
           WHERE user_name IS NOT NULL AND event_type = 2 GROUP BY user_name),
r AS (SELECT *, (rank() OVER (ORDER BY n_evictions DESC))::INTEGER AS rank FROM c)
SELECT user_name, n_evictions, rank FROM r WHERE rank <= 10"""

APPROX_TOP_USERS_SQL = """
WITH c AS (SELECT user_name, count(*) AS n FROM task_events WHERE user_name IS NOT NULL
           GROUP BY user_name)
SELECT user_name, n::DOUBLE AS approx_rows FROM c
WHERE n >= 0.02 * (SELECT count(*) FROM task_events WHERE user_name IS NOT NULL)"""

JOB_TASK_SUMMARY_SQL = """
WITH j AS (SELECT *, row_number() OVER () AS pos FROM job_events),
s AS (SELECT job_id, arg_min_null(scheduling_class, (timestamp, pos)) AS scheduling_class,
        arg_min_null(user_name, (timestamp, pos)) AS user_name,
        arg_max_null(event_type, (timestamp, pos)) AS final_event_type FROM j GROUP BY job_id),
t AS (SELECT job_id, count(DISTINCT task_index) AS n_tasks, count(*) AS n_task_events
      FROM task_events GROUP BY job_id)
SELECT s.job_id, s.scheduling_class, s.user_name, s.final_event_type,
       coalesce(t.n_tasks, 0)::BIGINT AS n_tasks, coalesce(t.n_task_events, 0)::BIGINT AS n_task_events
FROM s LEFT JOIN t ON s.job_id = t.job_id"""


TASK_RUN_OUTCOMES_SQL = _TASK_PAIRS + """
SELECT job_id, task_index, count(*)::BIGINT AS n_runs,
  count(*) FILTER (WHERE event_type = 2)::BIGINT AS n_evicted,
  count(*) FILTER (WHERE event_type = 3)::BIGINT AS n_failed,
  count(*) FILTER (WHERE event_type = 4)::BIGINT AS n_finished,
  count(*) FILTER (WHERE event_type = 5)::BIGINT AS n_killed,
  count(*) FILTER (WHERE event_type = 6)::BIGINT AS n_lost
FROM p WHERE prev_pos IS NOT NULL AND prev_event_type IN (1, 8) AND event_type IN (2, 3, 4, 5, 6)
GROUP BY job_id, task_index"""

USER_DAILY_REQUESTS_SQL = """
SELECT user_name, (timestamp // 86400000000)::BIGINT AS day, count(*)::BIGINT AS n_schedules,
       sum(resource_req_cpu) AS cpu_requested, sum(resource_req_ram) AS ram_requested,
       sum(resource_req_disk) AS disk_requested
FROM task_events WHERE event_type = 1 AND timestamp NOT IN (0, 9223372036854775807)
GROUP BY 1, 2"""

EVICTION_REPORT_LINES_SQL = """
WITH e AS (""" + _eviction_sql("scheduling_class") + """)
SELECT scheduling_class,
       'Scheduling Class ' || coalesce(scheduling_class::VARCHAR, 'null') || ': '
         || printf('%.2f', 100 * probability) || '%' AS line
FROM e"""

JOB_COMPLETION_TIMES_SQL = """
WITH j AS (SELECT *, row_number() OVER () AS pos FROM job_events),
s AS (SELECT job_id, arg_min(timestamp, (timestamp, pos)) AS submit_ts,
        arg_min_null(scheduling_class, (timestamp, pos)) AS scheduling_class
      FROM j WHERE event_type = 0 GROUP BY job_id),
l AS (SELECT job_id, arg_max(timestamp, (timestamp, pos)) AS end_ts,
        arg_max(event_type, (timestamp, pos)) AS end_type FROM j GROUP BY job_id),
t AS (SELECT s.scheduling_class, (l.end_ts - s.submit_ts) / 1e6 AS completion_s
      FROM s JOIN l USING (job_id)
      WHERE l.end_type IN (3, 4, 5, 6)
        AND s.submit_ts NOT IN (0, 9223372036854775807)
        AND l.end_ts NOT IN (0, 9223372036854775807)),
r AS (SELECT *, row_number() OVER (PARTITION BY scheduling_class ORDER BY completion_s) AS rn,
        count(*) OVER (PARTITION BY scheduling_class) AS n FROM t)
SELECT scheduling_class, count(*)::BIGINT AS n_jobs, avg(completion_s) AS mean_s,
       max(completion_s) FILTER (WHERE rn = ceil(n / 2.0)) AS median_s, max(completion_s) AS max_s
FROM r GROUP BY scheduling_class"""
