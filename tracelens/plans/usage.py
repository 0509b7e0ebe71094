"""Usage-measurement analyses: hourly load, machine utilization, task migration.

Usage rows cover 300 s slots aligned at 600 s. CPU-seconds of a row are its
mean CPU rate times the window length in seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelens.functions.columns import floor_div
from tracelens.plans.common import on_trace
from tracelens.schemas import MICROS_PER_HOUR, TASK_KEY, USAGE_MEASURES

KEY = list(TASK_KEY)


def _cpu_seconds() -> Column:
    window_s = (F.col("end_time").cast("double") - F.col("start_time").cast("double")) / 1e6
    return F.col("mean_cpu_usage_rate") * window_s


def hourly_cluster_usage(task_usage: DataFrame) -> DataFrame:
    """Per trace hour of the window start: windows, distinct tasks, CPU-seconds, memory."""
    return task_usage.groupBy(floor_div("start_time", MICROS_PER_HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.count_distinct(*KEY).alias("n_tasks"),
        F.sum(_cpu_seconds()).alias("cpu_seconds"),
        F.avg("canonical_memory_usage").alias("mean_memory"),
    )


def machine_hourly_utilization(task_usage: DataFrame, machine_events: DataFrame) -> DataFrame:
    """Per machine and hour: CPU-seconds used against the capacity at the hour's start.

    The capacity is that of the machine's latest row with a known capacity at
    or before the hour's start (ties by arrival position), found by an as-of
    merge. Both sides are first reduced per machine and hour: usage to one row
    per (machine, hour), and capacity rows to the latest one per (machine,
    first hour start at or after the row), each task keeping its own latest
    before the shuffle. A machine's sorted sequence then holds at most two rows
    per hour of the trace, however many rows the machine has.
    """
    per_hour = task_usage.groupBy(
        "machine_id", floor_div("start_time", MICROS_PER_HOUR).alias("hour")).agg(
        F.sum(_cpu_seconds()).alias("cpu_seconds"))
    first_hour = F.ceil(F.col("timestamp").cast("decimal(20,0)")
                        / F.lit(MICROS_PER_HOUR).cast("decimal(20,0)")).cast("bigint")
    caps = (machine_events.where(F.col("capacity_cpu").isNotNull())
            .groupBy("machine_id", first_hour.alias("hour"))
            .agg(F.max_by("capacity_cpu", F.struct("timestamp", "pos")).alias("_cap")))
    merged = (caps.select("machine_id", "hour", F.lit(0).alias("_kind"), "_cap",
                          F.lit(None).cast("double").alias("cpu_seconds"))
              .unionByName(per_hour.select("machine_id", "hour", F.lit(1).alias("_kind"),
                                           F.lit(None).cast("double").alias("_cap"),
                                           "cpu_seconds")))
    w = (Window.partitionBy("machine_id").orderBy("hour", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = merged.select("*", F.last("_cap", ignorenulls=True).over(w).alias("capacity_cpu"))
    util = F.when(F.col("capacity_cpu") != 0,
                  F.col("cpu_seconds") / (F.col("capacity_cpu") * 3600.0))
    return merged.where(F.col("_kind") == 1).select(
        "machine_id", "hour", "cpu_seconds", "capacity_cpu", util.alias("utilization"))


def machine_migration_components(task_usage: DataFrame) -> DataFrame:
    """Connected components of machines linked by a task that ran on both.

    Each component is named by its smallest machine id. Machines and tasks form
    a bipartite graph; each round propagates label minima machine -> task ->
    machine and then jumps every label to its own label's label, which halves
    label chains, so rounds grow with the log of the component diameter. No
    pair of machines is ever materialised: a round is a few joins and
    aggregations over the distinct (task, machine) incidences, and its labels
    are written to the shared folder, so lineage stays short and a lost
    executor recomputes one round at most. Stops when no label changes.
    """
    from tracelens.session import materialize

    links = materialize(task_usage.select(*KEY, "machine_id").distinct(), "migration_links")
    labels = materialize(links.select("machine_id").distinct().select(
        "machine_id", F.col("machine_id").alias("component")), "migration_labels")
    while True:
        task_min = (links.join(labels, "machine_id")
                    .groupBy(*KEY).agg(F.min("component").alias("task_component")))
        offered = (links.join(task_min, KEY)
                   .groupBy("machine_id").agg(F.min("task_component").alias("offered")))
        stepped = (labels.join(offered, "machine_id", "left")
                   .select("machine_id", "component",
                           F.least("component", F.coalesce("offered", "component"))
                           .alias("stepped")))
        # A label is always a machine of the same component, so following it once
        # more is safe and shortens chains.
        via = stepped.select(F.col("machine_id").alias("_via"), F.col("stepped").alias("_jump"))
        jumped = (stepped.join(via, stepped["stepped"] == via["_via"], "left")
                  .select("machine_id",
                          F.least("stepped", F.coalesce("_jump", "stepped")).alias("new"),
                          "component"))
        updated = materialize(jumped.select(
            "machine_id", F.col("new").alias("component"),
            (F.col("new") < F.col("component")).alias("_changed")), "migration_labels")
        changed = updated.where("_changed").limit(1).count()
        labels = updated.select("machine_id", "component")
        if changed == 0:
            return labels


def usage_window_violations(task_usage: DataFrame) -> DataFrame:
    """Usage rows with an impossible window or no disk value, with the first rule broken.

    Rules in order: empty_window (end <= start), before_window (start before
    600 s), too_long (over 300 s), crosses_slot (not inside one 300 s slot
    aligned at 600 s), negative_value (any measured value below 0), no_disk.
    """
    start = F.col("start_time").cast("decimal(20,0)")
    end = F.col("end_time").cast("decimal(20,0)")
    slot = 300_000_000
    negative = F.lit(False)
    for c in USAGE_MEASURES:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    reason = (F.when(end <= start, "empty_window")
              .when(start < 600_000_000, "before_window")
              .when(end - start > slot, "too_long")
              .when(F.floor((start - 600_000_000) / slot) != F.floor((end - 1 - 600_000_000) / slot),
                    "crosses_slot")
              .when(negative, "negative_value")
              .when(F.col("mean_local_disk_space_used").isNull(), "no_disk"))
    return (task_usage.select("start_time", "end_time", *KEY, "machine_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def quarantine_usage_windows(task_usage: DataFrame, out_path: str) -> DataFrame:
    """Write the violating usage rows with their reason to a quarantine table."""
    usage_window_violations(task_usage).write.mode("errorifexists").parquet(out_path)
    return task_usage.sparkSession.read.parquet(out_path)


def usage_window_validation_job(spark, trace_dir: str) -> DataFrame:
    """Quarantine the trace's bad usage rows into a fresh table under the shared folder."""
    from tracelens.session import new_output_dir
    from tracelens.sources.trace_tables import read_log, table_path

    usage = read_log(spark, table_path(trace_dir, "task_usage"), "task_usage")
    return quarantine_usage_windows(usage, new_output_dir(spark, "usage_quarantine"))


hourly_cluster_usage_job = on_trace(hourly_cluster_usage, "task_usage", ordered=False)
machine_hourly_utilization_job = on_trace(machine_hourly_utilization, "task_usage", "machine_events")
machine_migration_components_job = on_trace(machine_migration_components, "task_usage", ordered=False)


# Expected-result SQL (DuckDB) over views named after the logs.
HOURLY_CLUSTER_USAGE_SQL = """
SELECT floor(start_time / 3600000000)::BIGINT AS hour, count(*)::BIGINT AS n_windows,
       count(DISTINCT (job_id, task_index))::BIGINT AS n_tasks,
       sum(mean_cpu_usage_rate * (end_time - start_time) / 1e6) AS cpu_seconds,
       avg(canonical_memory_usage) AS mean_memory
FROM task_usage GROUP BY 1"""

MACHINE_HOURLY_UTILIZATION_SQL = """
WITH m AS (SELECT *, row_number() OVER () AS pos FROM machine_events),
h AS (SELECT machine_id, floor(start_time / 3600000000)::BIGINT AS hour,
        sum(mean_cpu_usage_rate * (end_time - start_time) / 1e6) AS cpu_seconds
      FROM task_usage GROUP BY 1, 2),
c AS (SELECT h.machine_id, h.hour, h.cpu_seconds,
        (SELECT arg_max(capacity_cpu, (timestamp, pos)) FROM m
         WHERE m.machine_id = h.machine_id AND m.capacity_cpu IS NOT NULL
           AND m.timestamp <= h.hour * 3600000000) AS capacity_cpu
      FROM h)
SELECT machine_id, hour, cpu_seconds, capacity_cpu,
       CASE WHEN capacity_cpu = 0 THEN NULL ELSE cpu_seconds / (capacity_cpu * 3600) END AS utilization
FROM c"""

USAGE_WINDOW_VALIDATION_SQL = """
WITH r AS (SELECT start_time, end_time, job_id, task_index, machine_id, CASE
  WHEN end_time <= start_time THEN 'empty_window'
  WHEN start_time < 600000000 THEN 'before_window'
  WHEN end_time::HUGEINT - start_time > 300000000 THEN 'too_long'
  WHEN floor((start_time::HUGEINT - 600000000) / 300000000)
       <> floor((end_time::HUGEINT - 1 - 600000000) / 300000000) THEN 'crosses_slot'
  WHEN least(mean_cpu_usage_rate, canonical_memory_usage, assigned_memory_usage,
             unmapped_page_cache, total_page_cache, max_memory_usage, mean_disk_io_time,
             mean_local_disk_space_used, max_cpu_usage, max_disk_io_time, cycles_per_instruction,
             memory_accesses_per_instr, sample_portion, sampled_cpu_usage) < 0 THEN 'negative_value'
  WHEN mean_local_disk_space_used IS NULL THEN 'no_disk' END AS reason FROM task_usage)
SELECT * FROM r WHERE reason IS NOT NULL"""
