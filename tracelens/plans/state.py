"""Current-state tables kept by merging event logs: one row per machine or task.

A merge reduces a batch of events to one row per key and stores it as a partition of its
own; merging the same batch again replaces that partition. The current state of a key is its
latest row over all batches by (timestamp, arrival position), so neither the order of the
batches nor rows merged twice change it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.schemas import TASK_KEY, MachineEvent
from tracelens.sources.batches import write_batch
from tracelens.sources.trace_tables import POSITION


class LatestStateTable:
    """A keyed table with one row per key: its latest values and row count."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str],
                 values: Sequence[str], order: Sequence[str] = ("timestamp", POSITION)):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.values = list(values)
        self.order = list(order)

    def merge(self, updates: DataFrame, batch: int) -> None:
        """Fold a batch of events into the table, in place of an earlier try of the same batch."""
        write_batch(updates.groupBy(*self.keys).agg(
            F.max_by(F.struct(*self.values), F.struct(*self.order)).alias("latest"),
            F.max(F.struct(*self.order)).alias("place"),
            F.count("*").alias("n_events")), self.path, batch)

    def read(self) -> DataFrame:
        """The current table: keys, the latest values and the number of rows merged."""
        state = self.spark.read.parquet(self.path).groupBy(*self.keys).agg(
            F.max_by("latest", "place").alias("latest"), F.sum("n_events").alias("n_events"))
        return state.select(*self.keys, *(F.col("latest")[name].alias(name) for name in self.values),
                            "n_events")


MACHINE_STATE_VALUES = ["timestamp", "event_type", "platform_id", "capacity_cpu", "capacity_mem"]
TASK_STATE_VALUES = ["timestamp", "event_type", "machine_id", "scheduling_class", "priority"]


def machine_state_table(spark: SparkSession, path: str) -> LatestStateTable:
    return LatestStateTable(spark, path, ["machine_id"], MACHINE_STATE_VALUES)


def task_state_table(spark: SparkSession, path: str) -> LatestStateTable:
    return LatestStateTable(spark, path, TASK_KEY, TASK_STATE_VALUES)


def machine_state_view(table: LatestStateTable) -> DataFrame:
    """Machine state rows: last event, its values as stored, and whether it is up."""
    return table.read().select(
        "machine_id", F.col("timestamp").alias("last_timestamp"),
        F.col("event_type").alias("last_event_type"), "platform_id", "capacity_cpu",
        "capacity_mem",
        (F.col("event_type") != int(MachineEvent.REMOVE)).alias("is_up"))


def task_state_view(table: LatestStateTable) -> DataFrame:
    """Task state rows: the last event's state columns and the task's event count."""
    return table.read().select(*TASK_KEY, *TASK_STATE_VALUES, "n_events")


def machine_state_upsert_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Merge the machine log into a fresh state table, then merge it again.

    The second merge is another batch, so it really folds the same rows in again; the
    table's states stay as they are.
    """
    from tracelens.session import new_output_dir
    from tracelens.sources.trace_tables import read_log, table_path

    table = machine_state_table(spark, new_output_dir(spark, "machine_state"))
    events = read_log(spark, table_path(trace_dir, "machine_events"), "machine_events")
    table.merge(events, 0)
    table.merge(events, 1)
    return machine_state_view(table)


def task_latest_state_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Merge the task log into a fresh state table; merging the batch again changes nothing."""
    from tracelens.session import new_output_dir
    from tracelens.sources.trace_tables import read_log, table_path

    table = task_state_table(spark, new_output_dir(spark, "task_state"))
    events = read_log(spark, table_path(trace_dir, "task_events"), "task_events")
    table.merge(events, 0)
    table.merge(events, 0)
    return task_state_view(table)


# Expected-result SQL (DuckDB) over views named after the logs.
MACHINE_STATE_UPSERT_SQL = """
WITH m AS (SELECT *, row_number() OVER () AS pos FROM machine_events),
l AS (SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY timestamp DESC, pos DESC) AS rn
      FROM m)
SELECT machine_id, timestamp AS last_timestamp, event_type AS last_event_type, platform_id,
       capacity_cpu, capacity_mem, event_type <> 1 AS is_up FROM l WHERE rn = 1"""

TASK_LATEST_STATE_SQL = """
WITH t AS (SELECT *, row_number() OVER () AS pos FROM task_events),
l AS (SELECT *, row_number() OVER (PARTITION BY job_id, task_index ORDER BY timestamp DESC, pos DESC) AS rn,
        count(*) OVER (PARTITION BY job_id, task_index) AS n FROM t)
SELECT job_id, task_index, timestamp, event_type, machine_id, scheduling_class, priority,
       n::BIGINT AS n_events FROM l WHERE rn = 1"""
