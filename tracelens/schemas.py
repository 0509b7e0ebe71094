"""Fixed schemas and event codes of the four cluster-trace logs.

Every log is read with an explicit schema, never inferred: column names, order
and types below are the trace's own, and every column is nullable.
"""

from __future__ import annotations

from enum import IntEnum

from pyspark.sql import types as T


class MachineEvent(IntEnum):
    """Machine event codes."""

    ADD = 0
    REMOVE = 1
    UPDATE = 2


class TaskEvent(IntEnum):
    """Job and task event codes."""

    SUBMIT = 0
    SCHEDULE = 1
    EVICT = 2
    FAIL = 3
    FINISH = 4
    KILL = 5
    LOST = 6
    UPDATE_PENDING = 7
    UPDATE_RUNNING = 8


# Timestamps are integer microseconds from the trace origin; 0 means "before the
# observed window" and 2^63 - 1 means "after it".
BEFORE_WINDOW = 0
AFTER_WINDOW = 2**63 - 1
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
TRACE_END = 2_506_200_000_000  # last moment of the observed window, in microseconds

# Task states a run is in once placed on a machine, and how such a run can end.
RUNNING_STATES = (TaskEvent.SCHEDULE, TaskEvent.UPDATE_RUNNING)
NOT_EVICTED_ENDS = (TaskEvent.FINISH, TaskEvent.KILL, TaskEvent.LOST)


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
}


def _schema(spec: str) -> T.StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


MACHINE_EVENTS = _schema(
    "timestamp bigint, machine_id bigint, event_type int, platform_id string,"
    "capacity_cpu double, capacity_mem double"
)

JOB_EVENTS = _schema(
    "timestamp bigint, missing_info int, job_id bigint, event_type int, user_name string,"
    "scheduling_class int, job_name string, logical_job_name string"
)

TASK_EVENTS = _schema(
    "timestamp bigint, missing_info int, job_id bigint, task_index int, machine_id bigint,"
    "event_type int, user_name string, scheduling_class int, priority int,"
    "resource_req_cpu double, resource_req_ram double, resource_req_disk double,"
    "constraint int"
)

TASK_USAGE = _schema(
    "start_time bigint, end_time bigint, job_id bigint, task_index int, machine_id bigint,"
    "mean_cpu_usage_rate double, canonical_memory_usage double,"
    "assigned_memory_usage double, unmapped_page_cache double, total_page_cache double,"
    "max_memory_usage double, mean_disk_io_time double, mean_local_disk_space_used double,"
    "max_cpu_usage double, max_disk_io_time double, cycles_per_instruction double,"
    "memory_accesses_per_instr double, sample_portion double, aggregation_type int,"
    "sampled_cpu_usage double"
)

SCHEMAS: dict[str, T.StructType] = {
    "machine_events": MACHINE_EVENTS,
    "job_events": JOB_EVENTS,
    "task_events": TASK_EVENTS,
    "task_usage": TASK_USAGE,
}

# The three event logs carry meaning in their row order; usage rows do not.
ORDERED_TABLES = ("machine_events", "job_events", "task_events")

TASK_KEY = ("job_id", "task_index")

# The fourteen measured usage values of a task_usage row.
USAGE_MEASURES = tuple(
    f.name for f in TASK_USAGE.fields if f.name not in (
        "start_time", "end_time", "job_id", "task_index", "machine_id", "aggregation_type")
)
