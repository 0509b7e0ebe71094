"""Machine-log analyses: capacity distributions, time in state and downtime.

A machine's events are ordered by timestamp, ties by arrival position. A gap
between two consecutive events is down time when the earlier event is REMOVE and
running time otherwise. Time before a machine's first event and after its last
is not counted. Totals are exact decimal(38, 0) sums, since timestamps of 0 and
2^63-1 are kept as ordinary numbers and a long sum could overflow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.functions.columns import floor_div, format_duration, percentage
from tracelens.operators.rows import all_present, drop_incomplete_rows, sort_small_result
from tracelens.operators.sequences import (
    consecutive_pairs,
    first_per_key,
    state_intervals,
    time_in_state,
)
from tracelens.plans.common import on_trace
from tracelens.schemas import MICROS_PER_DAY, TRACE_END, MachineEvent
from tracelens.sources.trace_tables import POSITION

MACHINE_COLUMNS = ["timestamp", "machine_id", "event_type", "platform_id",
                   "capacity_cpu", "capacity_mem"]
# Fields a machine row needs to describe the machine; the first and last fields
# (timestamp, capacity_mem) may be missing.
REQUIRED_MACHINE_FIELDS = ["machine_id", "event_type", "platform_id", "capacity_cpu"]

DOWN = MachineEvent.REMOVE


def _is_complete():
    return all_present(REQUIRED_MACHINE_FIELDS)


def complete_machine_rows(machine_events: DataFrame) -> DataFrame:
    """Machine rows with all required fields present, columns unchanged."""
    return drop_incomplete_rows(machine_events, REQUIRED_MACHINE_FIELDS).select(*MACHINE_COLUMNS)


def first_complete_event_per_machine(machine_events: DataFrame) -> DataFrame:
    """Each machine's first complete row (by time, then arrival position)."""
    complete = drop_incomplete_rows(machine_events, REQUIRED_MACHINE_FIELDS)
    cols = [c for c in MACHINE_COLUMNS if c != "machine_id"]
    return first_per_key(complete, ["machine_id"], cols)


def cpu_capacity_distribution(machine_events: DataFrame) -> DataFrame:
    """Number of machines per CPU capacity of their first complete row.

    Incomplete rows are dropped before the first row is picked; later capacity
    changes and event types are ignored. Sorted by capacity.
    """
    first = first_complete_event_per_machine(machine_events)
    counts = first.groupBy("capacity_cpu").agg(F.count(F.lit(1)).alias("n_machines"))
    # One row per distinct capacity: a handful of machine sizes.
    return sort_small_result(counts, "capacity_cpu")


def memory_capacity_distribution(machine_events: DataFrame) -> DataFrame:
    """Number of machines per memory capacity of their first complete row."""
    first = first_complete_event_per_machine(machine_events)
    return first.groupBy("capacity_mem").agg(F.count(F.lit(1)).alias("n_machines"))


def machine_capacity_matrix(machine_events: DataFrame) -> DataFrame:
    """Number of machines per (CPU, memory) capacity of their first complete row."""
    first = first_complete_event_per_machine(machine_events)
    return first.groupBy("capacity_cpu", "capacity_mem").agg(
        F.count(F.lit(1)).alias("n_machines"))


def current_capacity_distribution(machine_events: DataFrame) -> DataFrame:
    """Machines still present at the end of the log, by latest known CPU capacity.

    A machine is present unless its last event is REMOVE; its capacity comes
    from its last complete row. One aggregation per machine finds both.
    """
    order = F.struct("timestamp", "pos")
    last = machine_events.groupBy("machine_id").agg(
        F.max_by("event_type", order).alias("last_event_type"),
        F.max_by(F.struct(F.col("capacity_cpu").alias("cpu")),
                 F.when(_is_complete(), order)).alias("last_complete"),
    )
    present = last.where((F.col("last_event_type") != DOWN) | F.col("last_event_type").isNull())
    return (present.where(F.col("last_complete").isNotNull())
            .groupBy(F.col("last_complete.cpu").alias("capacity_cpu"))
            .agg(F.count(F.lit(1)).alias("n_machines")))


def _machine_pairs(machine_events: DataFrame, extra=()) -> DataFrame:
    return consecutive_pairs(machine_events, ["machine_id"], ["timestamp", "event_type", *extra])


def _pct_lost():
    return percentage(F.col("time_down"), F.col("time_running") + F.col("time_down")).alias(
        "pct_lost")


def machine_state_intervals(machine_events: DataFrame) -> DataFrame:
    """Intervals between consecutive events of each machine.

    `state` is the earlier event's type (1 = down); `duration` is exact. The
    open interval after a machine's last event is not output.
    """
    return state_intervals(machine_events, ["machine_id"])


def machine_time_in_state(machine_events: DataFrame, time_unit: str = "us") -> DataFrame:
    """Per machine: running and down time, exact and as '<h>h:<m>m:<s>s' text."""
    per = time_in_state(_machine_pairs(machine_events), [DOWN], by=["machine_id"])
    return per.select("machine_id", "time_running", "time_down",
                      format_duration("time_running", time_unit).alias("running_hms"),
                      format_duration("time_down", time_unit).alias("down_hms"))


def machine_downtime(machine_events: DataFrame, time_unit: str = "us") -> DataFrame:
    """Cluster running time, down time and the share of time lost, as one row.

    pct_lost = 100 * down / (running + down), NULL when both are 0. All rows
    count; there is no completeness filter. `time_unit` only affects the texts.
    """
    totals = time_in_state(_machine_pairs(machine_events), [DOWN])
    return totals.select("time_running", "time_down", _pct_lost(),
                         format_duration("time_running", time_unit).alias("time_running_hms"),
                         format_duration("time_down", time_unit).alias("time_down_hms"))


def machine_downtime_by_platform(machine_events: DataFrame) -> DataFrame:
    """Running time, down time and share lost per platform of the earlier event."""
    pairs = _machine_pairs(machine_events, extra=["platform_id"]).where("has_prev")
    per = time_in_state(pairs, [DOWN], by=[F.col("prev_platform_id").alias("platform_id")])
    return per.select("platform_id", "time_running", "time_down", _pct_lost())


def daily_machine_downtime(machine_events: DataFrame) -> DataFrame:
    """Running time, down time and share lost per trace day a gap starts in."""
    pairs = _machine_pairs(machine_events).where("has_prev")
    day = floor_div("prev_timestamp", MICROS_PER_DAY)
    per = time_in_state(pairs, [DOWN], by=[day.alias("day")])
    return per.select("day", "time_running", "time_down", _pct_lost())


def machine_capacity_changes(machine_events: DataFrame) -> DataFrame:
    """Per machine: how often its CPU and memory capacity changed between complete rows.

    Complete rows are ordered by time, then arrival position; a change is a
    consecutive pair whose capacity differs (NULL memory is a value of its own).
    Also gives the first and last CPU capacity, to see machines resized.
    """
    complete = drop_incomplete_rows(machine_events, REQUIRED_MACHINE_FIELDS)
    pairs = consecutive_pairs(complete, ["machine_id"], ["capacity_cpu", "capacity_mem"])
    order = F.struct("timestamp", "pos")
    cpu_changed = F.col("has_prev") & (F.col("capacity_cpu") != F.col("prev_capacity_cpu"))
    mem_changed = F.col("has_prev") & ~F.col("capacity_mem").eqNullSafe(F.col("prev_capacity_mem"))
    return pairs.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("n_complete_rows"),
        F.count_if(cpu_changed).alias("n_cpu_changes"),
        F.count_if(mem_changed).alias("n_mem_changes"),
        F.min_by("capacity_cpu", order).alias("first_cpu"),
        F.max_by("capacity_cpu", order).alias("last_cpu"))


def machine_removal_rates(machine_events: DataFrame) -> DataFrame:
    """Removals per machine present, by platform and trace day.

    A machine is present from an event other than REMOVE up to the day of its next
    event, and on the day of a removal; removing an absent machine again counts
    for nothing. Its platform is the first one its events name. Events outside the
    trace are left out.
    """
    in_order = Window.partitionBy("machine_id").orderBy("timestamp", POSITION)
    day = floor_div("timestamp", MICROS_PER_DAY)
    removed = F.col("event_type") == MachineEvent.REMOVE
    steps = machine_events.where(F.col("timestamp").between(0, TRACE_END)).select(
        "machine_id", day.alias("day"), removed.alias("removed"),
        F.coalesce(F.lag(removed).over(in_order), F.lit(False)).alias("absent"),
        F.coalesce(F.lead(day).over(in_order), F.lit(TRACE_END // MICROS_PER_DAY)).alias("until"),
        F.first("platform_id", ignorenulls=True).over(in_order.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)).alias("platform_id"))
    counted = steps.where(~F.col("removed") | ~F.col("absent"))
    days = F.when(F.col("removed"), F.array("day")).otherwise(F.sequence("day", "until"))
    per_machine = counted.select(
        "platform_id", "machine_id", F.explode(days).alias("on_day"),
        (F.col("removed") & (F.col("day") == F.col("on_day"))).cast("long").alias("removals")
    ).groupBy("platform_id", "machine_id", "on_day").agg(F.sum("removals").alias("removals"))
    return per_machine.groupBy("platform_id", F.col("on_day").alias("day")).agg(
        F.count("*").alias("n_machines"), F.sum("removals").alias("n_removals")).withColumn(
        "removal_rate", F.col("n_removals") / F.col("n_machines"))


machine_removal_rates_job = on_trace(machine_removal_rates, "machine_events")
complete_machine_rows_job = on_trace(complete_machine_rows, "machine_events", ordered=False)
first_complete_event_per_machine_job = on_trace(first_complete_event_per_machine, "machine_events")
cpu_capacity_distribution_job = on_trace(cpu_capacity_distribution, "machine_events")
memory_capacity_distribution_job = on_trace(memory_capacity_distribution, "machine_events")
machine_capacity_matrix_job = on_trace(machine_capacity_matrix, "machine_events")
current_capacity_distribution_job = on_trace(current_capacity_distribution, "machine_events")
machine_state_intervals_job = on_trace(machine_state_intervals, "machine_events")
machine_time_in_state_job = on_trace(machine_time_in_state, "machine_events")
machine_downtime_job = on_trace(machine_downtime, "machine_events")
machine_downtime_by_platform_job = on_trace(machine_downtime_by_platform, "machine_events")
daily_machine_downtime_job = on_trace(daily_machine_downtime, "machine_events")
machine_capacity_changes_job = on_trace(machine_capacity_changes, "machine_events")


# Expected-result SQL (DuckDB) over views named after the logs. Arrival position is the
# row number of an unordered scan of the view, which follows file order.
_MACHINES_WITH_POSITION = """
WITH m AS (SELECT *, row_number() OVER () AS pos FROM machine_events)"""

_FIRST_COMPLETE = _MACHINES_WITH_POSITION + """,
c AS (SELECT * FROM m WHERE machine_id IS NOT NULL AND event_type IS NOT NULL
      AND platform_id IS NOT NULL AND capacity_cpu IS NOT NULL),
f AS (SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY timestamp NULLS FIRST, pos) AS rn FROM c),
first_rows AS (SELECT * FROM f WHERE rn = 1)"""

COMPLETE_MACHINE_ROWS_SQL = """
SELECT timestamp, machine_id, event_type, platform_id, capacity_cpu, capacity_mem
FROM machine_events
WHERE machine_id IS NOT NULL AND event_type IS NOT NULL
  AND platform_id IS NOT NULL AND capacity_cpu IS NOT NULL"""

FIRST_COMPLETE_EVENT_PER_MACHINE_SQL = _FIRST_COMPLETE + """
SELECT machine_id, timestamp, event_type, platform_id, capacity_cpu, capacity_mem FROM first_rows"""

CPU_CAPACITY_DISTRIBUTION_SQL = _FIRST_COMPLETE + """
SELECT capacity_cpu, count(*)::BIGINT AS n_machines FROM first_rows
GROUP BY capacity_cpu ORDER BY capacity_cpu"""

MEMORY_CAPACITY_DISTRIBUTION_SQL = _FIRST_COMPLETE + """
SELECT capacity_mem, count(*)::BIGINT AS n_machines FROM first_rows GROUP BY capacity_mem"""

MACHINE_CAPACITY_MATRIX_SQL = _FIRST_COMPLETE + """
SELECT capacity_cpu, capacity_mem, count(*)::BIGINT AS n_machines FROM first_rows
GROUP BY capacity_cpu, capacity_mem"""

CURRENT_CAPACITY_DISTRIBUTION_SQL = _MACHINES_WITH_POSITION + """,
o AS (SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY timestamp DESC, pos DESC) AS rn
      FROM m),
present AS (SELECT machine_id FROM o WHERE rn = 1 AND event_type IS DISTINCT FROM 1),
c AS (SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY timestamp DESC, pos DESC) AS rn
      FROM m WHERE machine_id IS NOT NULL AND event_type IS NOT NULL
      AND platform_id IS NOT NULL AND capacity_cpu IS NOT NULL)
SELECT c.capacity_cpu, count(*)::BIGINT AS n_machines
FROM c JOIN present p ON c.machine_id = p.machine_id WHERE c.rn = 1
GROUP BY c.capacity_cpu"""

_MACHINE_PAIRS = _MACHINES_WITH_POSITION + """,
p AS (SELECT machine_id, platform_id, timestamp, event_type,
        lead(timestamp) OVER w AS next_ts,
        (lead(timestamp) OVER w)::HUGEINT - timestamp::HUGEINT AS gap
      FROM m WINDOW w AS (PARTITION BY machine_id ORDER BY timestamp NULLS FIRST, pos)),
g AS (SELECT *, CASE WHEN event_type = 1 THEN 0 ELSE gap END AS run_gap,
        CASE WHEN event_type = 1 THEN gap ELSE 0 END AS down_gap
      FROM p WHERE next_ts IS NOT NULL)"""

MACHINE_STATE_INTERVALS_SQL = _MACHINE_PAIRS + """
SELECT machine_id, event_type AS state, timestamp AS start_time, next_ts AS end_time,
       gap::DECIMAL(20,0) AS duration FROM g"""

_HMS = """concat(({x} // 1000000) // 3600, 'h:', (({x} // 1000000) % 3600) // 60, 'm:',
       ({x} // 1000000) % 60, 's')"""

MACHINE_TIME_IN_STATE_SQL = _MACHINES_WITH_POSITION + """,
p AS (SELECT machine_id, event_type,
        (lead(timestamp) OVER w)::HUGEINT - timestamp::HUGEINT AS gap
      FROM m WINDOW w AS (PARTITION BY machine_id ORDER BY timestamp NULLS FIRST, pos)),
t AS (SELECT machine_id,
        coalesce(sum(CASE WHEN event_type = 1 THEN 0 ELSE gap END), 0)::HUGEINT AS r,
        coalesce(sum(CASE WHEN event_type = 1 THEN gap ELSE 0 END), 0)::HUGEINT AS d
      FROM p GROUP BY machine_id)
SELECT machine_id, r::DECIMAL(38,0) AS time_running, d::DECIMAL(38,0) AS time_down,
       """ + _HMS.format(x="r") + """ AS running_hms,
       """ + _HMS.format(x="d") + """ AS down_hms
FROM t"""

MACHINE_DOWNTIME_SQL = _MACHINE_PAIRS + """,
t AS (SELECT coalesce(sum(run_gap), 0)::HUGEINT AS r, coalesce(sum(down_gap), 0)::HUGEINT AS d FROM g)
SELECT r::DECIMAL(38,0) AS time_running, d::DECIMAL(38,0) AS time_down,
       CASE WHEN r + d = 0 THEN NULL ELSE 100.0 * d::DOUBLE / (r + d)::DOUBLE END AS pct_lost,
       """ + _HMS.format(x="r") + """ AS time_running_hms,
       """ + _HMS.format(x="d") + """ AS time_down_hms
FROM t"""

MACHINE_DOWNTIME_BY_PLATFORM_SQL = _MACHINE_PAIRS + """,
t AS (SELECT platform_id, sum(run_gap)::HUGEINT AS r, sum(down_gap)::HUGEINT AS d
      FROM g GROUP BY platform_id)
SELECT platform_id, r::DECIMAL(38,0) AS time_running, d::DECIMAL(38,0) AS time_down,
       CASE WHEN r + d = 0 THEN NULL ELSE 100.0 * d::DOUBLE / (r + d)::DOUBLE END AS pct_lost
FROM t"""

DAILY_MACHINE_DOWNTIME_SQL = _MACHINE_PAIRS + """,
t AS (SELECT floor(timestamp / 86400000000)::BIGINT AS day,
        sum(run_gap)::HUGEINT AS r, sum(down_gap)::HUGEINT AS d
      FROM g GROUP BY 1)
SELECT day, r::DECIMAL(38,0) AS time_running, d::DECIMAL(38,0) AS time_down,
       CASE WHEN r + d = 0 THEN NULL ELSE 100.0 * d::DOUBLE / (r + d)::DOUBLE END AS pct_lost
FROM t"""

MACHINE_CAPACITY_CHANGES_SQL = _MACHINES_WITH_POSITION + """,
c AS (SELECT *, lag(capacity_cpu) OVER w AS prev_cpu, lag(capacity_mem) OVER w AS prev_mem,
        lag(pos) OVER w AS prev_pos
      FROM m WHERE machine_id IS NOT NULL AND event_type IS NOT NULL
        AND platform_id IS NOT NULL AND capacity_cpu IS NOT NULL
      WINDOW w AS (PARTITION BY machine_id ORDER BY timestamp NULLS FIRST, pos))
SELECT machine_id, count(*)::BIGINT AS n_complete_rows,
       count(*) FILTER (WHERE prev_pos IS NOT NULL AND capacity_cpu <> prev_cpu)::BIGINT
         AS n_cpu_changes,
       count(*) FILTER (WHERE prev_pos IS NOT NULL AND capacity_mem IS DISTINCT FROM prev_mem)::BIGINT
         AS n_mem_changes,
       arg_min(capacity_cpu, (timestamp, pos)) AS first_cpu,
       arg_max(capacity_cpu, (timestamp, pos)) AS last_cpu
FROM c GROUP BY machine_id"""
