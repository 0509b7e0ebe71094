"""Data-quality checks on the logs: repeated rows and rows that arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.plans.common import on_trace
from tracelens.schemas import AFTER_WINDOW, BEFORE_WINDOW, TASK_EVENTS
from tracelens.sources.trace_tables import POSITION, read_log, table_path

# Rows per position block of the late-arrival scan: a block is sorted in one task.
ROWS_PER_BLOCK = 1 << 20


def repeated_task_event_rows(task_events: DataFrame) -> DataFrame:
    """Task event rows stored more than once (NULL equals NULL), with their copies.

    A plain aggregation over all 13 columns: each task counts its own copies
    first, so even a group of copies holding a third of the rows moves as one
    row per task.
    """
    cols = TASK_EVENTS.fieldNames()
    return (task_events.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") >= 2))


def late_rows(df: DataFrame, time_col: str) -> DataFrame:
    """Per row, the largest earlier time in arrival order and how late the row is.

    Rows at time 0 or 2^63-1 are left out. The running maximum over the whole
    table never runs in one task: rows are cut into contiguous blocks of
    arrival position, each block keeps its maximum (one row per block), a
    window per file gives each block the maximum of the file's earlier blocks,
    a running maximum over file maxima (one row per input file) gives each
    file the maximum of the files before it, and a window inside each block
    adds the rows before it in the block.
    """
    considered = df.where(~F.col(time_col).isin(BEFORE_WINDOW, AFTER_WINDOW)
                          & F.col(time_col).isNotNull())
    file = F.col(f"{POSITION}.file")
    block = F.struct(file.alias("file"),
                     F.floor(F.col(f"{POSITION}.row") / ROWS_PER_BLOCK).alias("n"))
    rows = considered.select(F.col(time_col).alias("_t"), POSITION, block.alias("_block"))

    blocks = rows.groupBy("_block").agg(F.max("_t").alias("_block_max"))
    earlier_in_file = (Window.partitionBy("_block.file").orderBy("_block.n")
                       .rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select("_block", "_block_max",
                           F.max("_block_max").over(earlier_in_file).alias("_in_file"))
    files = blocks.groupBy(F.col("_block.file").alias("_file")).agg(
        F.max("_block_max").alias("_file_max"))
    # One row per input file, so this running maximum stays small.
    earlier_files = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("_file", F.max("_file_max").over(earlier_files).alias("_before_file"))
    blocks = (blocks.join(files, blocks["_block.file"] == files["_file"])
              .select("_block", F.greatest("_in_file", "_before_file").alias("_before")))

    in_block = (Window.partitionBy("_block").orderBy(POSITION)
                .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.select("*", F.max("_t").over(in_block).alias("_run"))
    joined = rows.join(blocks, "_block")
    prior = F.greatest("_before", "_run")
    return joined.select(
        F.col("_t").alias(time_col), POSITION, prior.alias("prior_max"),
        F.when(F.col("_t") < prior, prior - F.col("_t")).alias("lateness"))


def _late_summary(name: str, df: DataFrame, time_col: str) -> DataFrame:
    return late_rows(df, time_col).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("lateness").alias("n_late"),
        F.coalesce(F.max("lateness"), F.lit(0)).cast("bigint").alias("max_lateness"),
    ).select(F.lit(name).alias("table_name"), "*")


LOG_TIME_COLUMNS = {
    "machine_events": "timestamp",
    "job_events": "timestamp",
    "task_events": "timestamp",
    "task_usage": "start_time",
}


def late_arrivals(logs: dict[str, DataFrame]) -> DataFrame:
    """Per log: rows considered, rows arriving after a later time, largest lateness."""
    parts = [_late_summary(name, logs[name], col) for name, col in LOG_TIME_COLUMNS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_arrivals_job(spark, trace_dir: str) -> DataFrame:
    """Late-arrival summary of the four logs of a trace folder."""
    logs = {name: read_log(spark, table_path(trace_dir, name), name, position=True)
            for name in LOG_TIME_COLUMNS}
    return late_arrivals(logs)


repeated_task_event_rows_job = on_trace(repeated_task_event_rows, "task_events", ordered=False)


# Expected-result SQL (DuckDB) over views named after the logs.
REPEATED_TASK_EVENT_ROWS_SQL = """
SELECT timestamp, missing_info, job_id, task_index, machine_id, event_type, user_name,
       scheduling_class, priority, resource_req_cpu, resource_req_ram, resource_req_disk,
       "constraint", count(*)::BIGINT AS n_copies
FROM task_events GROUP BY ALL HAVING count(*) >= 2"""


def _late_sql(table: str, col: str) -> str:
    return f"""
SELECT '{table}' AS table_name, count(*)::BIGINT AS n_rows, count(late)::BIGINT AS n_late,
       coalesce(max(late), 0)::BIGINT AS max_lateness FROM (
  SELECT CASE WHEN t < m THEN m - t END AS late FROM (
    SELECT t, max(t) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM (SELECT {col} AS t, row_number() OVER () AS pos FROM {table})
    WHERE t IS NOT NULL AND t NOT IN (0, 9223372036854775807)))"""


LATE_ARRIVALS_SQL = "\nUNION ALL".join(_late_sql(t, c) for t, c in LOG_TIME_COLUMNS.items())
