"""Ingest jobs: typed tables with arrival order, and the comma-separated round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelens.schemas import SCHEMAS
from tracelens.session import new_output_dir
from tracelens.sources.csv_text import read_csv_log, write_csv_log
from tracelens.sources.trace_tables import load_log, read_log, table_path


def typed_ingest(table: str):
    """A job of (spark, trace_dir) writing `table` as a typed table to a fresh folder."""

    def job(spark: SparkSession, trace_dir: str) -> DataFrame:
        return load_log(spark, table_path(trace_dir, table), table,
                        new_output_dir(spark, f"{table}_typed"))

    job.__name__ = f"load_{table}_job"
    job.__qualname__ = job.__name__
    job.__doc__ = f"Ingest {table} with its fixed schema into a typed table."
    return job


load_machine_events_job = typed_ingest("machine_events")
load_job_events_job = typed_ingest("job_events")
load_task_events_job = typed_ingest("task_events")
load_task_usage_job = typed_ingest("task_usage")


def csv_round_trip(spark: SparkSession, df: DataFrame, table: str, out_path: str) -> DataFrame:
    """Write `df` as headerless comma-separated text and parse it back with the schema."""
    write_csv_log(df, table, out_path)
    return read_csv_log(spark, out_path, table, position=False)


def task_events_csv_round_trip_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    """The task log written as comma-separated text and read back to typed rows."""
    events = read_log(spark, table_path(trace_dir, "task_events"), "task_events", position=False)
    out = csv_round_trip(spark, events, "task_events", new_output_dir(spark, "task_events_csv"))
    return out.select(*SCHEMAS["task_events"].fieldNames())


# Expected-result SQL (DuckDB): the typed tables equal the stored rows.
LOAD_MACHINE_EVENTS_SQL = """
SELECT *, (row_number() OVER () - 1)::BIGINT AS seq FROM machine_events"""
LOAD_JOB_EVENTS_SQL = """
SELECT *, (row_number() OVER () - 1)::BIGINT AS seq FROM job_events"""
LOAD_TASK_EVENTS_SQL = """
SELECT *, (row_number() OVER () - 1)::BIGINT AS seq FROM task_events"""
LOAD_TASK_USAGE_SQL = "SELECT * FROM task_usage"
TASK_EVENTS_CSV_ROUND_TRIP_SQL = "SELECT * FROM task_events"
