"""A warehouse of the trace: clean tables partitioned by day, with bad rows set apart.

Loading a log replaces the days that it has rows of and leaves all others alone, so a day can
be loaded again after a failure or a correction.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.functions.columns import floor_div
from tracelens.schemas import MICROS_PER_DAY, ORDERED_TABLES, SCHEMAS, MachineEvent, TaskEvent
from tracelens.session import new_output_dir
from tracelens.sources.trace_tables import POSITION, read_trace


def is_bad_row(table: str) -> Column:
    """Whether a row has an event code that its log does not know, or an empty usage window."""
    if table == "task_usage":
        return F.coalesce(F.col("end_time") <= F.col("start_time"), F.lit(True))
    codes = MachineEvent if table == "machine_events" else TaskEvent
    return ~F.coalesce(F.col("event_type").isin([int(code) for code in codes]), F.lit(False))


def _stored_days(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("day bigint").parquet(path)


def _replace_days(rows: DataFrame, path: str, emptied: set[int]) -> None:
    """Replace the days of `rows` in the table at `path`, and leave no rows in days `emptied`."""
    spark = rows.sparkSession
    # even shares along the days: a busy day gets several files, a quiet one a part of a task
    spread = [POSITION] if POSITION in rows.columns else ["job_id", "task_index", "start_time"]
    (rows.repartitionByRange("day", *spread).sortWithinPartitions("day", *spread)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))
    if emptied:
        stored = _stored_days(spark, path).where(F.col("day").isin(emptied)).distinct()
        emptied = {row.day for row in stored.collect()}
    for day in emptied:
        rows.drop("day").limit(0).write.mode("overwrite").parquet(f"{path}/day={day}")


def load_days(log: DataFrame, table: str, folder: str) -> DataFrame:
    """Load a log's rows into `<folder>/<table>` and `<folder>/quarantine/<table>`, by day.

    Bad rows go to the quarantine as they are. Of other rows that are equal in all columns the
    first is kept. Event logs keep the arrival position `pos` of their rows. Returns, per day of
    the log, how many rows were read, written, left out as copies and quarantined.
    """
    columns = SCHEMAS[table].fieldNames()
    time = "start_time" if table == "task_usage" else "timestamp"
    rows = log.withColumn("day", floor_div(time, MICROS_PER_DAY))
    read = rows.groupBy("day").agg(F.count("*").alias("n_read"),
                                   F.count_if(is_bad_row(table)).alias("n_quarantined"))
    days = read.collect()  # one row for each day of the trace
    without_good = {row.day for row in days if row.n_read == row.n_quarantined}
    without_bad = {row.day for row in days if row.n_quarantined == 0}

    first = [F.min(POSITION).alias(POSITION)] if table in ORDERED_TABLES else []
    good = rows.where(~is_bad_row(table)).select(*columns, "day", *([POSITION] if first else []))
    single = good.groupBy(*columns, "day").agg(*first) if first else good.distinct()
    _replace_days(single, f"{folder}/{table}", without_good)
    _replace_days(rows.where(is_bad_row(table)), f"{folder}/quarantine/{table}", without_bad)

    written = _stored_days(log.sparkSession, f"{folder}/{table}").groupBy("day").agg(
        F.count("*").alias("n_written"))
    n_written = F.coalesce("n_written", F.lit(0))
    return read.join(written, "day", "left").select(
        F.lit(table).alias("table_name"), "day", "n_read", n_written.alias("n_written"),
        (F.col("n_read") - F.col("n_quarantined") - n_written).alias("n_copies"), "n_quarantined")


def load_warehouse(logs: dict[str, DataFrame], folder: str) -> DataFrame:
    """Load all given logs into the warehouse at `folder`; returns the counts of `load_days`."""
    return functools.reduce(DataFrame.unionByName,
                            [load_days(log, table, folder) for table, log in logs.items()])


def trace_warehouse_load_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Load a trace folder into a fresh warehouse under the shared folder."""
    return load_warehouse(read_trace(spark, trace_dir), new_output_dir(spark, "warehouse"))


def _counts_sql(table: str) -> str:
    time, bad = ("start_time", "end_time <= start_time") if table == "task_usage" else (
        "timestamp", f"event_type NOT BETWEEN 0 AND {2 if table == 'machine_events' else 8}")
    return f"""
SELECT '{table}' AS table_name, day, count(*) AS n_read, count(DISTINCT r) FILTER (WHERE NOT bad) AS n_written,
       count(*) FILTER (WHERE NOT bad) - count(DISTINCT r) FILTER (WHERE NOT bad) AS n_copies,
       count(*) FILTER (WHERE bad) AS n_quarantined
FROM (SELECT {time} // {MICROS_PER_DAY} AS day, {bad} AS bad, {table} AS r FROM {table}) GROUP BY day"""


# Expected result in DuckDB SQL over views named after the logs.
TRACE_WAREHOUSE_LOAD_SQL = " UNION ALL ".join(_counts_sql(table) for table in SCHEMAS)
