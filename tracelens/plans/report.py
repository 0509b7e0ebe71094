"""The trace report: the five core analyses of one trace, written side by side.

Each log is one DataFrame shared by every analysis, which scans the columns it needs
that uses it; each analysis is written as its own Parquet table under the
report folder. The returned DataFrame lists the tables written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelens.operators.rows import literal_rows
from tracelens.plans.disk import disk_usage_ratio
from tracelens.plans.machines import cpu_capacity_distribution, machine_downtime
from tracelens.plans.tasks import eviction_probability, scheduling_class_distribution
from tracelens.sources.trace_tables import read_trace


def trace_analyses(logs: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five core analyses over already-read logs, keyed by name."""
    return {
        "cpu_capacity_distribution": cpu_capacity_distribution(logs["machine_events"]),
        "machine_downtime": machine_downtime(logs["machine_events"]),
        "scheduling_class_distribution": scheduling_class_distribution(
            logs["job_events"], logs["task_events"]),
        "eviction_probability": eviction_probability(logs["task_events"]),
        "disk_usage_ratio": disk_usage_ratio(logs["task_events"], logs["task_usage"]),
    }


def write_trace_report(spark: SparkSession, trace_dir: str, out_dir: str) -> DataFrame:
    """Run the five analyses on a trace folder and write each under `out_dir`.

    Returns one row per analysis: its name, the folder written and its rows.
    """
    logs = read_trace(spark, trace_dir)
    rows = []
    for name, result in trace_analyses(logs).items():
        path = f"{out_dir.rstrip('/')}/{name}"
        result.write.mode("errorifexists").parquet(path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return literal_rows(spark, [("analysis", "string"), ("path", "string"), ("n_rows", "bigint")],
                        rows)


def trace_report_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Write the trace report into a fresh folder under the shared folder."""
    from tracelens.session import new_output_dir

    return write_trace_report(spark, trace_dir, new_output_dir(spark, "trace_report"))
