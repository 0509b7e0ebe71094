"""Glue between analyses (DataFrames in, DataFrame out) and trace folders."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tracelens.sources.trace_tables import read_trace

TraceJob = Callable[[SparkSession, str], DataFrame]


def on_trace(analysis: Callable[..., DataFrame], *tables: str, ordered: bool = True) -> TraceJob:
    """Turn `analysis(table1, table2, ...)` into a job of (spark, trace_dir).

    The job reads the named logs of the trace folder with their fixed schemas and
    passes them to the analysis in order. With `ordered=False` the event logs are
    read without their arrival position, for analyses that never order rows, so
    the scan does not compute row positions.
    """

    @functools.wraps(analysis)
    def job(spark: SparkSession, trace_dir: str) -> DataFrame:
        logs = read_trace(spark, trace_dir, tables, position=None if ordered else False)
        return analysis(*[logs[t] for t in tables])

    job.__name__ = f"{analysis.__name__}_job"
    job.__qualname__ = job.__name__
    return job
