"""Loading the warehouse: nothing is lost, and loading a day again replaces that day only."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tracelens.plans.warehouse import load_days, load_warehouse
from tracelens.schemas import MICROS_PER_DAY, SCHEMAS
from tracelens.sources.trace_tables import read_trace


def _rows(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def _table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}")


@pytest.fixture
def machines(spark):
    """Made-up machine events of (day, machine, event): a copy, and an unknown event code."""
    def make(rows):
        return spark.createDataFrame(
            [(day * MICROS_PER_DAY + 5, machine, event, None, 0.5, None, ("a", place))
             for place, (day, machine, event) in enumerate(rows)],
            "timestamp bigint, machine_id bigint, event_type int, platform_id string, "
            "capacity_cpu double, capacity_mem double, pos struct<file: string, row: bigint>")
    return make


def test_loading_again_changes_nothing(spark, odd_trace, workdir):
    logs = read_trace(spark, odd_trace)
    counts = _rows(load_warehouse(logs, workdir))
    stored = {name: _rows(_table(spark, workdir, name)) for name in SCHEMAS}
    assert _rows(load_warehouse(logs, workdir)) == counts
    for name, schema in SCHEMAS.items():
        assert _rows(_table(spark, workdir, name)) == stored[name]
        good = _table(spark, workdir, name).select(*schema.fieldNames())
        bad = spark.read.schema(schema).parquet(f"{workdir}/quarantine/{name}").drop("day")
        assert good.count() == good.distinct().count()
        assert _rows(good.unionByName(bad).distinct()) == _rows(
            logs[name].select(*schema.fieldNames()).distinct())


def test_a_day_loaded_again_replaces_that_day_only(spark, machines, workdir):
    first = machines([(0, 1, 0), (0, 1, 0), (1, 2, 9), (1, 3, 0), (2, 4, 9)])
    assert _rows(load_days(first, "machine_events", workdir)) == [
        ("machine_events", 0, 2, 1, 1, 0), ("machine_events", 1, 2, 1, 0, 1),
        ("machine_events", 2, 1, 0, 0, 1)]
    assert [r.row for r in _table(spark, workdir, "machine_events").select("pos.row").orderBy("row").collect()
            ] == [0, 3]

    corrected = machines([(1, 2, 1), (1, 3, 9), (2, 4, 0)])
    assert _rows(load_days(corrected, "machine_events", workdir)) == [
        ("machine_events", 1, 2, 1, 0, 1), ("machine_events", 2, 1, 1, 0, 0)]
    key = [F.col("day").cast("int"), "machine_id"]
    assert _rows(_table(spark, workdir, "machine_events").select(*key)) == [(0, 1), (1, 2), (2, 4)]
    assert _rows(_table(spark, workdir, "quarantine/machine_events").select(*key)) == [(1, 3)]
