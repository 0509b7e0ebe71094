"""Column expressions on small built rows, odd values included."""

from __future__ import annotations

from pyspark.sql import functions as F

from tracelens.functions import (
    floor_div,
    format_duration,
    format_fixed,
    leading_char,
    percentage,
    safe_ratio,
    task_id,
    to_seconds,
)
from tracelens.schemas import AFTER_WINDOW


def test_task_id_and_leading_char(spark):
    df = spark.createDataFrame([(2902116437, 7, 10), (5, 0, -3), (1, None, None)],
                               "job_id bigint, task_index int, c int")
    rows = df.select(task_id().alias("t"), leading_char("c").alias("l")).collect()
    assert [(r.t, r.l) for r in rows] == [("2902116437_7", "1"), ("5_0", "-"), (None, None)]


def test_safe_ratio_and_percentage(spark):
    df = spark.createDataFrame([(1.0, 4.0), (3.0, 0.0), (None, 2.0), (0.0, 0.0)],
                               "n double, d double")
    rows = df.select(safe_ratio("n", "d").alias("r"), percentage("n", "d").alias("p")).collect()
    assert [(r.r, r.p) for r in rows] == [(0.25, 25.0), (0.0, None), (None, None), (0.0, None)]


def test_format_fixed_pads_and_rounds(spark):
    df = spark.createDataFrame([(66.666666,), (0.0,), (100.0,), (3.14159,)], "x double")
    got = [r.s for r in df.select(format_fixed("x", 2).alias("s")).collect()]
    assert got == ["66.67", "0.00", "100.00", "3.14"]
    four = df.select(format_fixed("x", 4).alias("s")).collect()[3].s
    assert four == "3.1416"


def test_floor_div_is_exact_at_the_extremes(spark):
    df = spark.createDataFrame([(AFTER_WINDOW,), (0,), (-1,), (86_400_000_000 * 3 - 1,)],
                               "t bigint")
    got = [r.d for r in df.select(floor_div("t", 86_400_000_000).alias("d")).collect()]
    assert got == [AFTER_WINDOW // 86_400_000_000, 0, -1, 2]


def test_to_seconds(spark):
    df = spark.createDataFrame([(1_500_000,)], "t bigint")
    row = df.select(to_seconds("t").alias("us"), to_seconds(F.col("t"), "ms").alias("ms")).first()
    assert (row.us, row.ms) == (1.5, 1500.0)


def test_format_duration_truncates_nanoseconds(spark):
    row = spark.range(1).select(format_duration(F.lit(59_999_999_999), "ns")).first()
    assert row[0] == "0h:0m:59s"
