"""Readers: fixed schemas, arrival order across several files, typed ingest."""

from __future__ import annotations

from pyspark.sql import functions as F

from tracelens.schemas import SCHEMAS
from tracelens.sources import load_log, read_csv_log, read_log, with_seq


def _machine_rows(start: int, n: int):
    return [(start + i, i % 3, 0, "p", 0.5, 0.5) for i in range(n)]


def test_seq_orders_files_by_name_then_row(spark, workdir):
    schema = SCHEMAS["machine_events"]
    # Written in the opposite order of their names, to show names decide.
    spark.createDataFrame(_machine_rows(100, 5), schema).coalesce(1).write.parquet(
        f"{workdir}/log/part-b")
    spark.createDataFrame(_machine_rows(0, 4), schema).coalesce(1).write.parquet(
        f"{workdir}/log/part-a")
    df = read_log(spark, f"{workdir}/log/*", "machine_events")
    ordered = [r.timestamp for r in with_seq(df).orderBy("seq").collect()]
    assert ordered == [0, 1, 2, 3, 100, 101, 102, 103, 104]


def test_csv_positions_follow_files_and_lines(spark, workdir):
    for name, start in (("b.csv", 50), ("a.csv", 0)):
        with open(f"{workdir}/{name}", "w") as f:
            for i in range(6):
                f.write(f"{start + i},{i},0,p,0.5,0.5\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        df = read_csv_log(spark, f"{workdir}/*.csv", "machine_events")
        assert df.rdd.getNumPartitions() > 2
        ordered = [r.timestamp for r in df.orderBy("pos").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert ordered == [0, 1, 2, 3, 4, 5, 50, 51, 52, 53, 54, 55]


def test_read_log_keeps_schema_and_drops_partition_columns(spark, workdir):
    schema = SCHEMAS["job_events"]
    rows = [(1, None, 7, 0, "u", 2, "j", None), (1, None, 7, 0, "u", 2, "j", None)]
    spark.createDataFrame(rows, schema).write.parquet(f"{workdir}/jobs/day=1")
    df = read_log(spark, f"{workdir}/jobs", "job_events")
    assert df.columns == [*schema.fieldNames(), "pos"]
    assert df.count() == 2


def test_load_log_writes_typed_table_with_seq(spark, small_trace, workdir):
    src = f"{small_trace}/task_events.parquet"
    out = load_log(spark, src, "task_events", f"{workdir}/typed")
    assert out.columns == [*SCHEMAS["task_events"].fieldNames(), "seq"]
    stored = spark.read.parquet(src)
    assert out.drop("seq").exceptAll(stored).count() == 0
    assert out.select(F.count_distinct("seq")).first()[0] == stored.count()


def test_command_line_lists_every_job():
    from tracelens.__main__ import find_jobs

    jobs = find_jobs()
    assert {"cpu_capacity_distribution", "eviction_probability", "streaming_hourly_usage",
            "trace_report", "load_task_events"} <= set(jobs)
    assert all(callable(j) for j in jobs.values())


def test_a_replayed_batch_replaces_its_own_rows(spark, workdir):
    from tracelens.sources.batches import read_batches, write_batch

    path = f"{workdir}/batches"
    assert read_batches(spark, path, "id bigint").collect() == []
    for batch in (0, 1, 10, 1):
        write_batch(spark.range(batch, batch + 2), path, batch)
    write_batch(spark.range(0), path, 10)
    stored = read_batches(spark, path, "id bigint")
    assert stored.columns == ["id"]
    assert sorted(row.id for row in stored.collect()) == [0, 1, 1, 2]


def test_command_line_runs_a_job(small_trace, workdir, spark):
    import os
    import subprocess
    import sys

    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = f"{workdir}/capacity"
    env = {**os.environ, "PYTHONPATH": root}
    done = subprocess.run(
        [sys.executable, "-m", "tracelens", "run", "cpu_capacity_distribution",
         "--trace", small_trace, "--out", out],
        env=env, cwd=root, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    written = spark.read.parquet(out).orderBy("capacity_cpu").collect()
    from tracelens.plans.machines import cpu_capacity_distribution_job

    assert [tuple(r) for r in written] == [
        tuple(r) for r in cpu_capacity_distribution_job(spark, small_trace).collect()]
