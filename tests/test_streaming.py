"""Streaming jobs over logs arriving file by file, stopped and restarted midway.

After all files have arrived, each streaming result must equal the batch
analysis over the same files, with no row lost or counted twice.
"""

from __future__ import annotations

import math
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tracelens.plans import machines, state, tasks, usage
from tracelens.schemas import SCHEMAS
from tracelens.sources.trace_tables import read_log, table_path
from tracelens.streaming import jobs

CHUNKS = 4


def _chunked(spark, trace_dir, table, folder):
    """Copy a log into CHUNKS files whose name order is its arrival order."""
    df = read_log(spark, table_path(trace_dir, table), table, position=True)
    n = df.count()
    cols = [c for c in df.columns if c != "pos"]
    for i in range(CHUNKS):
        lo, hi = i * n // CHUNKS, (i + 1) * n // CHUNKS
        part = df.where((F.col("pos.row") >= lo) & (F.col("pos.row") < hi))
        (part.orderBy("pos").select(*cols).coalesce(1)
         .write.parquet(f"{folder}/{table}/chunk={i:03d}"))


def _arrive(spark, trace_dir, table, staging, source, upto):
    """Make chunks [0, upto) visible in `source` (a copy keeps names in order)."""
    for i in range(upto):
        target = f"{source}/{table}/chunk={i:03d}"
        try:
            spark.read.parquet(target).limit(1).count()
            continue
        except Exception:
            pass
        spark.read.parquet(f"{staging}/{table}/chunk={i:03d}").coalesce(1).write.parquet(target)


@pytest.fixture(scope="module")
def staged(spark, odd_trace, tmp_path_factory):
    staging = str(tmp_path_factory.mktemp("staging"))
    for table in ("machine_events", "job_events", "task_events", "task_usage"):
        _chunked(spark, odd_trace, table, staging)
    return staging


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _run_twice(spark, odd_trace, staged, workdir, tables, run):
    source = f"{workdir}/source"
    out = f"{workdir}/out"
    for table in tables:
        _arrive(spark, odd_trace, table, staged, source, CHUNKS // 2)
    run(source, out)
    for table in tables:
        _arrive(spark, odd_trace, table, staged, source, CHUNKS)
    return source, run(source, out)


def test_class_counts_resume(spark, odd_trace, staged, workdir):
    def run(src, out):
        return jobs.stream_class_counts(spark, f"{src}/job_events", f"{src}/task_events", out)

    source, got = _run_twice(spark, odd_trace, staged, workdir, ["job_events", "task_events"], run)
    want = tasks.scheduling_class_distribution(
        read_log(spark, f"{source}/job_events", "job_events"),
        read_log(spark, f"{source}/task_events", "task_events"))
    assert _same(got, want)


def test_eviction_probability_resume(spark, odd_trace, staged, workdir):
    def run(src, out):
        return jobs.stream_eviction_probability(spark, f"{src}/task_events", out)

    source, got = _run_twice(spark, odd_trace, staged, workdir, ["task_events"], run)
    te = spark.read.parquet(f"{source}/task_events")
    from tracelens.sources.trace_tables import position_column

    te = te.select("*", position_column())
    want = tasks.eviction_probability(te)
    assert _same(got, want)


def test_machine_downtime_resume(spark, odd_trace, staged, workdir):
    def run(src, out):
        return jobs.stream_machine_downtime(spark, f"{src}/machine_events", out)

    source, got = _run_twice(spark, odd_trace, staged, workdir, ["machine_events"], run)
    want = machines.machine_downtime(read_log(spark, f"{source}/machine_events", "machine_events"))
    assert _same(got, want)


def test_hourly_usage_resume(spark, odd_trace, staged, workdir):
    def run(src, out):
        return jobs.stream_hourly_usage(spark, f"{src}/task_usage", out)

    source, got = _run_twice(spark, odd_trace, staged, workdir, ["task_usage"], run)
    want = usage.hourly_cluster_usage(read_log(spark, f"{source}/task_usage", "task_usage"))
    g = sorted(tuple(r) for r in got.collect())
    w = sorted(tuple(r) for r in want.collect())
    assert len(g) == len(w)
    for a, b in zip(g, w):
        assert a[:3] == b[:3]
        for x, y in zip(a[3:], b[3:]):
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-9)


def test_task_events_ingest_resume(spark, odd_trace, staged, workdir):
    def run(src, out):
        return jobs.stream_task_events_ingest(spark, f"{src}/task_events", out)

    source, got = _run_twice(spark, odd_trace, staged, workdir, ["task_events"], run)
    stored = read_log(spark, f"{source}/task_events", "task_events", position=False)
    assert _same(got.drop("seq"), stored)
    # seq follows arrival order: sorting by seq gives the stored order.
    from tracelens.sources.trace_tables import with_seq

    batch_seq = with_seq(read_log(spark, f"{source}/task_events", "task_events"))
    a = [tuple(r)[:-1] for r in got.orderBy("seq").collect()]
    b = [tuple(r)[:-1] for r in batch_seq.orderBy("seq").collect()]
    assert a == b


def test_task_state_upsert_resume(spark, odd_trace, staged, workdir):
    def run(src, out):
        return jobs.stream_task_state_upsert(spark, f"{src}/task_events", out)

    source, got = _run_twice(spark, odd_trace, staged, workdir, ["task_events"], run)
    want = tasks.task_latest_state_snapshot(read_log(spark, f"{source}/task_events", "task_events"))
    assert _same(got.select(*want.columns), want)


def test_disk_alerts_resume_and_follow_late_requests(spark, workdir):
    source, out = f"{workdir}/source", f"{workdir}/out"

    def arrive(table, part, columns, rows):
        schema = SCHEMAS[table]
        filled = [tuple(dict(zip(columns, row)).get(name) for name in schema.fieldNames()) for row in rows]
        spark.createDataFrame(filled, schema).coalesce(1).write.parquet(f"{source}/{table}/part={part}")

    def alerts():
        found = jobs.stream_disk_alerts(spark, f"{source}/task_events", f"{source}/task_usage", out)
        return sorted(tuple(row) for row in found.collect())

    request = ("job_id", "task_index", "resource_req_disk")
    use = ("job_id", "task_index", "start_time", "mean_local_disk_space_used")
    arrive("task_usage", 0, use, [(1, 0, 20, 0.5), (1, 0, 10, 0.3), (2, 0, 5, 0.1), (3, 0, 5, None)])
    arrive("task_events", 0, request, [(2, 0, 0.0), (3, 0, 0.0)])
    assert alerts() == [(2, 0, 0.0, 5, 1, 0.1)]
    arrive("task_events", 1, request, [(1, 0, 0.2), (1, 0, None)])
    assert alerts() == [(1, 0, 0.2, 10, 2, 0.5), (2, 0, 0.0, 5, 1, 0.1)]
    arrive("task_events", 2, request, [(1, 0, 0.4), (2, 0, 0.1)])
    arrive("task_usage", 1, use, [(1, 0, 15, 0.5)])
    assert alerts() == [(1, 0, 0.4, 15, 2, 0.5)] == alerts()


def test_task_events_ingest_several_files_per_batch(spark, odd_trace, staged, workdir):
    source = f"{workdir}/source"
    _arrive(spark, odd_trace, "task_events", staged, source, CHUNKS)
    got = jobs.stream_task_events_ingest(spark, f"{source}/task_events", f"{workdir}/out",
                                         max_files_per_trigger=3)
    from tracelens.sources.trace_tables import with_seq

    batch_seq = with_seq(read_log(spark, f"{source}/task_events", "task_events"))
    a = [tuple(r)[:-1] for r in got.orderBy("seq").collect()]
    b = [tuple(r)[:-1] for r in batch_seq.orderBy("seq").collect()]
    assert a == b


@pytest.fixture(scope="module")
def sharded_trace(data_root):
    """The smallest trace with every log as a folder of three part files."""
    folder = tempfile.mkdtemp(prefix="tracelens-shards-")
    for number, table in enumerate(("machine_events", "job_events", "task_events", "task_usage")):
        rows = pq.read_table(f"{data_root}/sf0.001/{table}.parquet")
        os.makedirs(f"{folder}/{table}.parquet")
        size = -(-len(rows) // 3)
        for part in (2, 1, 0):  # later names are written first, so file times run backwards
            path = f"{folder}/{table}.parquet/part-{part}.parquet"
            pq.write_table(rows.slice(part * size, size), path)
            os.utime(path, (1_600_000_000 - 60 * part - number,) * 2)
    return folder


@pytest.mark.parametrize("streamed, batch", [
    (jobs.streaming_class_counts_job, tasks.scheduling_class_distribution_job),
    (jobs.streaming_eviction_probability_job, tasks.eviction_probability_job),
    (jobs.streaming_machine_downtime_job, machines.machine_downtime_job),
    (jobs.streaming_hourly_usage_job, usage.hourly_cluster_usage_job),
    (jobs.streaming_task_state_upsert_job, state.task_latest_state_job),
])
def test_logs_of_part_files(spark, sharded_trace, streamed, batch):
    def rows(df):
        return sorted((tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in r)
                       for r in df.collect()), key=repr)

    want = batch(spark, sharded_trace)
    assert rows(streamed(spark, sharded_trace).select(*want.columns)) == rows(want) != []


def test_ingested_seq_follows_file_names(spark, sharded_trace):
    got = jobs.streaming_task_events_ingest_job(spark, sharded_trace).orderBy("seq").drop("seq")
    table = pq.read_table(f"{sharded_trace}/task_events.parquet").select(got.columns)
    assert [tuple(r) for r in got.collect()] == list(zip(*table.to_pydict().values()))

