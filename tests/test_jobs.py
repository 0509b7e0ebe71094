"""Jobs without expected-result SQL, checked against brute force, round trips or laws."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tracelens.plans import models, quality, state, tasks, usage
from tracelens.plans.ingest import csv_round_trip
from tracelens.schemas import AFTER_WINDOW
from tracelens.sources.trace_tables import read_log, read_trace, table_path, with_seq


def test_migration_components_match_union_find(spark, odd_trace):
    tu = read_log(spark, table_path(odd_trace, "task_usage"), "task_usage")
    got = {r.machine_id: r.component for r in usage.machine_migration_components(tu).collect()}
    links = {(r.job_id, r.task_index, r.machine_id)
             for r in tu.select("job_id", "task_index", "machine_id").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_task = {}
    for j, t, m in links:
        find(m)
        by_task.setdefault((j, t), []).append(m)
    for ms in by_task.values():
        for m in ms[1:]:
            a, b = find(ms[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    smallest = {}
    for m in parent:
        root = find(m)
        smallest[root] = min(smallest.get(root, m), m)
    assert got == {m: smallest[find(m)] for m in parent}
    assert all(c <= m for m, c in got.items())


def test_migration_components_chain(spark):
    # A chain of machines 5-4-3-2-1 linked by tasks, to force several rounds.
    rows = [(j, 0, m) for j, pair in enumerate([(5, 4), (4, 3), (3, 2), (2, 1)])
            for m in pair] + [(99, 0, 8)]
    tu = spark.createDataFrame(rows, "job_id bigint, task_index int, machine_id bigint")
    got = {r.machine_id: r.component for r in usage.machine_migration_components(tu).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 8: 8}


def test_eviction_model_matches_newton(spark, small_trace):
    te = read_log(spark, table_path(small_trace, "task_events"), "task_events")
    got = {r.feature: r.weight for r in models.eviction_risk_model(te).collect()}
    ex = models.eviction_examples(te).toPandas()
    y = ex["label"].to_numpy()
    x = np.hstack([np.ones((len(ex), 1)), ex[models.RISK_FEATURES].to_numpy()])
    penalty = np.eye(x.shape[1]) * 2 * 0.0005
    penalty[0, 0] = 0.0
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1.0 / (1.0 + np.exp(-x @ w))
        grad = x.T @ (p - y) / len(y) + penalty @ w
        hess = (x.T * (p * (1 - p))) @ x / len(y) + penalty
        w -= np.linalg.solve(hess, grad)
    for name, want in zip(["intercept", *models.RISK_FEATURES], w):
        assert abs(got[name] - want) <= max(0.001, 0.01 * abs(want)), name
    lbfgs = {r.feature: r.weight for r in models.eviction_risk_model(te, method="lbfgs").collect()}
    for name, want in zip(["intercept", *models.RISK_FEATURES], w):
        assert abs(lbfgs[name] - want) <= max(0.001, 0.01 * abs(want)), name


def test_usage_clusters_cover_every_task(spark, small_trace):
    tu = read_log(spark, table_path(small_trace, "task_usage"), "task_usage")
    out = models.usage_profile_clusters(tu, k=3)
    n_tasks = tu.select("job_id", "task_index").distinct().count()
    assert out.count() == n_tasks
    assert {r.cluster for r in out.select("cluster").distinct().collect()} <= {0, 1, 2}


def test_csv_round_trip_keeps_rows(spark, odd_trace, workdir):
    te = read_log(spark, table_path(odd_trace, "task_events"), "task_events", position=False)
    back = csv_round_trip(spark, te, "task_events", f"{workdir}/csv")
    assert back.exceptAll(te).count() == 0
    assert te.exceptAll(back).count() == 0


def test_csv_parse_rules(spark, workdir):
    # Made-up lines: a short line, an unparsable number, a quote kept as text.
    path = f"{workdir}/lines.csv"
    with open(path, "w") as f:
        f.write('1,,2,3,4\n5,,6,x,7,1,"u,8,9,0.5,0.5,0.25,1\n10,,11,12,,4,u2,,,,,,\n')
    from tracelens.sources.csv_text import read_csv_log

    rows = read_csv_log(spark, path, "task_events", position=False).collect()
    assert len(rows) == 2
    quoted = [r for r in rows if r.job_id == 6][0]
    assert quoted.task_index is None and quoted.user_name == '"u'
    assert quoted.scheduling_class == 8
    blank = [r for r in rows if r.job_id == 11][0]
    assert blank.machine_id is None and blank.constraint is None


def test_seq_restores_arrival_order(spark, small_trace):
    te = read_log(spark, table_path(small_trace, "task_events"), "task_events")
    seq = with_seq(te).select("seq").collect()
    values = [r.seq for r in seq]
    assert len(set(values)) == len(values) == te.count()
    raw = te.select(F.col("pos.row").alias("row")).collect()
    assert sorted(values) == sorted(r.row for r in raw)


def test_late_rows_match_running_max(spark, monkeypatch, small_trace):
    monkeypatch.setattr(quality, "ROWS_PER_BLOCK", 7)
    te = read_log(spark, table_path(small_trace, "task_events"), "task_events")
    got = quality.late_rows(te, "timestamp").where("lateness IS NOT NULL").count()
    rows = te.orderBy("pos").select("timestamp").collect()
    best, late = None, 0
    for r in rows:
        t = r.timestamp
        if t in (0, AFTER_WINDOW):
            continue
        if best is not None and t < best:
            late += 1
        best = t if best is None else max(best, t)
    assert got == late


def test_state_merge_in_two_batches_equals_one(spark, odd_trace, workdir):
    te = read_log(spark, table_path(odd_trace, "task_events"), "task_events")
    one = state.task_state_table(spark, f"{workdir}/one")
    one.merge(te, 0)
    two = state.task_state_table(spark, f"{workdir}/two")
    two.merge(te.where(F.col("pos.row") % 2 == 0), 0)
    two.merge(te.where(F.col("pos.row") % 2 == 1), 1)
    two.merge(te.where(F.col("pos.row") % 2 == 1), 1)  # a replay
    a = state.task_state_view(one)
    b = state.task_state_view(two)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    want = tasks.task_latest_state_snapshot(te)
    assert want.exceptAll(a.select(*want.columns)).count() == 0


def test_machine_upsert_is_idempotent(spark, odd_trace):
    out = state.machine_state_upsert_job(spark, odd_trace)
    me = read_log(spark, table_path(odd_trace, "machine_events"), "machine_events")
    assert out.count() == me.select("machine_id").distinct().count()
    down = out.where("NOT is_up").collect()
    assert all(r.last_event_type == 1 for r in down)


def test_trace_report_writes_five_tables(spark, small_trace, workdir):
    from tracelens.plans.report import write_trace_report

    out = write_trace_report(spark, small_trace, f"{workdir}/report").collect()
    assert {r.analysis for r in out} == {
        "cpu_capacity_distribution", "machine_downtime", "scheduling_class_distribution",
        "eviction_probability", "disk_usage_ratio"}
    assert all(r.n_rows >= 1 for r in out)


def test_approx_distinct_within_five_percent(spark, odd_trace):
    te = read_log(spark, table_path(odd_trace, "task_events"), "task_events")
    exact = {r.scheduling_class: r.n_tasks for r in tasks.distinct_tasks_per_class(te).collect()}
    approx = {r.scheduling_class: r.approx_tasks
              for r in tasks.approx_distinct_tasks_per_class(te).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_approx_top_users_thresholds(spark, odd_trace):
    te = read_log(spark, table_path(odd_trace, "task_events"), "task_events")
    rows = te.where("user_name IS NOT NULL").groupBy("user_name").count().collect()
    total = sum(r["count"] for r in rows)
    got = {r.user_name: r.approx_rows for r in tasks.approx_top_users(te).collect()}
    for r in rows:
        if r["count"] >= 0.02 * total:
            assert math.isclose(got[r.user_name], r["count"], rel_tol=0.01)
        if r["count"] < 0.015 * total:
            assert r.user_name not in got


def test_report_lines_format(spark, small_trace):
    logs = read_trace(spark, small_trace, ("task_events", "task_usage"))
    lines = tasks.eviction_report_lines(logs["task_events"]).collect()
    for r in lines:
        label = "null" if r.scheduling_class is None else str(r.scheduling_class)
        assert r.line.startswith(f"Scheduling Class {label}: ") and r.line.endswith("%")
        assert len(r.line.split(": ")[1].rstrip("%").split(".")[1]) == 2
    from tracelens.plans.disk import disk_ratio_report_lines

    disk_lines = {r.event_type: r.line
                  for r in disk_ratio_report_lines(logs["task_events"], logs["task_usage"]).collect()}
    assert disk_lines[4].startswith("Average ratio (FINISHED tasks) = ")
    assert disk_lines[2].startswith("Average ratio (EVICTED tasks)  = ")
    assert disk_lines[4].endswith("%)") and "  (" in disk_lines[4]


def test_task_event_pairs_law(spark, odd_trace):
    te = read_log(spark, table_path(odd_trace, "task_events"), "task_events")
    pairs = tasks.task_event_pairs(te)
    n_tasks = te.select("job_id", "task_index").distinct().count()
    assert pairs.where("prev_timestamp IS NOT NULL").count() == te.count() - n_tasks


def test_late_rows_across_files_match_running_max(spark, monkeypatch, workdir):
    from tracelens.schemas import SCHEMAS

    monkeypatch.setattr(quality, "ROWS_PER_BLOCK", 3)
    schema = SCHEMAS["machine_events"]
    # Made-up times: the second file starts below the first file's maximum.
    first = [(t, 1, 0, "p", 0.5, 0.5) for t in (5, 9, 7, 12, 11, 0, 30)]
    second = [(t, 2, 0, "p", 0.5, 0.5) for t in (8, 40, 35, 41, AFTER_WINDOW, 2)]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{workdir}/m/part-a")
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(f"{workdir}/m/part-b")
    df = read_log(spark, f"{workdir}/m/*", "machine_events")
    got = sorted(r.timestamp for r in quality.late_rows(df, "timestamp")
                 .where("lateness IS NOT NULL").collect())
    assert got == [2, 7, 8, 11, 35]


def test_approx_disk_quantiles_within_rank_error(spark, odd_trace):
    from tracelens.plans import disk

    logs = read_trace(spark, odd_trace, ("task_events", "task_usage"))
    ratios = disk.task_disk_ratios(logs["task_events"], logs["task_usage"])
    by_cohort = {}
    for r in ratios.select("event_type", "ratio").collect():
        by_cohort.setdefault(r.event_type, []).append(r.ratio)
    got = disk.approx_disk_ratio_quantiles(logs["task_events"], logs["task_usage"]).collect()
    assert {r.event_type for r in got} == set(by_cohort)
    for r in got:
        values = by_cohort[r.event_type]
        n = len(values)
        assert r.value in values
        assert sum(v < r.value for v in values) <= (r.quantile + 0.01) * n
        assert sum(v <= r.value for v in values) >= (r.quantile - 0.01) * n
