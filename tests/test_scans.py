"""Scans along cut sequences, and the analyses built on them when keys lie across cuts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests import test_expected_sql as expected
from tracelens.operators.scans import CUT, cut_sequences, scan
from tracelens.plans import load, prediction, runs


@pytest.fixture
def many_cuts(spark):
    """Small cuts, so that keys lie across several of them."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield spark
    spark.conf.unset(setting)


def test_scan_looks_past_cuts(many_cuts):
    rng = random.Random(2)
    rows = [(rng.choice([None, "a", "b", "hot", "hot", "hot"]), n, rng.choice([None, n % 7]))
            for n in range(600)]
    df = many_cuts.createDataFrame(rows, "key string, at long, value int")
    cut = cut_sequences(df, ["key"], ["at"])
    found = {r["at"]: r for r in scan(
        cut, ["key"], ["at"], earlier={"old": F.col("value")}, later={"new": F.col("value")},
        sums={"total": F.col("value")}).collect()}
    assert len(found) == len(rows) and len({r[CUT] for r in found.values()}) > 4
    for key, at, _ in rows:
        own = [(n, v) for k, n, v in rows if k == key and v is not None]
        before, after = [v for n, v in own if n < at], [v for n, v in own if n > at]
        got = found[at]
        assert (got["old"], got["new"], got["total"]) == (
            before[-1] if before else None, after[0] if after else None, sum(before))


def test_a_burst_of_one_key_is_shared_out(many_cuts):
    # 95% of the rows belong to one key and fall into one moment of a long trace
    rows = many_cuts.range(40_000).select(
        F.when(F.col("id") % 20 == 0, F.col("id")).otherwise(-1).alias("key"),
        F.when(F.col("id") % 20 == 0, F.col("id") * 10**6).otherwise(F.col("id")).alias("at"))
    sizes = [r["count"] for r in cut_sequences(rows, ["key"], ["at"]).groupBy(CUT).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * 40_000 / 8


@pytest.mark.parametrize("module,name", [
    (runs, "run_usage"), (runs, "work_lost_by_outcome"), (runs, "repaired_task_events"),
    (runs, "placement_constraint_violations"), (load, "hourly_overcommitment"),
    (load, "request_usage_correlation")])
def test_analyses_across_cuts(many_cuts, odd_trace, module, name):
    trace = odd_trace, expected._duck(odd_trace)
    expected.test_query_matches_expected_sql(many_cuts, trace, module, name)


def test_peak_memory_is_predicted_from_other_jobs(spark, odd_trace):
    found = prediction.peak_memory_prediction_job(spark, odd_trace).toPandas()
    actual = expected._duck(odd_trace).execute("""
        SELECT job_id, task_index, max(canonical_memory_usage) FROM task_usage
        WHERE (job_id, task_index) IN (SELECT (job_id, task_index) FROM task_events)
        GROUP BY ALL HAVING max(canonical_memory_usage) IS NOT NULL""").fetchall()
    assert sorted(found[["job_id", "task_index", "actual"]].itertuples(index=False, name=None)) == sorted(actual)
    assert found.predicted.between(0, 1e6).all()
    error = (found.predicted - found.actual).abs().mean()
    assert error <= 0.5 * (found.actual.median() - found.actual).abs().mean()


def test_prediction_ignores_measurements_of_the_own_job(spark):
    events = spark.createDataFrame(
        [(n, {"file": "f", "row": n}, n, 0, "u", 1.0) for n in range(30)],
        "timestamp long, pos struct<file:string,row:long>, job_id long, task_index int, "
        "user_name string, resource_req_ram double")
    usage = [(n, 0, 0.5) for n in range(30)]
    predicted = []
    for own in (0.5, 100.0):
        rows = spark.createDataFrame([(7, 0, own), *usage[:7], *usage[8:]],
                                     "job_id long, task_index int, canonical_memory_usage double")
        predicted.append(prediction.peak_memory_prediction(events, rows).where("job_id = 7").first().predicted)
    assert predicted == pytest.approx([0.5, 0.5])
