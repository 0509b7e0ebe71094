"""Operators against brute-force answers computed in plain Python on built rows."""

from __future__ import annotations

import math
import random

import pytest

from tracelens.operators import aggregates, sequences
from tracelens.operators.aggregates import approx_quantiles, nearest_rank_quantiles
from tracelens.operators.sequences import consecutive_pairs, first_per_key
from tracelens.schemas import AFTER_WINDOW

POS_SCHEMA = "k bigint, timestamp bigint, v int, pos struct<file:string,row:bigint>"


def _random_events(seed: int, n: int = 600):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot key holds most rows; timestamps collide often and use the
        # special instants 0 and 2^63-1.
        k = 7 if rnd.random() < 0.6 else rnd.randint(0, 12)
        ts = rnd.choice([0, 0, AFTER_WINDOW, rnd.randint(1, 50), rnd.randint(1, 5000)])
        file = rnd.choice(["a", "b"])
        rows.append((k, ts, rnd.randint(0, 8), (file, i)))
    return rows


def _brute_pairs(rows):
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    out = {}
    for k, rs in by_key.items():
        rs.sort(key=lambda r: (r[1], r[3]))
        prev = None
        for r in rs:
            out[r[3]] = (None, None, False) if prev is None else (prev[1], prev[2], True)
            prev = r
    return out


@pytest.mark.parametrize("sample,heavy", [(1.0, 1), (1.0, 40), (0.2, 100), (0.2, 10**9)])
@pytest.mark.parametrize("seed", [1, 2])
def test_consecutive_pairs_match_sorted_python(spark, monkeypatch, sample, heavy, seed):
    monkeypatch.setattr(sequences, "HOT_KEY_SAMPLE", sample)
    rows = _random_events(seed)
    df = spark.createDataFrame(rows, POS_SCHEMA).repartition(5)
    got = consecutive_pairs(df, ["k"], ["timestamp", "v"], heavy_rows=heavy).collect()
    want = _brute_pairs(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.prev_timestamp, r.prev_v, r.has_prev) == want[tuple(r.pos)]


@pytest.mark.parametrize("heavy", [1, 10**9])
def test_consecutive_pairs_null_keys_form_one_sequence(spark, monkeypatch, heavy):
    monkeypatch.setattr(sequences, "HOT_KEY_SAMPLE", 1.0)
    rows = [(None, 5, 1, ("f", 0)), (None, 3, 2, ("f", 1)), (1, 3, 3, ("f", 2))]
    df = spark.createDataFrame(rows, POS_SCHEMA)
    got = {tuple(r.pos): (r.prev_v, r.has_prev)
           for r in consecutive_pairs(df, ["k"], ["v"], heavy_rows=heavy).collect()}
    assert got[("f", 0)] == (2, True)
    assert got[("f", 1)] == (None, False)
    assert got[("f", 2)] == (None, False)


def test_first_and_last_per_key(spark):
    rows = _random_events(3, 300)
    df = spark.createDataFrame(rows, POS_SCHEMA)
    first = {r.k: r.v for r in first_per_key(df, ["k"], ["v"]).collect()}
    last = {r.k: r.v for r in first_per_key(df, ["k"], ["v"], last=True).collect()}
    for k in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[3]))
        assert first[k] == ordered[0][2]
        assert last[k] == ordered[-1][2]


def _nearest_rank(values, q):
    values = sorted(values)
    return values[max(math.ceil(q * len(values) - 1e-12), 1) - 1]


@pytest.mark.parametrize("buckets", [1, 4, 64])
def test_nearest_rank_quantiles_match_sorting(spark, buckets):
    rnd = random.Random(5)
    rows = []
    for g in (0, 1, None):
        n = rnd.randint(1, 400)
        for _ in range(n):
            # A heavy value (0.0) and many near-equal values.
            v = 0.0 if rnd.random() < 0.4 else round(rnd.random(), 2)
            rows.append((g, v))
    rows.append((1, None))
    df = spark.createDataFrame(rows, "g int, v double")
    qs = [0.01, 0.5, 0.9, 0.99, 1.0]
    got = {(r.g, r.quantile): r.value
           for r in nearest_rank_quantiles(df, ["g"], "v", qs, buckets=buckets).collect()}
    for g in (0, 1, None):
        vals = [v for gg, v in rows if gg == g and v is not None]
        for q in qs:
            assert got[(g, q)] == _nearest_rank(vals, q), (g, q)
    assert len(got) == 3 * len(qs)


@pytest.mark.parametrize("buckets", [None, 8])
def test_nearest_rank_without_groups(spark, buckets):
    rnd = random.Random(3)
    vals = [rnd.choice([0.0, 1.5, rnd.random()]) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = {r.quantile: r.value
           for r in nearest_rank_quantiles(df, [], "v", [0.1, 0.5, 0.99], buckets=buckets).collect()}
    assert got == {q: _nearest_rank(vals, q) for q in (0.1, 0.5, 0.99)}


def test_nearest_rank_single_value_group(spark):
    df = spark.createDataFrame([(1, 2.5)], "g int, v double")
    rows = nearest_rank_quantiles(df, ["g"], "v", [0.5, 0.99]).collect()
    assert sorted(r.value for r in rows) == [2.5, 2.5]


def test_approx_quantiles_rank_error(spark):
    rnd = random.Random(9)
    rows = [(0, rnd.random()) for _ in range(5000)]
    df = spark.createDataFrame(rows, "g int, v double")
    vals = sorted(v for _, v in rows)
    n = len(vals)
    for r in approx_quantiles(df, ["g"], "v", [0.5, 0.9, 0.99]).collect():
        below = sum(1 for v in vals if v < r.value)
        at_or_below = sum(1 for v in vals if v <= r.value)
        assert below <= (r.quantile + 0.01) * n
        assert at_or_below >= (r.quantile - 0.01) * n


def test_rate_table_zero_when_no_labels(spark):
    df = spark.createDataFrame([(1, False, False), (2, True, False), (2, False, True)],
                               "g int, h boolean, m boolean")
    got = {r.g: tuple(r)[1:] for r in aggregates.rate_table(df, "g", "h", "m").collect()}
    assert got == {1: (0, 0, 0.0), 2: (1, 1, 0.5)}


def test_cohort_means_keep_empty_cohorts(spark):
    df = spark.createDataFrame([(4, 1.0), (4, 3.0)], "event_type int, ratio double")
    got = {r.event_type: (r.n_tasks, r.avg_ratio)
           for r in aggregates.cohort_means(df, "event_type", "ratio", (4, 2)).collect()}
    assert got == {4: (2, 2.0), 2: (0, 0.0)}


def test_hot_key_sample_finds_the_hot_key(spark):
    rows = _random_events(6, 2000)
    df = spark.createDataFrame(rows, POS_SCHEMA)
    hot = sequences.hot_keys(df, ["k"], heavy_rows=500, fraction=0.2).collect()
    assert [tuple(r._key) for r in hot] == [(7,)]
