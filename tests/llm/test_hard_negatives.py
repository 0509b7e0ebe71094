"""Hard negatives against a comparison of all pairs, on vectors made up here."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracelens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def plain_negatives(rows, anchors, positives=5, negatives=10):
    units = {key: [math.floor(256 * x) for x in vector] for key, vector, label, _ in rows
             if label is not None and vector is not None
             and all(x is not None and math.isfinite(x) for x in vector)}
    labels = {row[0]: row[2] for row in rows}
    out = set()
    for anchor in set(anchors) & set(units):
        scores = sorted(((-sum(a * b for a, b in zip(units[anchor], units[key])), key)
                         for key in units if key != anchor))
        for p, positive in [x for x in scores if labels[x[1]] == labels[anchor]][:positives]:
            window = [(n, key) for n, key in scores if labels[key] != labels[anchor]
                      and 30 * -p <= 100 * -n <= 90 * -p][:negatives]
            out |= {(anchor, positive, rank, key, -p, -n)
                    for rank, (n, key) in enumerate(window, 1)}
    return out


def made_up_rows(count, size, labels=4):
    random = np.random.default_rng(5)
    vectors = random.standard_normal((count, size)).astype(np.float32) / 3
    vectors[1::9] = vectors[0::9][:len(vectors[1::9])]  # equal vectors, so that scores tie
    rows = [(n, vector.tolist(), int(n * 7 % labels), "x") for n, vector in enumerate(vectors)]
    odd = [None, [], [None] * size, [float("nan")] * size, [float("inf")] * size, [0.0] * size, [1.0]]
    rows += [(count + n, vector, 1, None) for n, vector in enumerate(odd)]
    return [*rows, (count + 50, [1.0] * size, None, None)]


@pytest.mark.parametrize("count,size,block", [(400, 20, 8192), (400, 20, 90), (7, 3, 8192)])
def test_negatives_equal_a_comparison_of_all_pairs(spark, monkeypatch, count, size, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "SAMPLE_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "GROUP_QUERIES", 5)
    rows = made_up_rows(count, size)
    usable = hard_negatives.usable_rows(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding",
                                        F.col("label"))
    found = hard_negatives.mine_hard_negatives(usable, usable.where("id % 3 = 0"))
    anchors = [row[0] for row in rows if row[0] % 3 == 0]
    assert {tuple(r) for r in found.collect()} == plain_negatives(rows, anchors)


def test_no_vectors(spark):
    none = hard_negatives.usable_rows(spark.createDataFrame([], SCHEMA), "vec_id", "embedding",
                                      F.col("label"))
    assert hard_negatives.mine_hard_negatives(none, none).collect() == []


def test_lists_omit_what_cannot_reach_the_threshold():
    random = np.random.default_rng(1)
    vectors = random.standard_normal((500, 64)).round(1)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    queries, limit = vectors[:20], np.full(20, 0.4)
    tails = hard_negatives._tail_norms(vectors)
    index = hard_negatives.ThresholdIndex(vectors, tails, tails[:20], 0.4)
    assert sum(len(rows) for _, rows, _ in index.lists) < 0.9 * 8 * len(vectors)
    rows, scores = index.search(queries, tails[:20], limit)
    assert len(rows) < len(vectors)
    exact = queries @ vectors.T
    assert np.allclose(scores, exact[:, rows])
    assert set(np.flatnonzero((exact >= 0.4).any(axis=0))) <= set(rows)
