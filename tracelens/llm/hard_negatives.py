"""Hard negatives for contrastive training: near rows of another label, but not too near.

An anchor's positives are its nearest rows of the same label. For each of them, negatives
are the nearest rows of other labels whose score lies in a window below the positive's: a
row nearly as close as the positive may be mislabelled, a far one teaches nothing.

Both searches are threshold joins. Rows and queries meet in blocks of bounded size. A block
keeps inverted lists of its rows over slices of the dimensions, and a row leaves the lists
where the norm of its remaining dimensions can no longer reach the threshold. Scores are
added up slice by slice, and rows are dropped once what they have and what their remaining
norm allows fall short. A query's threshold starts high and is lowered until its windows
hold as many rows as asked for, or all that they can.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.llm.tables import read_table
from tracelens.session import materialize

POSITIVES, NEGATIVES = 5, 10
WINDOW_PERCENT = (30, 90)  # of the positive's score
SCALE = 256  # components become whole numbers in these units

SLICE = 8  # dimensions of an inverted list
BLOCK_ROWS = 8192  # rows, and queries, of one task, on average
GROUP_QUERIES = 64  # queries that go through the lists together
SAMPLE_ROWS = 512  # rows of a block that first thresholds are read from
SLACK = 1e-9  # for rounding in norms


def _tail_norms(vectors: np.ndarray) -> np.ndarray:
    """Norm of each vector from every slice on; the last column is 0."""
    squares = np.add.reduceat(vectors**2, np.arange(0, vectors.shape[1], SLICE), axis=1)
    tails = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.pad(tails, ((0, 0), (0, 1)))) * (1 + SLACK)


class ThresholdIndex:
    """Inverted lists of rows, for queries with at least some threshold."""

    def __init__(self, vectors: np.ndarray, tails: np.ndarray, query_tails: np.ndarray,
                 threshold: float):
        """`query_tails` has the norms of all queries from each slice on."""
        self.tails = tails
        covered = tails[:, :-1] * query_tails.max(axis=0)[:-1] < threshold
        self.listed = (~covered).sum(axis=1)  # slices whose lists have the row; tails only shrink
        self.omitted = vectors.copy()
        self.lists = []
        for number, start in enumerate(range(0, vectors.shape[1], SLICE)):
            part, rows = slice(start, start + SLICE), np.flatnonzero(self.listed > number)
            self.lists.append((part, rows, vectors[rows, part]))
            self.omitted[rows, part] = 0

    def search(self, queries: np.ndarray, query_tails: np.ndarray,
               thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows that may reach the threshold of a query, and their scores with all queries."""
        scores = np.zeros((len(queries), len(self.tails)))
        going = self.listed > 0  # others cannot reach any threshold
        for number, (part, rows, values) in enumerate(self.lists, 1):
            fresh = going[rows]
            scores[:, rows[fresh]] += queries[:, part] @ values[fresh].T
            open_rows = np.flatnonzero(going)
            behind = np.minimum(number, self.listed[open_rows])  # what is not added up yet
            reach = scores[:, open_rows] + query_tails[:, behind] * self.tails[open_rows, behind]
            going[open_rows[(reach < thresholds[:, None]).all(axis=0)]] = False
        found = np.flatnonzero(going)
        return found, scores[:, found] + queries @ self.omitted[found].T


def _first_thresholds(scores: np.ndarray, allowed: np.ndarray, windows: np.ndarray,
                      place: int) -> np.ndarray:
    """Per query, the `place`-th best sampled score below the top of its lowest window.

    It is the bottom of the windows where the sample has fewer rows.
    """
    lowest = windows[:, :, 0].min(axis=1)
    ceiling = np.min(windows[:, :, 1], axis=1)
    usable = np.where(allowed & (scores <= ceiling[:, None]), scores, -np.inf)
    if place > scores.shape[1]:
        return lowest
    return np.maximum(lowest, -np.partition(-usable, place - 1, axis=1)[:, place - 1])


def fill_windows(vectors: np.ndarray, allowed, queries: np.ndarray, windows: np.ndarray,
                 count: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Best `count` rows of every window of every query: query, window, rows and scores.

    `windows` holds a lowest and a highest score per query and window. `allowed` tells which
    of the rows may answer which of the queries, both given as positions. Rows come with
    the highest score first, equal ones in their order.
    """
    tails, query_tails = _tail_norms(vectors), _tail_norms(queries)
    sample = np.linspace(0, len(vectors) - 1, min(SAMPLE_ROWS, len(vectors))).astype(int)
    sampled = queries @ vectors[sample].T
    place = max(1, -(-2 * count * len(sample) // len(vectors)))
    left = np.arange(len(queries))
    while len(left):
        thresholds = _first_thresholds(sampled[left], allowed(left, sample), windows[left], place)
        index = ThresholdIndex(vectors, tails, query_tails[left], thresholds.min())
        again = []
        for start in range(0, len(left), GROUP_QUERIES):
            group = left[start:start + GROUP_QUERIES]
            least = thresholds[start:start + GROUP_QUERIES]
            rows, scores = index.search(queries[group], query_tails[group], least)
            usable = allowed(group, rows) & (scores >= least[:, None])
            for query, threshold, own, fine in zip(group, least, scores, usable):
                own, candidates = own[fine], rows[fine]
                filled = []
                for number, (low, high) in enumerate(windows[query]):
                    inside = np.flatnonzero((own >= low) & (own <= high))
                    best = inside[np.argsort(-own[inside], kind="stable")[:count]]
                    if len(best) < count and threshold > low:
                        again.append(query)
                        break
                    filled.append((query, number, candidates[best], own[best]))
                else:
                    yield from filled
        left, place = np.array(again, int), 2 * place


def _vector_matrix(vectors: pd.Series, size: int) -> np.ndarray:
    """Vectors as rows of equal length, the shorter ones filled up with zeros."""
    matrix = np.zeros((len(vectors), size))
    for row, vector in zip(matrix, vectors):
        row[:len(vector)] = vector
    return matrix


def _answer(same_label: bool, count: int):
    def answer(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = {"query_id": [], "window": [], "id": [], "score": []}
        if len(rows) and len(queries):
            rows = rows.sort_values("id")
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            asking, wanted = queries["id"].to_numpy(), queries["label"].to_numpy()
            size = max(1, rows["vector"].str.len().max(), queries["vector"].str.len().max())
            most = queries["windows"].str.len().max()
            windows = np.full((len(queries), most, 2), np.inf)  # no score lies in such a window
            for own, given in zip(windows, queries["windows"]):
                own[:len(given)] = [(window["low"], window["high"]) for window in given]

            def allowed(some: np.ndarray, of_rows: np.ndarray) -> np.ndarray:
                alike = labels[of_rows] == wanted[some][:, None]
                return (alike & (ids[of_rows] != asking[some][:, None])) if same_label else ~alike

            for query, window, places, scores in fill_windows(
                    _vector_matrix(rows["vector"], size), allowed,
                    _vector_matrix(queries["vector"], size), windows, count):
                found["query_id"] += [asking[query]] * len(places)
                found["window"] += [window] * len(places)
                found["id"] += ids[places].tolist()
                found["score"] += scores.astype(np.int64).tolist()
        return pd.DataFrame(found)
    return answer


def _threshold_join(rows: DataFrame, queries: DataFrame, same_label: bool, count: int) -> DataFrame:
    """The best `count` rows of each window: query_id, window, id, score and rank from 1.

    Both sides have id, label and vector, queries also an array `windows` of low and high.
    """
    row_blocks = 1 + rows.count() // BLOCK_ROWS
    query_blocks = 1 + queries.count() // BLOCK_ROWS
    cell = ["row_block", "query_block"]

    def dealt(side: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        # columns of its own, since both sides may stem from one table
        side = side.select(*(F.col(name).alias(name) for name in side.columns))
        return side.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    found = dealt(rows, cell[0], row_blocks, cell[1], query_blocks).groupBy(*cell).cogroup(
        dealt(queries, cell[1], query_blocks, cell[0], row_blocks).groupBy(*cell)).applyInPandas(
            _answer(same_label, count), "query_id long, window int, id long, score long")
    order = Window.partitionBy("query_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def usable_rows(table: DataFrame, key: str, vector: str, label: Column) -> DataFrame:
    """Columns id, label and vector, in whole units of 1/256, of the rows that take part.

    Rows without a key or label do not, nor do vectors that are null or hold null or
    non-finite components.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    units = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    return table.select(F.col(key).cast("long").alias("id"), label.alias("label"),
                        F.when(finite, units).alias("vector")).dropna()


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES,
                        negatives: int = NEGATIVES,
                        window: tuple[int, int] = WINDOW_PERCENT) -> DataFrame:
    """For every anchor and each of its nearest rows of one label, the nearest other-label rows.

    `rows` and `anchors` are as `usable_rows` gives them, with unique ids. A negative's score
    lies between the percentages `window` of the positive's. Higher scores come first, equal
    ones by id. Anchors without positives, and positives with an empty window, have no rows in
    the result. Of vectors of unequal length, the shorter one counts as filled up with zeros.
    Scores are exact while they stay below 2^53.
    """
    low, high = window
    bounds = "array<struct<low:double,high:double>>"
    everything = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    near = _threshold_join(rows, anchors.withColumn("windows", everything.cast(bounds)), True, positives)
    # at most `positives` per anchor, in the order in which their windows are numbered
    per_anchor = materialize(near.where("score >= 0").groupBy(F.col("query_id").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("rank", F.col("id").alias("positive_id"),
                                             F.col("score").alias("positive_score"))))
        .alias("positives")), "nearest-positives")
    windows = F.transform("positives", lambda p: F.struct(
        (p["positive_score"] * low / 100).alias("low"), (p["positive_score"] * high / 100).alias("high")))
    asked = anchors.join(per_anchor.withColumn("windows", windows.cast(bounds)).drop("positives"), "id")
    found = _threshold_join(rows, asked, False, negatives)
    positive = F.get("positives", F.col("window"))
    return found.join(per_anchor.withColumnRenamed("id", "query_id"), "query_id").select(
        F.col("query_id").alias("anchor_id"), positive["positive_id"].alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), positive["positive_score"].alias("positive_score"),
        F.col("score").alias("negative_score"))


def hard_negatives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every row of `embeddings` whose vec_id is divisible by 100.

    Every seventh row first gets the next label, as an imperfect labeller would give it.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = materialize(usable_rows(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding",
                                   label), "labelled-vectors")
    return mine_hard_negatives(rows, rows.where(F.col("id") % 100 == 0))
