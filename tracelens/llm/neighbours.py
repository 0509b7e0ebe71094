"""Nearest neighbours by inner product from a forest of random-projection trees.

The forest is grown on the driver from a bounded sample and cuts space into small
leaves; every row belongs to one leaf of each tree. A query walks all trees through
one priority queue, nearest margins first, until the leaves it has reached should
hold enough rows. Rows and queries then meet in blocks of bounded size, where the
rows of each leaf are compared exactly with the queries that chose the leaf.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.llm.tables import read_table

TREES = 4
LEAVES = 128  # of a tree
SAMPLE_ROWS = 20_000  # bound of the sample that the forest is grown from
# How many rows a query's leaves should hold over all trees, as a share of all rows.
# High-dimensional vectors without clusters need most rows for a recall above 0.95.
SEARCHED_SHARE = 1.2
BLOCK_ROWS = 10_000  # rows, and queries, that one task compares


class Tree:
    """Nodes as arrays: a plane per inner node, children as node numbers, leaves as -1 - leaf."""

    def __init__(self, sample: np.ndarray, leaf_rows: int, random: np.random.Generator):
        self.normals, self.offsets, self.children, self.leaf_sizes = [], [], [], []
        self.root = self._grow(sample, np.arange(len(sample)), leaf_rows, random)
        self.normals = np.array(self.normals, np.float32).reshape(-1, sample.shape[1])
        self.offsets = np.array(self.offsets, np.float32)
        self.children = np.array(self.children, np.int64).reshape(-1, 2)

    def _grow(self, sample, rows, leaf_rows, random) -> int:
        if len(rows) > leaf_rows:
            normal = np.subtract(*sample[random.choice(rows, 2, replace=False)])
            if not normal.any():
                normal = random.standard_normal(sample.shape[1])
            normal = normal / np.linalg.norm(normal)
            margins = sample[rows] @ normal
            offset = np.median(margins)
            right = margins > offset
            if 0 < right.sum() < len(rows):
                node = len(self.normals)
                self.normals.append(normal)
                self.offsets.append(offset)
                self.children.append(None)
                self.children[node] = (self._grow(sample, rows[~right], leaf_rows, random),
                                       self._grow(sample, rows[right], leaf_rows, random))
                return node
        self.leaf_sizes.append(len(rows))
        return -len(self.leaf_sizes)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf number of each vector."""
        node = np.full(len(vectors), self.root)
        going = np.flatnonzero(node >= 0)
        while len(going):
            at = node[going]
            right = np.einsum("ij,ij->i", vectors[going], self.normals[at]) > self.offsets[at]
            node[going] = self.children[at, right.astype(int)]
            going = going[node[going] >= 0]
        return -1 - node


class Forest:
    """Trees searched together."""

    def __init__(self, sample: np.ndarray, leaves: int = LEAVES, trees: int = TREES,
                 seed: int = 7):
        random = np.random.default_rng(seed)
        leaf_rows = max(1, -(-len(sample) // leaves))
        self.trees = [Tree(sample, leaf_rows, random) for _ in range(trees)]

    def search(self, query: np.ndarray, sampled_rows: float) -> list[int]:
        """Leaves that hold `sampled_rows` of the sample, nearest first, as leaf * trees + tree.

        The queue is shared by all trees and ordered by how far the query lies on
        the wrong side of the planes above a node.
        """
        margins = [tree.normals @ query - tree.offsets for tree in self.trees]
        queue = [(0.0, number, tree.root) for number, tree in enumerate(self.trees)]
        leaves, held = [], 0
        while queue and held < sampled_rows:
            distance, number, node = heapq.heappop(queue)
            tree = self.trees[number]
            while node >= 0:
                margin = margins[number][node]
                near = int(margin > 0)
                heapq.heappush(queue, (max(distance, abs(margin)), number,
                                       tree.children[node, 1 - near]))
                node = tree.children[node, near]
            leaves.append(int(-1 - node) * len(self.trees) + number)
            held += tree.leaf_sizes[-1 - node]
        return leaves


def _nearest_in_block(forest: Forest, ids: np.ndarray, vectors: np.ndarray,
                      queries: np.ndarray, chosen: list[np.ndarray], count: int):
    """For each query the positions of its `count` nearest rows in its leaves (or fewer).

    `ids` ascend, so that equal products go to the smaller id.
    """
    trees = len(forest.trees)
    best: list[list[np.ndarray]] = [[] for _ in queries]
    leaf = np.concatenate(chosen)
    owner = np.repeat(np.arange(len(queries)), [len(c) for c in chosen])
    order = np.argsort(leaf, kind="stable")
    leaf, owner = leaf[order], owner[order]
    for number, tree in enumerate(forest.trees):
        row_leaf = tree.leaf_of(vectors)
        by_leaf = np.argsort(row_leaf, kind="stable")
        for group in np.unique(row_leaf):
            low, high = np.searchsorted(row_leaf[by_leaf], [group, group + 1])
            start, end = np.searchsorted(leaf, [group * trees + number, group * trees + number + 1])
            rows, asking = by_leaf[low:high], owner[start:end]
            if not len(asking):
                continue
            products = np.round(queries[asking] @ vectors[rows].T, 12)
            if len(rows) > count:
                top = np.argsort(-products, axis=1, kind="stable")[:, :count]
            else:
                top = np.broadcast_to(np.arange(len(rows)), products.shape)
            for query, places in zip(asking, top):
                best[query].append(rows[places])
    for query, parts in zip(queries, best):
        rows = np.unique(np.concatenate(parts)) if parts else np.zeros(0, np.int64)
        products = (vectors[rows] * query).sum(axis=1)
        top = np.lexsort((ids[rows], -products))[:count]
        yield rows[top], products[top]


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """Columns id and vector (doubles) of the rows that take part in a search.

    Vectors that are null or zero or hold null or non-finite components do not.
    """
    values = F.transform(vector, lambda x: x.cast("double"))
    fine = (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) \
        & F.exists(vector, lambda x: x != 0)
    return table.where(F.coalesce(fine, F.lit(False)) & F.col(key).isNotNull()).select(
        F.col(key).alias("id"), values.alias("vector"))


def nearest_neighbours(table: DataFrame, queries: DataFrame, count: int = 20,
                       key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The `count` nearest rows of `table` found for each query, without the query's own row.

    Nearest means the largest inner product; equal ones go to the smaller id. The
    result has query_id, rank from 1, the row's key and score. Rows and queries
    need unique ids and vectors of one length; an empty side gives an empty result.
    """
    rows, asked = usable_vectors(table, key, vector), usable_vectors(queries, key, vector)
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"query_id {kind}, `{key}` {kind}, score double"
    total = rows.count()
    share = min(1.0, SAMPLE_ROWS / max(1, total))
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    points = np.array([r[0] for r in sample.select("vector").toLocalIterator()], float)
    if not len(points):
        points = np.array([r[0] for r in rows.select("vector").take(1)], float)
    if not len(points):
        return table.sparkSession.createDataFrame([], schema)
    shared = table.sparkSession.sparkContext.broadcast(Forest(points))
    # with so many rows over all trees, one tree's leaves alone hold enough different ones
    wanted = max(SEARCHED_SHARE * len(points), TREES * (count + 1))

    @F.pandas_udf("array<int>")
    def leaves_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shared.value.search(np.asarray(query), wanted) for query in batch],
                            dtype=object)

    def compare(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = {"query_id": [], key: [], "score": []}
        if len(rows) and len(queries):
            rows = rows.sort_values("id")
            ids = rows["id"].to_numpy()
            nearest = _nearest_in_block(
                shared.value, ids, np.stack(rows["vector"]), np.stack(queries["vector"]),
                [np.asarray(c) for c in queries["leaves"]], count + 1)
            for query, (places, products) in zip(queries["id"], nearest):
                other = ids[places] != query
                found["query_id"] += [query] * int(other.sum())
                found[key] += ids[places][other].tolist()
                found["score"] += products[other].tolist()
        return pd.DataFrame(found)

    row_blocks = 1 + total // BLOCK_ROWS
    query_blocks = 1 + asked.count() // BLOCK_ROWS

    def dealt(side: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row in one block of its own side, once for every block of the other side."""
        return side.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    blocks = ["row_block", "query_block"]
    met = (dealt(rows, *blocks[:1], row_blocks, blocks[1], query_blocks).groupBy(*blocks)
           .cogroup(dealt(asked.withColumn("leaves", leaves_of("vector")),
                          blocks[1], query_blocks, blocks[0], row_blocks).groupBy(*blocks))
           .applyInPandas(compare, schema))
    ranked = met.withColumn("rank", F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), key)))
    return ranked.where(F.col("rank") <= count).select("query_id", "rank", key, "score")


def neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of `embeddings` for every row whose vec_id is divisible by 20."""
    table = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(table, table.where(F.col("vec_id") % 20 == 0))
