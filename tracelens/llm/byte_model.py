"""Log-probability of texts under a context-tree-weighted model of bytes.

Every byte is coded as eight binary decisions. For each decision the model mixes
Krichevsky-Trofimov estimates over all contexts from none to `DEPTH` bytes, with
the weights of context-tree weighting: a context's own estimate against that of
its extensions. Counts come from the whole corpus and all of them are kept: the
model is spread over parts, and only its shortest contexts are known everywhere.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.blocks import (
    Corpus,
    Scorer,
    answers,
    count_keys,
    counts_of_part,
    in_blocks,
    score_blocks,
)
from tracelens.llm.hashing import HashedTable, mixed
from tracelens.llm.tables import fold, number_rows, read_table
from tracelens.llm.word_model import base_columns, word_scorer
from tracelens.session import materialize

DEPTH = 5  # bytes of context
SHARED_DEPTH = 2  # context bytes up to which all parts of the model share their nodes
END_BYTE = 10  # codes the end of a text; words are joined by single spaces


def log_half_gamma(n: np.ndarray) -> np.ndarray:
    """log Gamma(n + 1/2) for whole n."""
    small = np.array([math.lgamma(k + 0.5) for k in range(32)])
    x = np.maximum(n, 32) + 0.5
    series = (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x)
    return np.where(n < 32, small[np.minimum(n, 31).astype(np.int64)], series)


def log_factorial(n: np.ndarray) -> np.ndarray:
    """log n! for whole n."""
    small = np.array([math.lgamma(k + 1) for k in range(32)])
    x = np.maximum(n, 32).astype(float)
    series = (x + 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x)
    return np.where(n < 32, small[np.minimum(n, 31).astype(np.int64)], series)


def _node_keys(depth: int, prefix: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Key of a binary decision: context length, bits of the byte so far, nearest context bytes."""
    near = context & np.uint64((1 << 8 * depth) - 1)
    return (np.uint64(depth + 1) << np.uint64(56)) | (prefix << np.uint64(40)) | near


def _grow(prefix, context, weights, below, depths):
    """Nodes of context trees, longest contexts first, and what the next shorter ones need.

    Each depth has its nodes' keys, the node of every entry before, the chance of a 1
    and the weight of stopping there.
    """
    trees = []
    for depth in depths:
        keys, first, group = np.unique(_node_keys(depth, prefix, context),
                                       return_index=True, return_inverse=True)
        zeros, ones = (np.bincount(group, w, len(keys)) for w in weights)
        total = own = (log_half_gamma(zeros) + log_half_gamma(ones) - log_factorial(zeros + ones)
                       - math.log(math.pi))
        stop = np.ones(len(keys))
        if depth < DEPTH:
            total = np.logaddexp(own, np.bincount(group, below, len(keys))) - math.log(2)
            stop = np.exp(own - math.log(2) - total)
        trees.append((keys, group, (ones + 0.5) / (zeros + ones + 1), stop))
        below, prefix, context, weights = total, prefix[first], context[first], [zeros, ones]
    return trees, (prefix, context, weights, below)


def _mix(trees, mixed, left):
    """Chance of a 1 when a path ends at a node, shortest contexts first.

    `mixed` and `left` are, for the shortest contexts, the chance gathered above them
    and the weight not yet given away; both are returned for below the longest.
    """
    out = []
    for number, (keys, _, chance, stop) in enumerate(reversed(trees)):
        if number:
            parent = trees[len(trees) - number][1]
            mixed, left = mixed[parent], left[parent]
        out.append((keys, (mixed + left * chance).astype(np.float32)))
        mixed, left = mixed + left * stop * chance, left * (1 - stop)
    return out, mixed, left


def _bit_trees(sequences: np.ndarray, counts: np.ndarray):
    """For each bit of the last byte, its trees of contexts longer than `SHARED_DEPTH`."""
    byte, context = sequences & np.uint64(255), sequences >> np.uint64(8)
    for level in range(8):
        prefix = (byte >> np.uint64(8 - level)) | np.uint64(1 << level)
        bit = ((byte >> np.uint64(7 - level)) & np.uint64(1)).astype(bool)
        yield _grow(prefix, context, [counts * ~bit, counts * bit], None,
                    range(DEPTH, SHARED_DEPTH, -1))


def shared_nodes(sequences: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    """What these sequences add to the nodes of `SHARED_DEPTH` context bytes."""
    found = [pd.DataFrame({"node": _node_keys(SHARED_DEPTH, prefix, context).astype(np.int64),
                           "zeros": zeros, "ones": ones, "below": below})
             for _, (prefix, context, (zeros, ones), below) in _bit_trees(sequences, counts)]
    return pd.concat(found).groupby("node", as_index=False).sum()


class SharedContexts:
    """The short contexts, which all parts of the model have in common."""

    def __init__(self, nodes: pd.DataFrame):
        """From the sums of `shared_nodes` over all parts."""
        nodes = nodes.sort_values("node")
        keys = nodes["node"].to_numpy().astype(np.uint64)
        trees, _ = _grow((keys >> np.uint64(40)) & np.uint64(0xFFFF),
                         keys & np.uint64((1 << 40) - 1),
                         [nodes["zeros"].to_numpy(), nodes["ones"].to_numpy()],
                         nodes["below"].to_numpy(), range(SHARED_DEPTH, -1, -1))
        top = len(trees[-1][0])
        decisions, self.mixed, self.left = _mix(trees, np.zeros(top), np.ones(top))
        self.keys, self.decisions = keys, HashedTable(decisions)


class ContextTreeModel:
    """Natural log-probability of a byte after its context.

    Built from distinct sequences of `DEPTH` context bytes and a byte, packed
    into integers with the byte lowest, and their counts. Sequences that agree in
    the byte's `SHARED_DEPTH` + 1 nearest context bytes have to be in one model.
    """

    def __init__(self, sequences: np.ndarray, counts: np.ndarray, shared: SharedContexts):
        self.shared, decisions = shared, []
        if len(sequences):
            for trees, (prefix, context, _, _) in _bit_trees(sequences, counts):
                above = np.searchsorted(shared.keys, _node_keys(SHARED_DEPTH, prefix, context))
                decisions += _mix(trees, shared.mixed[above], shared.left[above])[0]
        self.decisions = HashedTable(decisions)

    def score(self, sequences: np.ndarray) -> np.ndarray:
        """Log-probability of the last bytes, decision by decision."""
        byte, context = sequences & np.uint64(255), sequences >> np.uint64(8)
        total = np.zeros(len(sequences))
        for level in range(8):
            prefix = (byte >> np.uint64(8 - level)) | np.uint64(1 << level)
            one = ((byte >> np.uint64(7 - level)) & np.uint64(1)).astype(bool)
            chance = np.full(len(sequences), np.nan)
            going = np.arange(len(sequences))
            for depth in range(DEPTH, -1, -1):  # the longest context that has been seen
                table = self.decisions if depth > SHARED_DEPTH else self.shared.decisions
                chance[going] = table.find(_node_keys(depth, prefix[going], context[going]))
                going = going[np.isnan(chance[going])]
                if not len(going):
                    break
            chance[going] = 0.5
            total += np.log(np.clip(np.where(one, chance, 1 - chance), 1e-9, 1))
        return total


def coded_bytes(text: bytes | None) -> bytes:
    """Lower-cased words joined by single spaces, then the end byte; null counts as empty."""
    return b" ".join(text.lower().split()) + b"\n" if text else b"\n"


def byte_sequences(texts: list[bytes]) -> np.ndarray:
    """Each coded byte with its context, packed; contexts start anew with every text."""
    pad = bytes([END_BYTE]) * DEPTH
    stream = np.frombuffer(pad + pad.join(texts), np.uint8).astype(np.uint64)
    packed = stream[:-DEPTH].copy()
    for step in range(1, DEPTH + 1):
        packed <<= np.uint64(8)
        packed |= stream[step:len(stream) - DEPTH + step]
    lengths = np.array([len(text) for text in texts])
    coded = np.repeat(np.arange(len(texts)) * DEPTH, lengths) + np.arange(lengths.sum())
    return packed[coded]


def _sequences_of(texts: list[bytes | None]) -> np.ndarray:
    return byte_sequences([coded_bytes(text) for text in texts])


def _score(texts: list[bytes | None], logs: HashedTable) -> dict[str, np.ndarray]:
    coded = [coded_bytes(text) for text in texts]
    sizes = np.array([len(text) for text in coded], np.int64)
    found = logs.find(byte_sequences(coded)).astype(float)
    totals = np.add.reduceat(found, np.cumsum(sizes) - sizes)
    return {"score": totals / math.log(10), "n_bytes": sizes,
            "bits_per_byte": -totals / math.log(2) / sizes}


def byte_scorer(corpus: Corpus) -> Scorer:
    """What scores texts by bytes, from all sequences of the training texts.

    Contexts longer than `SHARED_DEPTH` stay in the part of their nearest bytes.
    """
    counted = materialize(count_keys(corpus, _sequences_of, lambda sequences: mixed(
        (sequences >> np.uint64(8)) & np.uint64((1 << 8 * (SHARED_DEPTH + 1)) - 1))),
        "byte-sequences")

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        sequences, counts = counts_of_part(rows)
        return shared_nodes(sequences[counts > 0], counts[counts > 0])

    nodes = counted.groupBy("part").applyInPandas(
        add_up, "node long, zeros double, ones double, below double").groupBy("node").agg(
        *(F.sum(name).alias(name) for name in ("zeros", "ones", "below")))
    shared = corpus.rows.sparkSession.sparkContext.broadcast(
        SharedContexts(nodes.toArrow().to_pandas()))

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        sequences, counts = counts_of_part(rows)
        model = ContextTreeModel(sequences[counts > 0], counts[counts > 0], shared.value)
        return answers(rows, sequences, model.score(sequences))

    return Scorer(counted.groupBy("part").applyInPandas(
        answer, "block long, keys binary, values binary"), _score,
        "score double, n_bytes long, bits_per_byte double")


def score_texts(documents: DataFrame, training: str = "training", row: str = "row",
                text: str = "text") -> DataFrame:
    """Per row number: score (log10 probability), n_bytes and bits_per_byte.

    The probability is that of the lower-cased words and the end of the text, so
    null, empty and blank texts have that of an end alone.
    """
    corpus = in_blocks(documents, training, row, text)
    return score_blocks(corpus, [byte_scorer(corpus)]).withColumnRenamed("row", row)


def text_probability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every row of `documents`, beside that of a smoothed word model.

    Both models learn from nine tenths of the documents.
    """
    documents = number_rows(read_table(spark, data_dir, "documents").select("doc_id", "text"), "row")
    documents = documents.withColumn("training", fold(F.col("doc_id"), 10) != 0)
    corpus = in_blocks(documents)
    by_words, words, known = word_scorer(corpus)
    scored = score_blocks(corpus, [by_words, byte_scorer(corpus)]).withColumns(
        base_columns(corpus.training_texts, words, known))
    return documents.select("row", "doc_id", "training").join(scored, "row").select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score", "bits_per_byte")
