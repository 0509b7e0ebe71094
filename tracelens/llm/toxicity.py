"""Toxicity of texts by class-conditional Kneser-Ney models of their words.

Two character models, one of toxic and one of ordinary texts, give every word a
likelihood. Orders above `SHARED_ORDER` count each class on its own; the orders
below pool both classes, so that a rare or newly inflected expression is judged
by the shared counts of its parts. A text is scored by its length-normalised
log-likelihood ratio and those of its most telling words.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.recent_values import RecentValues
from tracelens.llm.tables import fold, read_table

ORDER = 5  # characters of the longest counted sequence
SHARED_ORDER = 2  # sequences up to this length pool both classes
DISCOUNT = 0.75
TRAINING_TEXTS = 12_000  # bound of the labelled sample that the models are fitted on
LETTERS = re.compile(r"[^\W\d_]+")
TELLING_WORDS = 3
CACHED_WORDS = 150_000  # in each of two generations of words whose ratios a task keeps


class WordModels:
    """Log-likelihood ratio of words under the toxic and the ordinary model.

    For every counted sequence the ratio of its last character is stored; for
    every context, the ratio of the weights with which the models back off.
    """

    def __init__(self, words: dict[str, tuple[int, int]]):
        counts = [defaultdict(Counter), defaultdict(Counter)]  # by class: context, character
        for word, by_class in words.items():
            marked = f"^{word}$"
            for end in range(2, len(marked) + 1):
                context = marked[max(0, end - ORDER):end - 1]
                for own, n in zip(counts, by_class):
                    if n:
                        own[context][marked[end - 1]] += n
        # a shorter context counts in how many longer contexts a character followed it
        for length in range(ORDER - 1, 0, -1):
            for own in counts:
                for context in [c for c in own if len(c) == length]:
                    for character in own[context]:
                        own[context[1:]][character] += 1
        for context in {c for own in counts for c in own if len(c) < SHARED_ORDER}:
            counts[0][context] = counts[1][context] = counts[0][context] + counts[1][context]
        self.ratio: dict[str, float] = {}
        self.backoff: dict[str, float] = {}
        self._fill(counts)

    def _fill(self, counts):
        alphabet = 1 + len({x for own in counts for x in own[""]})
        totals = [{c: sum(f.values()) for c, f in own.items()} for own in counts]
        logs: list[dict[str, float]] = [{}, {}]

        def log_likelihood(cls, context, character):
            known = logs[cls].get(context + character)
            if known is not None:
                return known
            if not totals[cls].get(context):
                return log_likelihood(cls, context[1:], character) if context \
                    else -math.log(alphabet)
            lower = log_likelihood(cls, context[1:], character) if context \
                else -math.log(alphabet)
            followers, total = counts[cls][context], totals[cls][context]
            n = followers.get(character, 0)
            out = math.log((max(n - DISCOUNT, 0)
                            + DISCOUNT * len(followers) * math.exp(lower)) / total)
            logs[cls][context + character] = out
            return out

        for context in sorted({c for own in totals for c, total in own.items() if total}, key=len):
            weights = [math.log(DISCOUNT * len(counts[cls][context]) / totals[cls][context])
                       if totals[cls].get(context) else 0.0 for cls in (0, 1)]
            self.backoff[context] = weights[1] - weights[0]
            for character in {x for cls in (0, 1) if context in totals[cls]
                              for x in counts[cls][context]}:
                self.ratio[context + character] = (log_likelihood(1, context, character)
                                                   - log_likelihood(0, context, character))

    def word_ratio(self, word: str) -> float:
        """log P(word | toxic) - log P(word | ordinary)."""
        marked, total = f"^{word}$", 0.0
        ratio, backoff = self.ratio.get, self.backoff.get
        for end in range(2, len(marked) + 1):
            start = max(0, end - ORDER)
            value = ratio(marked[start:end])
            while value is None:
                total += backoff(marked[start:end - 1], 0.0)
                start += 1
                if start == end:
                    value = 0.0
                else:
                    value = ratio(marked[start:end])
            total += value
        return total


class TextFeatures:
    """Features of texts from their words' ratios; distinct words are looked up once."""

    def __init__(self, models: WordModels):
        self.models = models
        self.known = RecentValues(self._word, CACHED_WORDS)

    def _word(self, raw: str) -> tuple[float, int]:
        parts = LETTERS.findall(raw.lower())
        return max(map(self.models.word_ratio, parts), default=0.0), sum(map(len, parts))

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        rows = []
        for text in texts:
            words = text.split() if text else []
            values = list(map(self.known.__getitem__, words))
            top = sorted(values, reverse=True)[:TELLING_WORDS]
            top = [max(0.0, ratio) for ratio, _ in top] + [0.0] * (TELLING_WORDS - len(top))
            size = sum(n for _, n in values)
            rows.append([1.0, sum(r for r, _ in values) / max(1, size), *top])
        return np.array(rows, float).reshape(-1, 2 + TELLING_WORDS)


def fit_logistic(rows: np.ndarray, labels: np.ndarray, decay: float = 0.05) -> np.ndarray:
    """Weights of a logistic regression by Newton's method with a small quadratic penalty."""
    weights = np.zeros(rows.shape[1])
    while True:
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        gradient = rows.T @ (labels - chance) - decay * weights
        curvature = (rows * (chance * (1 - chance))[:, None]).T @ rows
        step = np.linalg.solve(curvature + decay * np.eye(len(weights)), gradient)
        size = np.abs(step).max()
        weights += step / max(1.0, size)
        if size < 1e-6:
            return weights


def _word_counts(texts: DataFrame) -> dict[str, tuple[int, int]]:
    """In how many ordinary and toxic texts each word stands."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                totals[int(toxic)].update(set(LETTERS.findall((text or "").lower())))
        words = list(totals[0].keys() | totals[1].keys())
        if words:
            yield pd.DataFrame({"word": words, "ordinary": [totals[0][w] for w in words],
                                "toxic": [totals[1][w] for w in words]})

    counted = texts.mapInPandas(count, "word string, ordinary long, toxic long")
    table = counted.groupBy("word").agg(
        F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).toArrow()
    words, ordinary, toxic = (table[c].to_pylist() for c in ("word", "ordinary", "toxic"))
    return dict(zip(words, zip(ordinary, toxic)))


def fit_toxicity(labelled: DataFrame, key: str = "doc_id") -> tuple[WordModels, np.ndarray]:
    """Word models and text weights from rows with columns `key`, text and toxic (0 or 1).

    Fitted on a sample of about `TRAINING_TEXTS` whole texts, chosen by a hash of
    the key. Three quarters of it fit the word models, the rest the weights. Rows
    without a label are left out. Without any label every text scores 0; where all
    labels are equal, every text scores near that label.
    """
    labelled = labelled.where(F.col("toxic").isin(0, 1)).select(
        "text", "toxic", F.xxhash64(key).alias("hash"))
    total = labelled.count()
    share = min(1.0, TRAINING_TEXTS / max(1, total))
    place = F.pmod("hash", F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(place < share)
    models = WordModels(_word_counts(sample.where(place < share * 0.75)))
    features = _with_features(sample.where(place >= share * 0.75), models)
    rows = features.select("toxic", "features").toPandas()
    matrix = np.array(rows["features"].tolist(), float).reshape(-1, 2 + TELLING_WORDS)
    if not len(matrix):  # too few labels to fit weights: the only class, or none, decides
        toxic = sample.agg(F.avg("toxic")).first()[0] or 0.0
        return models, np.array([60.0 * toxic - 30.0, *[0.0] * (1 + TELLING_WORDS)])
    return models, fit_logistic(matrix, rows["toxic"].to_numpy(float))


def _with_features(texts: DataFrame, models: WordModels) -> DataFrame:
    """Add `features` of column text."""
    shared = texts.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("array<double>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features = TextFeatures(shared.value)
        for batch in batches:
            yield pd.Series(list(features(batch.tolist())), dtype=object)

    return texts.withColumn("features", measure("text"))


def score_toxicity(documents: DataFrame, models: WordModels, weights: np.ndarray,
                   text: str = "text", name: str = "toxicity") -> DataFrame:
    """Add column `name`, 0 to 1: how likely the text is toxic. Null and empty texts are scored too."""
    shared = documents.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features = TextFeatures(shared.value)
        for batch in batches:
            rows = features(batch.tolist())
            yield pd.Series(1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30))))

    return documents.withColumn(name, score(F.col(text)))


def training_rows(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled texts outside the held-out fifth of the documents."""
    labels = labels.select("doc_id", "toxic").where(fold(F.col("doc_id"), 5) != 0)
    return documents.select("doc_id", "text").join(labels, "doc_id")


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every row of `documents`, learnt from four fifths of `labels`."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    models, weights = fit_toxicity(
        training_rows(documents, read_table(spark, data_dir, "labels")))
    return score_toxicity(documents, models, weights).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
        F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
