"""Log-probability of texts under a smoothed word frequency model.

The vocabulary grows with the corpus, so it is never collected: each block of texts
lists its distinct words once and gets back how often the training texts have them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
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
from tracelens.llm.hashing import HashedTable, WordHasher
from tracelens.session import materialize

SMOOTHING = 0.1


def _hashes(words: list[bytes]) -> np.ndarray:
    """Hashes of words, none of them 0."""
    return np.maximum(WordHasher()(words), np.uint64(1)) if words else np.zeros(0, np.uint64)


def _words_of(texts: list[bytes | None]) -> np.ndarray:
    return _hashes([word for text in texts if text for word in text.lower().split()])


def _count_part(rows: pd.DataFrame) -> pd.DataFrame:
    """Training counts of a part's words for every block, and the part's totals in one row."""
    words, counts = counts_of_part(rows)
    out = answers(rows, words, counts)
    out["words"] = out["known"] = 0
    out.iloc[0, -2:] = [counts.sum(), (counts > 0).sum()]
    return out


def _score(texts: list[bytes | None], counts: HashedTable) -> dict[str, np.ndarray]:
    split = [text.lower().split() if text else [] for text in texts]
    times = counts.find(_hashes([word for own in split for word in own])).astype(float)
    text = np.repeat(np.arange(len(split)), [len(own) for own in split])
    return {"words": np.bincount(text, minlength=len(split)),
            "known": np.bincount(text, times > 0, len(split)).astype(np.int64),
            "logs": np.bincount(text, np.log10(times + SMOOTHING), len(split))}


def word_scorer(corpus: Corpus) -> tuple[Scorer, int, int]:
    """What scores texts by words, with the number of training words and of distinct ones."""
    values = materialize(
        count_keys(corpus, _words_of, lambda words: words >> np.uint64(32)).groupBy(
            "part").applyInPandas(
            _count_part, "block long, keys binary, values binary, words long, known long"),
        "word-counts")
    words, known = values.agg(F.sum("words"), F.sum("known")).first()
    return Scorer(values, _score, "words long, known long, logs double"), words or 0, known or 0


def base_columns(texts: int, words: int, known: int) -> dict:
    """n_tokens, n_known, train_tokens and base_score (log10) from a scorer's columns."""
    tokens, distinct = texts + words, (texts > 0) + known
    # the end of a text is a token that every training text has once
    norm = np.log10(tokens + SMOOTHING * (distinct + 1))
    n_tokens = F.col("words") + 1
    return {"n_tokens": n_tokens, "n_known": F.col("known") + int(texts > 0),
            "train_tokens": F.lit(tokens).cast("long"),
            "base_score": F.col("logs") + float(np.log10(texts + SMOOTHING))
            - n_tokens * float(norm)}


def score_words(documents: DataFrame, training: str = "training", row: str = "row",
                text: str = "text") -> DataFrame:
    """Per row number: n_tokens, n_known, train_tokens and base_score (log10).

    `row` numbers the rows with whole numbers from 0; `training` marks those to
    learn from. Tokens are lower-cased words and one end per text, so null and
    empty texts have one token.
    """
    corpus = in_blocks(documents, training, row, text)
    scorer, words, known = word_scorer(corpus)
    columns = base_columns(corpus.training_texts, words, known)
    return score_blocks(corpus, [scorer]).select(
        F.col("row").alias(row), *(column.alias(name) for name, column in columns.items()))
