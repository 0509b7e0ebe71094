"""Token counts of documents under a unigram tokenizer, shared along a trie.

The distinct words of a task's rows are taken in sorted order, which visits the
nodes of their trie depth first. The best segmentation score of every prefix is
kept on the current path, so a prefix that words share is scored once; the token
count at a word's last node is its count.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.tables import read_table

WORD_MARK = "▁"  # stands before every word in the vocabulary
PIECES_FILE = "piece_bpe_32k.model"
UNKNOWN_PENALTY = 10.0  # below the least likely piece, for a character without a piece
CACHED_WORDS = 500_000
SPLIT_CHARS = 4 << 20  # text split into words at a time


def load_pieces(path: str) -> dict[str, float]:
    """Pieces of a sentencepiece file with log-probabilities by Zipf's law of their rank."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / (rank + 2) for rank in range(len(names))))
    return {name: -math.log(rank + 2) - total for rank, name in enumerate(names)}


class TrieCounter:
    """Counts the tokens of words by their best segmentation into pieces."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        self.longest: dict[str, int] = {}  # longest piece by its last two characters
        for piece in pieces:
            tail = piece[-2:]
            self.longest[tail] = max(self.longest.get(tail, 1), len(piece))

    def count(self, words: list[str]) -> list[int]:
        """Token count of each of the sorted, distinct `words`.

        Of segmentations with equal scores the one with fewer tokens counts. A
        character that no piece covers costs one token per UTF-8 byte.
        """
        get, longest, unknown = self.pieces.get, self.longest.get, self.unknown
        scores, tokens, counts, before = [0.0], [0], [], ""
        for word in words:
            text = WORD_MARK + word
            shared = 0
            for a, b in zip(before, text):
                if a != b:
                    break
                shared += 1
            del scores[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(text) + 1):
                last = text[end - 1]
                score = get(last)
                if score is None:
                    best, fewest = scores[-1] + unknown, tokens[-1] + len(last.encode())
                else:
                    best, fewest = scores[-1] + score, tokens[-1] + 1
                for start in range(max(0, end - longest(text[end - 2:end], 1)), end - 1):
                    score = get(text[start:end])
                    if score is not None:
                        score += scores[start]
                        if score > best or score == best and tokens[start] + 1 < fewest:
                            best, fewest = score, tokens[start] + 1
                scores.append(best)
                tokens.append(fewest)
            counts.append(tokens[-1])
            before = text
        return counts


def count_tokens(documents: DataFrame, pieces: dict[str, float], text: str = "text",
                 into: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each text; 0 for null, empty and blank texts.

    Words are separated by white space. An existing column `into` is replaced.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(pieces)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter, known = TrieCounter(vocabulary.value), {}
        for batch in batches:
            texts, totals, at = batch.tolist(), [], 0
            while at < len(texts):
                split, volume = [], 0
                while at < len(texts) and volume < SPLIT_CHARS:
                    split.append((texts[at] or "").split())
                    volume += len(texts[at] or "")
                    at += 1
                if len(known) > CACHED_WORDS:
                    known.clear()
                new = sorted(set().union(*split).difference(known))
                known.update(zip(new, counter.count(new)))
                totals += [sum(map(known.__getitem__, words)) for words in split]
            yield pd.Series(totals, dtype="int64")

    return documents.withColumn(into, count(F.col(text)))


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of unigram tokens of every row of `documents`."""
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE))
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(documents, pieces).select("doc_id", "n_tokens")
