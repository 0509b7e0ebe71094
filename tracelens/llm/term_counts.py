"""How often words occur in groups of texts, and in how many of the texts.

A word is a run of letters, with A-Z in lower case; characters beyond ASCII count as
letters. Every task adds up its own texts first, so that a word which a third of all
texts use is a few rows, not one per text.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Distinct (group, word) entries that a task holds before it passes its counts on.
HELD_ENTRIES = 300_000

# Upper-case letters become lower-case ones and all other ASCII characters spaces.
_LETTERS = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32
                 for b in range(256))


def letter_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text, in order; none for null."""
    return text.translate(_LETTERS).split() if text else []


def _count(names: list[str]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times: dict[tuple, Counter] = defaultdict(Counter)
        texts: dict[tuple, Counter] = defaultdict(Counter)

        def rows() -> pa.RecordBatch:
            groups = [group for group, counted in times.items() for _ in counted]
            words = [word for counted in times.values() for word in counted]
            columns = [pa.array([group[k] for group in groups], pa.string())
                       for k in range(len(names))]
            columns += [
                pa.array(words, pa.binary()).cast(pa.string()),
                pa.array([n for counted in times.values() for n in counted.values()], pa.int64()),
                pa.array([texts[group][word] for group, word in zip(groups, words)], pa.int64())]
            return pa.RecordBatch.from_arrays(columns, [*names, "word", "times", "texts"])

        for batch in batches:
            keys = zip(*(batch.column(k).to_pylist() for k in range(len(names))))
            for group, text in zip(keys, batch.column(len(names))):
                words = letter_words(text.as_py())
                times[group].update(words)
                texts[group].update(set(words))
            if sum(map(len, times.values())) > HELD_ENTRIES:
                yield rows()
                times.clear()
                texts.clear()
        yield rows()
    return count


def count_words(documents: DataFrame, groups: dict[str, Column], text: str = "text") -> DataFrame:
    """Per group and word: `times` it occurs and the number of `texts` that have it.

    `groups` names the columns that tell groups apart; their values become text.
    Null and empty texts have no words, and groups without words no rows.
    """
    names = list(groups)
    kinds = ", ".join(f"`{name}` string" for name in names)
    grouped = documents.select(*(groups[name].cast("string").alias(name) for name in names),
                               F.col(text).cast("binary"))
    partial = grouped.mapInArrow(_count(names), f"{kinds}, word string, times long, texts long")
    return partial.groupBy(*names, "word").agg(F.sum("times").alias("times"),
                                               F.sum("texts").alias("texts"))
