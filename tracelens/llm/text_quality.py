"""Drop texts that do not read like their language.

Fixed rules drop very short and repetitive texts. The rest is judged by how far its
distributions lie from those of its language: the shares of character classes, and the
shares of the language's most common words. Both distances are Jensen-Shannon distances,
and each counts only from a minimum length on, since the shares of short texts scatter.

References come from the corpus itself. A language's common words are those that most of
its documents have. Its reference shares are the mean over documents that pass the fixed
rules; a second mean over the half nearest to the first one keeps junk out of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.llm.tables import read_table
from tracelens.llm.term_counts import count_words, letter_words
from tracelens.session import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20  # of the words, in windows that occur again
WINDOW_WORDS = 5
SYMBOLS = b"#*$%&|<>"

COMMON_WORDS = 50  # per language
# A language with fewer of the documents has no reference, so there are at most 100.
MIN_LANGUAGE_SHARE = 0.01
MIN_CLASS_WORDS, MAX_CLASS_DISTANCE = 50, 0.16
MIN_COMMON_WORDS, MAX_COMMON_DISTANCE = 200, 0.40

# Classes of characters by byte: space, letter, upper-case letter, digit, punctuation of prose,
# other ASCII. Characters beyond ASCII count as letters by their first byte; the bytes that
# continue one are 6.
CLASSES = 6
_CLASSES = np.array([
    6 if 128 <= b < 192 else 0 if b in b" \t\n\r\v\f" else 1 if 97 <= b <= 122 or b > 191 else
    2 if 65 <= b <= 90 else 3 if 48 <= b <= 57 else 4 if b in b".,;:!?'\"()-" else 5
    for b in range(256)], np.uint8)

FEATURES = ("language string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, shares array<double>")


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words that stand in a run of `window` words which the text has more than once."""
    if len(words) <= window:
        return 0
    codes = {word: n for n, word in enumerate(dict.fromkeys(words))}
    single = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
    runs, kinds = single, len(codes)
    for place in range(1, window):
        if kinds * len(codes) >= 1 << 62:  # number the runs anew, so that they stay small
            runs = np.unique(runs, return_inverse=True)[1]
            kinds = len(runs)
        runs = runs[:-1] * len(codes) + single[place:]
        kinds *= len(codes)
    order = np.argsort(runs, kind="stable")
    same = np.diff(runs[order]) == 0
    again = np.zeros(len(words) + 1, np.int64)  # +1 where a repeated run starts, -1 behind it
    starts = order[np.append(same, False) | np.append(False, same)]
    again[starts] += 1
    again[starts + window] -= 1
    return int((np.cumsum(again) > 0).sum())


def class_counts(text: bytes) -> np.ndarray:
    """Characters of a text by class; a number counts as one digit, however long."""
    classes = _CLASSES[np.frombuffer(text, np.uint8)]
    counts = np.bincount(classes, minlength=CLASSES + 1)
    counts[3] -= np.count_nonzero((classes[1:] == 3) & (classes[:-1] == 3))
    return counts[:CLASSES]


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / max(1, counts.sum())


def _measure(common: dict[str, list[bytes]]):
    """Measures of texts, and their shares of character classes and of common words."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = set().union(*common.values()) if common else set()
        for batch in batches:
            rows = []
            for language, text in zip(batch.column(1).to_pylist(), batch.column(2)):
                text = text.as_py() or b""
                words, counted = text.split(), Counter(letter_words(text))
                if not language and counted.keys() & every:
                    language = max(common, key=lambda name: sum(counted[w] for w in common[name]))
                lines = Counter(line for line in text.split(b"\n") if line.strip())
                frequent = [counted[word] for word in common.get(language, [])]
                frequent += [0] * (COMMON_WORDS - len(frequent))
                frequent.append(counted.total() - sum(frequent))
                rows.append((
                    language, len(words),
                    sum(map(len, words)) - len(text) + len(text.translate(None, bytes(range(128, 192)))),
                    len(text) - len(text.translate(None, SYMBOLS)), lines.total() - len(lines),
                    repeated_words(words),
                    np.concatenate([_shares(class_counts(text)), _shares(np.array(frequent))])))
            columns = list(zip(*rows)) or [()] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(columns[0], pa.string()),
                 *(pa.array(values, pa.int64()) for values in columns[1:6]),
                 pa.array(columns[6], pa.list_(pa.float64()))],
                ["key", *(part.split()[0] for part in FEATURES.split(", "))])
    return measure


def distance(shares: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of every row of shares from a reference."""
    middle = (shares + reference) / 2

    def lost(part):
        ratio = np.divide(part, middle, out=np.ones_like(middle), where=part > 0)
        return (part * np.log2(ratio)).sum(axis=-1)

    return np.sqrt(np.clip((lost(shares) + lost(np.broadcast_to(reference, shares.shape))) / 2, 0, 1))


def _distances(references: dict[str, np.ndarray]):
    """Column of both distances of a text from its language; null without a reference."""
    @F.pandas_udf("class_distance double, common_distance double")
    def apart(language: pd.Series, shares: pd.Series) -> pd.DataFrame:
        out = np.full((len(language), 2), np.nan)
        for name, rows in language.groupby(language).indices.items():
            if name in references:
                own = np.stack(shares.iloc[rows].to_list())
                out[rows, 0] = distance(own[:, :CLASSES], references[name][:CLASSES])
                out[rows, 1] = distance(own[:, CLASSES:], references[name][CLASSES:])
        return pd.DataFrame(out, columns=["class_distance", "common_distance"]).astype(object).where(
            lambda x: x.notna(), None)
    return apart("language", "shares")


def common_words(documents: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, list[bytes]]:
    """Per language with enough documents, the words that most of its documents have."""
    total = documents.count()
    large = documents.where(F.col(lang) != "").groupBy(F.col(lang).alias("language")).count().where(
        F.col("count") >= MIN_LANGUAGE_SHARE * total).select("language")
    order = Window.partitionBy("language").orderBy(F.desc("texts"), "word")
    top = count_words(documents, {"language": F.col(lang)}, text).join(large, "language").select(
        "language", "word", F.row_number().over(order).alias("place")).where(
            F.col("place") <= COMMON_WORDS).orderBy("language", "place").collect()
    found: dict[str, list[bytes]] = {}
    for row in top:
        found.setdefault(row["language"], []).append(row["word"].encode())
    return found


def _mean_shares(measured: DataFrame) -> dict[str, np.ndarray]:
    rows = measured.groupBy("language").agg(vector_to_array(
        Summarizer.mean(array_to_vector("shares"))).alias("mean")).collect()
    return {row["language"]: np.array(row["mean"]) for row in rows}


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def judge_quality(documents: DataFrame, key: str = "doc_id", text: str = "text",
                  lang: str = "lang") -> DataFrame:
    """Measures, distances and verdict (`kept`) of every document row.

    Null and empty texts have no words and fail the fixed rules, as do all texts of fewer
    than `MIN_WORDS` words. A text without a language is compared with the one whose common
    words it uses most. A language with too few documents for a reference has null
    distances, and its texts are kept if they pass the fixed rules.
    """
    common = common_words(documents, text, lang)
    rows = documents.select(F.col(key).alias("key"), F.col(lang).cast("string").alias("language"),
                            F.col(text).cast("binary").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    measured = materialize(rows.mapInArrow(_measure(common), f"key {kind}, {FEATURES}"),
                           "text-measures")
    typical = measured.where(~_base_failed() & F.col("language").isin(*common)
                             & (F.col("n_words") >= MIN_CLASS_WORDS))
    first = typical.withColumn("apart", _distances(_mean_shares(typical)))
    middle = first.groupBy("language").agg(
        F.percentile_approx("apart.class_distance", 0.5).alias("middle"))
    nearest = first.join(F.broadcast(middle), "language").where(
        F.col("apart.class_distance") <= F.col("middle"))

    strange = ((F.col("n_words") >= MIN_CLASS_WORDS) & (F.col("class_distance") > MAX_CLASS_DISTANCE)
               ) | ((F.col("n_words") >= MIN_COMMON_WORDS)
                    & (F.col("common_distance") > MAX_COMMON_DISTANCE))
    return measured.withColumn("apart", _distances(_mean_shares(nearest))).select(
        "*", "apart.*", _base_failed().alias("base_failed")).select(
            F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines",
            "n_repeat_words", "base_failed",
            (~F.col("base_failed") & ~F.coalesce(strange, F.lit(False))).alias("kept"),
            "class_distance", "common_distance")


def text_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every row of `documents`."""
    return judge_quality(read_table(spark, data_dir, "documents"))
