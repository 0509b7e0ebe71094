"""Pack documents into fixed-length training sequences with little padding.

Documents are tokenized and cut into pieces of at most one sequence. Only the
histogram of piece lengths (one entry per possible length) reaches the driver.
There, patterns of two or three lengths that fill a sequence exactly are
enumerated, their repeat counts are fitted to the histogram by non-negative
least squares and rounded down, and what remains is packed best fit, longest
first. Each piece then finds its place by its rank among pieces of its length.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.llm.recent_values import RecentValues
from tracelens.llm.tables import read_table
from tracelens.session import materialize

MAX_TOKENS = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"

CACHED_WORDS = 250_000  # in each of two generations of words whose token ids a task keeps
SPLIT_BYTES = 2 << 20  # text split into words at a time

# Byte-level vocabularies write printable Latin-1 characters as they are and number the
# other bytes from 256 on.
_SHOWN = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_NAMES = {byte: 256 + n for n, byte in enumerate(sorted(set(range(256)) - _SHOWN))}

PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"
RANK_BUCKET_ROWS = 100_000


class WordEncoder:
    """Token ids of texts, for a tokenizer that treats white space as a mere separator.

    Each distinct white-space-delimited word is encoded once and looked up
    afterwards. Plain words (lower-case letters, perhaps with a comma or full stop
    after them) go to the tokenizer's model directly, which saves most of its
    time; `direct` says whether that gives the tokenizer's own result.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        # lower-casing A-Z first leaves fewer distinct words
        self.ignores_case = "Lowercase" in str(json.loads(definition)["normalizer"])
        self.marks = {mark: self._encode(mark) for mark in (b",", b".")}
        probes = "a the zebra unbelievable été straße años ção".split()
        self.direct = all(self._plain(word) == self._encode(word.encode()) for word in probes)
        self.word_ids = RecentValues(self._ids_of, CACHED_WORDS)

    def _encode(self, word: bytes) -> bytes:
        encoding = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False)
        return array("I", encoding.ids).tobytes()

    def _plain(self, word: str) -> bytes:
        if not word.isascii():  # byte-level vocabularies name every byte by a character
            word = word.encode().decode("latin-1").translate(BYTE_NAMES)
        return array("I", [token.id for token in self.model.tokenize(word)]).tobytes()

    def _ids_of(self, word: bytes) -> bytes:
        end = self.marks.get(word[-1:], b"")
        plain = (word[:-1] if end else word).decode("utf-8", "replace")
        if self.direct and plain.isalpha() and plain.islower() and (
                plain.isascii() or is_normalized("NFC", plain)):
            return self._plain(plain) + end
        return self._encode(word)

    def __call__(self, texts: list[bytes | None]) -> Iterator[bytes]:
        """Ids of each text as little-endian 32-bit integers, without an end token."""
        at = 0
        while at < len(texts):
            words, ends, volume = [], [0], 0
            while at < len(texts) and volume < SPLIT_BYTES:
                text = texts[at] or b""
                if self.ignores_case and b"<|" not in text:  # special tokens keep their case
                    text = text.lower()
                words += text.split()
                ends.append(len(words))
                volume += len(text)
                at += 1
            ids = list(map(self.word_ids.__getitem__, words))
            for start, end in zip(ends, ends[1:]):
                yield b"".join(ids[start:end])


def tokenized_pieces(documents: DataFrame, tokenizer_path: str, key: str = "doc_id",
                     text: str = "text", max_tokens: int = MAX_TOKENS) -> DataFrame:
    """One row per piece: key, piece number, start, length and CRC-32 of its ids.

    Every document ends with the end token, so a null or empty text is one piece
    of length 1. Documents longer than `max_tokens` are cut into full pieces and
    a shorter last one.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([END_ID], "<u4").tobytes()

    @F.pandas_udf(PIECES)
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = WordEncoder(vocabulary.value)
        for batch in batches:
            rows = []
            for ids in encode(batch.tolist()):
                ids += end
                rows.append([
                    {"piece": n, "start": at // 4, "length": len(part) // 4,
                     "ids_crc32": zlib.crc32(part)}
                    for n, at in enumerate(range(0, len(ids), 4 * max_tokens))
                    for part in [ids[at:at + 4 * max_tokens]]])
            yield pd.Series(rows, dtype=object)

    return documents.select(F.col(key), F.inline(cut(F.col(text).cast("binary"))))


def _full_patterns(lengths: np.ndarray, counts: np.ndarray, size: int,
                   partners: int = 24) -> np.ndarray:
    """Patterns of two or three present lengths that sum to `size`, zero-padded to three.

    The second length of a triple is one of the `partners` lengths that hold most pieces.
    """
    present = np.zeros(size + 1, bool)
    present[lengths] = True
    common = lengths[np.argsort(-counts, kind="stable")[:partners]]
    first = np.repeat(lengths, len(common) + 1)
    second = np.tile(np.concatenate([[0], common]), len(lengths))
    third = size - first - second
    fits = (third > 0) & present[np.maximum(third, 0)]
    patterns = np.sort(np.column_stack([first, second, third])[fits], axis=1)
    return np.unique(patterns, axis=0)


def fit_pattern_counts(patterns: np.ndarray, histogram: np.ndarray,
                       steps: int = 300) -> np.ndarray:
    """Non-negative least-squares repeat count of each pattern, by multiplicative updates."""
    def used(repeats):
        total = np.zeros(len(histogram))
        for column in patterns.T:
            total += np.bincount(column, repeats, len(histogram))
        total[0] = 0
        return total

    wanted = histogram.astype(float)
    wanted[0] = 0
    gain = wanted[patterns].sum(axis=1)
    repeats = np.full(len(patterns), wanted.sum() / max(1, 3 * len(patterns)))
    for _ in range(steps):
        repeats *= gain / np.maximum(used(repeats)[patterns].sum(axis=1), 1e-9)
    return repeats


def plan_sequences(histogram: dict[int, int], size: int = MAX_TOKENS) -> list[tuple]:
    """Groups of equal sequences, (repeats, lengths in order), that hold every piece once."""
    left = np.zeros(size + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    groups = [(int(left[size]), (size,))] if left[size] else []
    left[size] = 0
    lengths = np.flatnonzero(left)
    if len(lengths):
        patterns = _full_patterns(lengths, left[lengths], size)
        repeats = fit_pattern_counts(patterns, left)
        for n in np.argsort(-repeats, kind="stable"):
            if repeats[n] < 1:
                break
            parts = [int(length) for length in patterns[n] if length]
            times = min(int(repeats[n]), *(int(left[p]) // parts.count(p) for p in parts))
            if times:
                groups.append((times, tuple(parts)))
                for part in parts:
                    left[part] -= times
    return groups + _best_fit(left, size)


def _best_fit(left: np.ndarray, size: int) -> list[tuple]:
    """Best-fit packing, longest first, handling all pieces of a length together."""
    open_groups: dict[int, list] = {}  # free room: groups of equal sequences
    rooms: list[int] = []

    def put(room: int, repeats: int, parts: tuple):
        if room not in open_groups:
            open_groups[room] = []
            insort(rooms, room)
        open_groups[room].append((repeats, parts))

    for length in map(int, np.flatnonzero(left)[::-1]):
        count = int(left[length])
        while count:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                repeats, parts = open_groups[room].pop()
                if not open_groups[room]:
                    del open_groups[room], rooms[at]
            else:
                room, parts = size, ()
                repeats = -(-count // (size // length))
            each = max(1, min(room // length, count // repeats))
            filled = min(repeats, count // each)
            put(room - each * length, filled, parts + (length,) * each)
            if filled < repeats and parts:
                put(room, repeats - filled, parts)
            count -= filled * each
    return [group for room in rooms for group in open_groups[room]]


def sequence_slots(groups: list[tuple]) -> tuple[np.ndarray, ...]:
    """Runs of slots, sorted: first (length, rank) key, first sequence and offset of each run."""
    next_rank: dict[int, int] = {}
    runs, sequence = [], 0
    for repeats, parts in groups:
        offset = 0
        for length in parts:
            rank = next_rank.get(length, 0)
            runs.append(((length << 48) + rank, sequence, offset))
            next_rank[length] = rank + repeats
            offset += length
        sequence += repeats
    table = np.array(sorted(runs), np.int64).reshape(-1, 3)
    return table[:, 0], table[:, 1], table[:, 2]


def _ranked(pieces: DataFrame, key: str) -> DataFrame:
    """Add `rank`, counting from 0 among pieces of equal length.

    Pieces of one length are dealt over buckets by their key, so that a very
    common length is ranked by many tasks, and each bucket starts where the
    ones before it end.
    """
    buckets = 1 + pieces.count() // RANK_BUCKET_ROWS
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64(key, "piece"), F.lit(buckets)))
    sizes = dealt.groupBy("length", "bucket").count()
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = sizes.select("length", "bucket", F.coalesce(
        F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "bucket").orderBy(key, "piece")
    return dealt.join(starts, ["length", "bucket"]).withColumn(
        "rank", F.col("before") + F.row_number().over(within) - 1).drop("bucket", "before")


def pack_pieces(pieces: DataFrame, key: str = "doc_id",
                max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with columns `key`, piece and length.

    Sequences hold at most `max_tokens` tokens, without gaps. An empty table
    gives an empty result; repeated rows each get a place of their own.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    keys, sequences, offsets = sequence_slots(plan_sequences(histogram, max_tokens))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        wanted = (length.to_numpy(np.int64) << 48) + rank.to_numpy(np.int64)
        run = np.searchsorted(keys, wanted, "right") - 1
        return pd.DataFrame({"sequence_id": sequences[run] + wanted - keys[run],
                             "offset": offsets[run]})

    return _ranked(pieces, key).withColumn("place", place("length", "rank")).select(
        *pieces.columns, "place.sequence_id", "place.offset")


def pack_documents(documents: DataFrame, tokenizer_path: str,
                   max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Tokenize documents (doc_id, text) and give every piece its place in a sequence."""
    pieces = materialize(tokenized_pieces(documents, tokenizer_path, max_tokens=max_tokens),
                         "token-pieces")
    return pack_pieces(pieces, max_tokens=max_tokens)


def packed_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of `documents` in training sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                          tokenizer)
