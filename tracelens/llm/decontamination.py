"""Find passages of benchmark items in documents with an FM-index.

Documents are handled in shards. The parts of a shard that could hold a
benchmark passage (runs of words in which every neighbouring pair also stands in
some item) are joined into one text, of which a Burrows-Wheeler transform in a
wavelet matrix is built. Benchmark windows are searched backward through its
ranks, all windows at once, and located from sampled suffix positions. The
located windows are merged into spans of words to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.tables import read_table
from tracelens.session import materialize

WINDOW_WORDS = 13
CONTAMINATED_SHARE = 0.05  # of a document's words
SHARD_BYTES = 8 << 20  # text indexed at a time
BLOCK_WORDS = 1_000_000  # benchmark words searched in one pass over the documents
SAMPLED_EVERY = 8  # text positions between sampled suffixes

# Words are runs of ASCII letters and digits and of all non-ASCII bytes; A-Z is lower-cased.
WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if chr(b).isalnum() or b >= 0x80 else 0x20
                   for b in range(256))
# Word ids in an indexed text: its end, a break between runs, then benchmark words.
END, BREAK, FIRST_WORD = 0, 1, 2


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text; none for null."""
    return text.translate(WORD_BYTES).split() if text else []


class WaveletMatrix:
    """Rank queries over a sequence of small integers, many at a time."""

    def __init__(self, values: np.ndarray, size: int):
        self.levels = []
        for bit in range(max(1, int(size - 1).bit_length()) - 1, -1, -1):
            ones = (values >> bit) & 1
            ranks = np.concatenate([[0], np.cumsum(ones)]).astype(np.int64)
            self.levels.append((bit, ranks, len(values) - int(ranks[-1])))
            values = np.concatenate([values[ones == 0], values[ones == 1]])

    def rank(self, value: np.ndarray, before: np.ndarray) -> np.ndarray:
        """How often `value` occurs among the first `before` entries."""
        start, end = np.zeros_like(before), before
        for bit, ranks, zeros in self.levels:
            one = (value >> bit) & 1 == 1
            start = np.where(one, zeros + ranks[start], start - ranks[start])
            end = np.where(one, zeros + ranks[end], end - ranks[end])
        return end - start


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of every suffix in sorted order, by doubling the compared length."""
    order = np.argsort(text, kind="stable")
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    step, n = 1, len(text)
    while rank.max(initial=0) < n - 1:
        key = rank * (n + 1)
        key[:n - step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        step *= 2
    return order


class FMIndex:
    """Occurrences of word sequences in a text of word ids that ends with `END`."""

    def __init__(self, text: np.ndarray, vocabulary: int):
        suffixes = suffix_array(text)
        self.last = text[suffixes - 1]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=vocabulary))])
        self.matrix = WaveletMatrix(self.last, vocabulary)
        self.sampled = suffixes % SAMPLED_EVERY == 0
        self.positions = suffixes[self.sampled]
        self.sample_rank = np.cumsum(self.sampled) - 1

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that start with each phrase (rows padded on the left)."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        for step in range(1, phrases.shape[1] + 1):
            going = np.flatnonzero((lengths >= step) & (high > low))
            if not len(going):
                break
            word = phrases[going, -step]
            low[going] = self.starts[word] + self.matrix.rank(word, low[going])
            high[going] = self.starts[word] + self.matrix.rank(word, high[going])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each suffix, walking back to the nearest sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        going = np.flatnonzero(~self.sampled[rows])
        while len(going):
            word = self.last[rows[going]]
            rows[going] = self.starts[word] + self.matrix.rank(word, rows[going])
            steps[going] += 1
            going = going[~self.sampled[rows[going]]]
        return self.positions[self.sample_rank[rows]] + steps


class Phrases:
    """Distinct windows of benchmark items, as word ids, with the items that hold them."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        pairs = set()
        for name, words in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + FIRST_WORD)
                   for w in words]
            pairs.update(zip(ids, ids[1:]))
            for at in range(max(1, len(ids) - window + 1)):
                owners.setdefault(tuple(ids[at:at + window]), set()).add(name)
        owners.pop((), None)
        self.size = len(self.vocabulary) + FIRST_WORD
        self.owners = list(owners.values())
        self.lengths = np.array([len(phrase) for phrase in owners], np.int64)
        self.table = np.full((len(owners), window), BREAK, np.int64)
        for row, phrase in zip(self.table, owners):
            row[window - len(phrase):] = phrase
        self.pairs = np.array(sorted(a * self.size + b for a, b in pairs), np.int64)
        self.shortest = int(self.lengths.min(initial=window))


def _candidate_runs(ids: np.ndarray, ends: np.ndarray, phrases: Phrases) -> np.ndarray:
    """Positions of runs that could hold a window: known words, every pair known, long enough."""
    known = ids >= FIRST_WORD
    joined = known[1:] & known[:-1]
    joined[ends[:-1] - 1] = False
    pair = ids[:-1][joined] * phrases.size + ids[1:][joined]
    at = np.minimum(np.searchsorted(phrases.pairs, pair), max(0, len(phrases.pairs) - 1))
    joined[joined] = phrases.pairs[at] == pair if len(phrases.pairs) else False
    starts = np.flatnonzero(known & ~np.concatenate([[False], joined]))
    stops = np.flatnonzero(known & ~np.concatenate([joined, [False]])) + 1
    long = stops - starts >= phrases.shortest
    mark = np.zeros(len(ids) + 1, np.int64)
    mark[starts[long]] += 1
    mark[stops[long]] -= 1
    return np.flatnonzero(np.cumsum(mark[:-1]))


def match_shard(documents: list[list[bytes]], phrases: Phrases) -> list[tuple[list, set]]:
    """For each document: merged spans (first word, word after the last) and matched items."""
    found: list[tuple[list, set]] = [([], set()) for _ in documents]
    lengths = np.array([len(words) for words in documents], np.int64)
    if not lengths.sum() or not len(phrases.owners):
        return found
    ids = np.concatenate([
        np.fromiter(map(phrases.vocabulary.get, words, repeat(BREAK)), np.int64, len(words))
        for words in documents])
    ends = np.cumsum(lengths)
    kept = _candidate_runs(ids, ends[lengths > 0], phrases)
    if not len(kept):
        return found
    document = np.searchsorted(ends, kept, "right")
    # runs that are not neighbours, or lie in different documents, get a break between them
    apart = np.concatenate([[0], np.cumsum(
        (np.diff(kept) > 1) | (np.diff(document) > 0))])
    place = np.arange(len(kept)) + apart
    text = np.full(place[-1] + 2, BREAK, np.int64)
    text[place], text[-1] = ids[kept], END
    source = np.zeros(len(text), np.int64)
    source[place] = np.arange(len(kept))

    index = FMIndex(text, phrases.size)
    low, high = index.search(phrases.table, phrases.lengths)
    times = high - low
    phrase = np.repeat(np.arange(len(times)), times)
    rows = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
    first = source[index.locate(rows)]
    for pair in np.unique(phrase * len(documents) + document[first]):
        found[pair % len(documents)][1].update(phrases.owners[pair // len(documents)])
    hit = np.zeros(len(ids) + 1, np.int64)
    np.add.at(hit, kept[first], 1)
    np.add.at(hit, kept[first] + phrases.lengths[phrase], -1)
    covered = np.concatenate([[0], np.cumsum(hit[:-1]) > 0, [0]]).astype(np.int8)
    covered_from, covered_to = (np.flatnonzero(np.diff(covered) == way) for way in (1, -1))
    for start, stop in zip(covered_from.tolist(), covered_to.tolist()):
        while start < stop:  # a covered stretch may run on into the next document
            owner = int(np.searchsorted(ends, start, "right"))
            base, end = int(ends[owner] - lengths[owner]), min(stop, int(ends[owner]))
            found[owner][0].append((start - base, end - base))
            start = end
    return found


def _item_blocks(benchmark: DataFrame, key: str, text: str,
                 window: int) -> Iterator[Phrases]:
    """The benchmark in blocks of bounded size; one pass over the documents serves each."""
    items, size = [], 0
    for row in benchmark.select(F.col(key).cast("string"),
                                F.col(text).cast("binary")).toLocalIterator():
        words = words_of(row[1])
        items.append((row[0] or "", words))
        size += len(words)
        if size >= BLOCK_WORDS:
            yield Phrases(items, window)
            items, size = [], 0
    yield Phrases(items, window)


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id",
                            text: str = "text", item_key: str = "item_id",
                            item_text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Per document row: key, n_words, spans of words to remove, n_hit and matched items.

    A window is `window` consecutive words of an item, or all words of a shorter
    item. Every word of a document inside an occurrence of a window is hit. Null
    and empty texts have no words; items without words match nothing; items
    without a key share the empty name.
    """
    def matcher(phrases):
        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                numbers, keys = batch.column(0), batch.column(1)
                texts, at = batch.column(2).to_pylist(), 0
                while at < len(texts):
                    start, volume, shard = at, 0, []
                    while at < len(texts) and volume < SHARD_BYTES:
                        shard.append(words_of(texts[at]))
                        volume += len(texts[at] or b"")
                        at += 1
                    found = match_shard(shard, phrases.value)
                    yield pa.RecordBatch.from_arrays([
                        numbers.slice(start, at - start), keys.slice(start, at - start),
                        pa.array([len(words) for words in shard], pa.int64()),
                        pa.array([[{"start": a, "end": b} for a, b in spans]
                                  for spans, _ in found],
                                 pa.list_(pa.struct([("start", pa.int64()),
                                                     ("end", pa.int64())]))),
                        pa.array([sorted(items) for _, items in found], pa.list_(pa.string())),
                    ], names=["document_row", key, "n_words", "spans", "items"])
        return match

    spark = documents.sparkSession
    rows = documents.select(F.monotonically_increasing_id().alias("document_row"), key,
                            F.col(text).cast("binary").alias("text"))
    kind = documents.schema[key].dataType.simpleString()
    schema = (f"document_row long, `{key}` {kind}, n_words long, spans array<struct<start:long,end:long>>, "
              "items array<string>")
    blocks = [spark.sparkContext.broadcast(phrases)
              for phrases in _item_blocks(benchmark, item_key, item_text, window)]
    if len(blocks) > 1:  # written, so that every pass sees the same row numbers
        rows = materialize(rows, "numbered-documents")
    passes = [rows.mapInArrow(matcher(phrases), schema) for phrases in blocks]
    found = passes[0]
    if len(passes) > 1:
        for more in passes[1:]:
            found = found.unionByName(more)
        found = found.groupBy("document_row").agg(
            F.first(key).alias(key), F.first("n_words").alias("n_words"),
            F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    found = found.drop("document_row")
    # words up to the furthest end seen so far count once, however spans overlap
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda state, span: F.struct(
            F.greatest(state["end"], span["end"]).alias("end"),
            (state["n"] + F.greatest(
                F.lit(0), span["end"] - F.greatest(state["end"], span["start"]))).alias("n")),
        lambda state: state["n"])
    return found.withColumn("n_hit", covered)


def is_contaminated() -> Column:
    """Whether hit words make up at least `CONTAMINATED_SHARE` of a document."""
    return (F.col("n_hit") > 0) & (
        F.col("n_hit") * round(1 / CONTAMINATED_SHARE) >= F.col("n_words"))


def contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each row of `documents` consists of passages of `benchmark` items."""
    found = find_benchmark_passages(read_table(spark, data_dir, "documents"),
                                    read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"), "spans")
