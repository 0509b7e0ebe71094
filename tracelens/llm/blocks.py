"""Counts of a corpus' words or byte sequences, brought back to its texts.

Both grow with the corpus, so they are never collected. Texts are handled in
blocks of neighbouring rows: a block lists each of its distinct keys once, the
lists meet part by part of the keys, and the value of every key returns to the
blocks that asked for it. However frequent a key is, it travels once per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.llm.hashing import HashedTable

BLOCK_BYTES = 32 << 20  # text of a block, at most, for rows of average length
PART_BYTES = 32 << 20  # text whose distinct keys one task handles, on average
CHUNK_BYTES = 1 << 20  # text handled at a time
PENDING_KEYS = 2_000_000  # keys gathered before equal ones are merged


class Corpus(NamedTuple):
    """Numbered texts in blocks: columns block, row, training, text."""

    rows: DataFrame
    parts: int
    training_texts: int


class Scorer(NamedTuple):
    """Values by block (columns block, keys, values), and how texts are scored with them."""

    values: DataFrame
    score: Callable[[list[bytes | None], HashedTable], dict[str, np.ndarray]]
    schema: str


def in_blocks(documents: DataFrame, training: str = "training", row: str = "row",
              text: str = "text") -> Corpus:
    """Blocks of neighbouring row numbers; `training` marks the rows to learn from."""
    rows = documents.select(F.col(row).cast("long").alias("row"), F.col(training).alias("training"),
                            F.col(text).cast("binary").alias("text"))
    volume, count, learnt = rows.agg(
        F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*"),
        F.count(F.when(F.col("training"), 1))).first()
    # a power of two, so that no block spans two partitions of generated row numbers
    shift = min(33, max(1, BLOCK_BYTES * count // max(1, volume)).bit_length() - 1)
    return Corpus(rows.select(F.shiftright("row", shift).alias("block"), "*"),
                  1 + volume // PART_BYTES, learnt)


def chunks(texts: Iterable[bytes | None]) -> Iterator[list[bytes | None]]:
    """Texts in groups of bounded volume."""
    group, volume = [], 0
    for text in texts:
        group.append(text)
        volume += len(text or b"")
        if volume >= CHUNK_BYTES:
            yield group
            group, volume = [], 0
    if group:
        yield group


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts, first, dtype=counts.dtype)


def count_keys(corpus: Corpus, keys_of, part_of) -> DataFrame:
    """Distinct keys of each block with their counts in training texts, packed by part.

    `keys_of` gives the 64-bit keys of a list of texts, `part_of` a number per key
    that decides its part.
    """
    parts = corpus.parts

    def packed(block: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        part = (part_of(keys) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        keys, counts = keys[order], counts[order]
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        rows = [(n, block, keys[a:b].tobytes(), counts[a:b].tobytes())
                for n, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        kinds = {"part": pa.int64(), "block": pa.int64(), "keys": pa.binary(),
                 "counts": pa.binary()}
        return pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds.values())],
            names=list(kinds))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, pending = None, [], 0
        for batch in batches:
            blocks, training = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            texts = batch.column(2)
            cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if held and blocks[start] != block:
                    yield packed(block, *merged(*map(np.concatenate, zip(*held))))
                    held, pending = [], 0
                block = int(blocks[start])
                for learnt in (True, False):
                    own = (texts[n].as_py() for n in range(start, end)
                           if bool(training[n]) == learnt)
                    for group in chunks(own):
                        keys, times = np.unique(keys_of(group), return_counts=True)
                        held.append((keys, (times * learnt).astype(np.uint32)))
                        pending += len(keys)
                        if pending > PENDING_KEYS:
                            held, pending = [merged(*map(np.concatenate, zip(*held)))], 0
        if held:
            yield packed(block, *merged(*map(np.concatenate, zip(*held))))

    return corpus.rows.select("block", "training", "text").mapInArrow(
        count, "part long, block long, keys binary, counts binary")


def counts_of_part(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of a part, in order, with their counts over all blocks."""
    return merged(np.frombuffer(b"".join(rows["keys"]), np.uint64),
                  np.frombuffer(b"".join(rows["counts"]), np.uint32).astype(np.int64))


def answers(rows: pd.DataFrame, keys: np.ndarray, values: np.ndarray) -> pd.DataFrame:
    """The value of every key that a block has in this part."""
    values = values.astype(np.float32)
    return pd.DataFrame({"block": rows["block"], "keys": rows["keys"], "values": [
        values[np.searchsorted(keys, np.frombuffer(own, np.uint64))].tobytes()
        for own in rows["keys"]]})


def score_blocks(corpus: Corpus, scorers: list[Scorer]) -> DataFrame:
    """Per row number what each scorer says of the text; texts are shuffled once for all."""
    values = None
    for number, scorer in enumerate(scorers):
        own = scorer.values.select("block", F.lit(number).alias("scorer"), "keys", "values")
        values = own if values is None else values.union(own)
    functions = [scorer.score for scorer in scorers]

    def score(rows: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
        out = {"row": rows["row"].to_numpy()}
        for number, function in enumerate(functions):
            own = values[values["scorer"] == number]
            table = HashedTable([(np.frombuffer(b"".join(own["keys"]), np.uint64),
                                  np.frombuffer(b"".join(own["values"]), np.float32))])
            found = [function(group, table) for group in chunks(rows["text"])]
            for name in found[0] if found else ():
                out[name] = np.concatenate([part[name] for part in found])
        return pd.DataFrame(out)

    return corpus.rows.select("block", "row", "text").groupBy("block").cogroup(
        values.groupBy("block")).applyInPandas(
        score, ", ".join(["row long", *(scorer.schema for scorer in scorers)]))
