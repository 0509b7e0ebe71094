"""Groups of texts whose word shingles overlap, by a size-aware heavy-light join.

Two texts link when the Jaccard similarity of their sets of five-word shingles is
at least 0.75; groups are the connected components of these links. The join is
exact and never lists the pairs of a group:

1. Equal sets are represented by their smallest id.
2. Shingles are shuffled once, packed, to find those that several texts have; only
   these can count towards an overlap. A text with too few of them links to nothing.
3. With shingles ordered from rare to common, linked texts share some of their
   first ones. Small sets enumerate the pairs of their first shingles, large sets
   enter the inverted list of each single one; the boundary is the size at which
   the estimated cost is least. Texts that meet this way form a neighbourhood.
4. Within a neighbourhood, the inverted lists of a text's shingles are scanned to
   count its overlap with all others. Texts already reached are not scanned again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.hashing import (
    PACKED,
    WordHasher,
    mixed,
    pack,
    pack_by_range,
    random_codes,
    unpack,
)
from tracelens.llm.tables import read_table
from tracelens.session import materialize

SHINGLE_WORDS = 5
SALT = 0x9E3779B97F4A7C15
CHUNK_BYTES = 2 << 20  # text hashed at a time
RANGE_SHINGLES = 2_000_000  # shingles that one task compares, on average
DEALT_SHINGLES = 1_000_000  # shingles packed at a time, unless one text has more
SCANNED_COST = 0.005  # of an entry of an inverted list, in shuffled rows
BLOCK_TEXTS = 2_000  # texts of a neighbourhood that one task compares with as many others

_PLACE_CODES = random_codes(5, SHINGLE_WORDS)


class Shingler:
    """Hashes of the distinct word shingles of texts."""

    def __init__(self):
        self.word_hashes = WordHasher()

    def __call__(self, texts: list[bytes | None]) -> Iterator[np.ndarray]:
        """Sorted distinct hashes per text; a text of fewer words is one shingle, none without."""
        at = 0
        while at < len(texts):
            split, volume = [], 0
            while at < len(texts) and volume < CHUNK_BYTES:
                split.append(texts[at].lower().split() if texts[at] else [])
                volume += len(texts[at] or b"")
                at += 1
            words = [word for text in split for word in text]
            if not words:
                yield from repeat(np.zeros(0, np.uint64), len(split))
                continue
            hashes = self.word_hashes(words)
            joined = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
            for place, code in enumerate(_PLACE_CODES):
                joined += hashes[place:place + len(joined)] * code
            joined, start = mixed(joined), 0
            for text in split:
                end = start + len(text)
                if len(text) >= SHINGLE_WORDS:
                    yield np.unique(joined[start:end - SHINGLE_WORDS + 1])
                elif text:
                    short = (hashes[start:end] * _PLACE_CODES[:len(text)]).sum(dtype=np.uint64)
                    yield mixed(np.array([short + np.uint64(len(text))]))
                else:
                    yield np.zeros(0, np.uint64)
                start = end


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Id, number of shingles and two sums that tell sets apart."""
    shingler = Shingler()
    for batch in batches:
        sizes, firsts, seconds = [], [], []
        for hashes in shingler(batch.column(1).to_pylist()):
            sizes.append(len(hashes))
            firsts.append(int(hashes.sum(dtype=np.uint64).astype(np.int64)))
            seconds.append(int(mixed(hashes ^ np.uint64(SALT)).sum(
                dtype=np.uint64).astype(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(v, pa.int64()) for v in (sizes, firsts, seconds))],
            names=["id", "n", "sum_a", "sum_b"])


def _deal(ranges: int):
    """Pack the shingles of many texts by range of hashes."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            sets, first, held = [], 0, 0
            for own in shingler(batch.column(1).to_pylist()):
                sets.append(own)
                held += len(own)
                if held > DEALT_SHINGLES:
                    yield packed(ids[first:first + len(sets)], sets)
                    sets, first, held = [], first + len(sets), 0
            if sets:
                yield packed(ids[first:], sets)

    def packed(ids: np.ndarray, sets: list[np.ndarray]) -> pa.RecordBatch:
        owners = np.repeat(np.arange(len(ids)), [len(own) for own in sets])
        return pack_by_range(ids, owners, np.concatenate(sets), ranges)
    return deal


def _shared_shingles(buckets: int):
    """Keep the shingles of a range that several texts have, packed by bucket of texts."""
    def keep(rows: pd.DataFrame) -> pd.DataFrame:
        owners, hashes = unpack(rows)
        if np.unique(np.frombuffer(b"".join(rows["id_list"]), np.int64),
                     return_counts=True)[1].max(initial=0) > 1:
            # a text stored in several rows has each of its shingles once
            order = np.lexsort((owners, hashes))
            owners, hashes = owners[order], hashes[order]
            new = np.append(True, (np.diff(owners) != 0) | (np.diff(hashes) != 0))
            owners, hashes = owners[new], hashes[new]
        _, group, times = np.unique(hashes, return_inverse=True, return_counts=True)
        common = times[group] > 1
        owners, hashes = owners[common], hashes[common]
        # how common a shingle is, in powers of two, decides its place in the global order
        rarity = np.log2(times[group][common]).astype(np.uint8)
        bucket = owners % buckets
        order = np.lexsort((owners, bucket))
        owners, hashes, rarity = owners[order], hashes[order], rarity[order]
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        out = []
        for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a:
                ids, owner = np.unique(owners[a:b], return_inverse=True)
                out.append((n, int(rows["range"].iloc[0]), *pack(ids, owner, hashes[a:b]),
                            rarity[a:b].tobytes()))
        return pd.DataFrame(out, columns=["bucket", "range", "id_list", "counts", "hashes",
                                          "rarity"])
    return keep


def _gather(key, packed: pd.DataFrame, sets: pd.DataFrame) -> pd.DataFrame:
    """Shared shingles of each text, rare ones first, where they could make a link."""
    out: dict[str, list] = {"id": [], "n": [], "shingles": []}
    if len(packed) and len(sets):
        owners, hashes = unpack(packed)
        lengths = packed["hashes"].str.len().to_numpy() // 4
        ranges = np.repeat(packed["range"].to_numpy(np.int64), lengths)
        rarity = np.frombuffer(b"".join(packed["rarity"]), np.uint8)
        # rarity, range and hash in one number, whose order is the global order
        ordered = (rarity.astype(np.int64) << 57) | (ranges % (1 << 25) << 32) | (hashes & 0xFFFFFFFF)
        order = np.lexsort((ordered, owners))
        owners, ordered = owners[order], ordered[order]
        sets = sets.sort_values("id")
        starts = np.searchsorted(owners, sets["id"].to_numpy(np.int64))
        ends = np.searchsorted(owners, sets["id"].to_numpy(np.int64), "right")
        for text, n, a, b in zip(sets["id"], sets["n"], starts, ends):
            if 4 * (b - a) >= 3 * n:
                out["id"].append(text)
                out["n"].append(n)
                out["shingles"].append(ordered[a:b])
    # an empty list column would get a type of its own
    return pd.DataFrame({name: pd.Series(values, dtype=object if name == "shingles" else np.int64)
                         for name, values in out.items()})


def _link_components(sizes: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    """First member of each text's component among links within these texts."""
    lengths = np.array([len(s) for s in sets])
    tokens = np.unique(np.concatenate(sets), return_inverse=True)[1]
    owner = np.repeat(np.arange(len(sets)), lengths)
    by_token = np.argsort(tokens, kind="stable")
    lists = owner[by_token]  # inverted lists, one after another
    begin = np.concatenate([[0], np.cumsum(np.bincount(tokens))])
    first = np.concatenate([[0], np.cumsum(lengths)])
    component = np.full(len(sets), -1)
    for root in range(len(sets)):
        if component[root] >= 0:
            continue
        component[root], queue = root, [root]
        while queue:
            text = queue.pop()
            own = tokens[first[text]:first[text + 1]]
            counts = begin[own + 1] - begin[own]
            scan = np.repeat(begin[own] - np.cumsum(counts) + counts, counts) \
                + np.arange(counts.sum())
            overlap = np.bincount(lists[scan], minlength=len(sets))
            linked = (7 * overlap >= 3 * (sizes + sizes[text])) & (component < 0)
            reached = np.flatnonzero(linked)
            component[reached] = root
            queue += reached.tolist()
    return component


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Links (id, smallest id of its component) within each neighbourhood of a cell."""
    rows = rows.sort_values(["near", "id"])
    near, ids, sizes = (rows[c].to_numpy() for c in ("near", "id", "n"))
    sets = rows["shingles"].tolist()
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(near)) + 1, [len(near)]])
    found = [ids[a + _link_components(sizes[a:b], sets[a:b])]
             for a, b in zip(cuts, cuts[1:]) if b > a]
    return pd.DataFrame({"a": ids, "b": np.concatenate(found) if found else ids})


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id (`component`) of every id in edges (a, b), with b <= a.

    Every round each id points to the smallest id next to it, and pointers are
    followed one step; the rounds end when nothing changes.
    """
    edges = materialize(edges.where("a != b").distinct(), "links")
    size, settled = edges.count(), False
    while size and not settled:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        # neighbours of an id point to the smallest among them, as does the id itself
        hooked = both.join(low, "a").select(
            F.greatest("b", "low").alias("a"), F.least("b", "low").alias("b"))
        new = materialize(hooked.union(low).where("a != b").distinct(), "links")
        new_size = new.count()
        settled = new_size == size and new.join(edges, ["a", "b"], "left_anti").isEmpty()
        edges, size = new, new_size
    return edges.groupBy("a").agg(F.min("b").alias("component")).select(
        F.col("a").alias("id"), "component")


def _boundary(shared: DataFrame) -> int:
    """Largest set size that enumerates pairs rather than single shingles, by estimated cost.

    Each pair or single shingle costs a shuffled row; a single one also costs the scan
    of the inverted list that it opens.
    """
    first = F.col("n") - F.ceil(F.col("n") * 0.75) + 1 - (F.col("n") - F.size("shingles"))
    opened = F.aggregate(F.slice("shingles", 1, first.cast("int")), F.lit(0.0),
                         lambda total, s: total + F.pow(F.lit(2.0), F.shiftright(s, 57)))
    costs = shared.groupBy(F.floor(F.log2("n") * 4).alias("step")).agg(
        F.sum((first + 1) * first / 2).alias("pairs"),
        F.sum(first + opened * SCANNED_COST).alias("lists"),
        F.max("n").alias("n")).orderBy("step").collect()
    best, boundary, pairs, lists = None, 0, 0.0, sum(r["lists"] for r in costs)
    for row in [None, *costs]:
        if row:
            pairs, lists = pairs + row["pairs"], lists - row["lists"]
        if best is None or pairs + lists < best:
            best, boundary = pairs + lists, row["n"] if row else 0
    return boundary


def _signatures(boundary: int):
    """What texts must share to be compared: pairs of first shingles, or single ones."""
    n = F.col("n")
    first = (n - F.ceil(n * 0.75) + 1 - (n - F.size("shingles"))).cast("int")
    head = F.slice("shingles", 1, first + 1)
    pairs = F.flatten(F.transform(head, lambda s, at: F.transform(
        F.slice(head, at + 2, F.size(head)), lambda t: F.xxhash64(s, t))))
    single = F.slice("shingles", 1, first)
    none = F.array().cast("array<bigint>")
    return F.concat(F.when(n <= boundary, pairs).otherwise(none),
                    F.when(n >= 0.75 * boundary, single).otherwise(none))


def shingle_groups(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document row: `key`, n_shingles and component_id, the smallest id it links up to.

    Ids are whole numbers. Null and empty texts have no shingles and form their
    own groups; rows without an id keep a null component; repeated ids are one text.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary"))
    described = materialize(rows.mapInArrow(_describe, "id long, n long, sum_a long, sum_b long"),
                            "shingle-sets")
    same = ["n", "sum_a", "sum_b"]
    sets = described.where("n > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("id"))
    total = described.agg(F.sum("n")).first()[0] or 0
    ranges = 1 + total // RANGE_SHINGLES
    packed = rows.where("id is not null").mapInArrow(_deal(ranges), f"range long, {PACKED}")
    common = packed.groupBy("range").applyInPandas(
        _shared_shingles(ranges), f"bucket long, range long, {PACKED}, rarity binary")
    shared = materialize(common.groupBy("bucket").cogroup(
        sets.select("id", "n", F.pmod("id", F.lit(ranges)).alias("bucket")).groupBy("bucket")
    ).applyInPandas(_gather, "id long, n long, shingles array<long>"), "shared-shingles")

    met = shared.select("id", F.explode(_signatures(_boundary(shared))).alias("signature"))
    least = met.groupBy("signature").agg(F.min("id").alias("b"), F.count("*").alias("times"))
    near = connected_components(
        met.join(least.where("times > 1"), "signature").select(F.col("id").alias("a"), "b"))
    members = near.union(near.select(F.col("component").alias("id"), "component").distinct())
    blocks = members.groupBy("component").agg(
        F.ceil(F.count("*") / BLOCK_TEXTS).alias("blocks"))
    placed = shared.join(members.join(blocks, "component"), "id").select(
        "id", "n", "shingles", F.col("component").alias("near"), "blocks",
        F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block"))
    # every two blocks of a large neighbourhood meet in one cell; small ones share cells
    cells = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"),
                                                            F.col("blocks") - 1)))
    cells = cells.withColumn("cell", F.when(F.col("blocks") == 1, F.pmod(
        F.xxhash64("near"), F.lit(64 * ranges))).otherwise(F.xxhash64(
            "near", F.least("block", "other"), F.greatest("block", "other"))))
    links = connected_components(cells.select("cell", "near", "id", "n", "shingles").groupBy(
        "cell").applyInPandas(_compare, "a long, b long"))

    leaders = sets.withColumnRenamed("id", "leader").join(
        links.withColumnRenamed("id", "leader"), "leader", "left").select(
        *same, F.coalesce("component", "leader").alias("component"))
    return described.join(leaders, same, "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies of every row of `documents`."""
    return shingle_groups(read_table(spark, data_dir, "documents"))
