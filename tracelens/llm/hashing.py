"""Hashes of words and their packing for shuffles.

Shuffling one row per word would cost more than the words. Hashes of many texts
are therefore dealt over ranges and packed: per range, the texts' ids, how many
hashes each has, and the hashes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

PACKED = "id_list binary, counts binary, hashes binary"
_MULTIPLIER = 0x9E3779B97F4A7C15


def random_codes(seed: int, n: int) -> np.ndarray:
    """Odd 64-bit factors, the same on every machine."""
    return np.random.default_rng(seed).integers(1, 1 << 63, n, np.uint64) | np.uint64(1)


_BYTE_CODES = random_codes(1, 256)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, base, np.uint64)]))


class WordHasher:
    """64-bit hashes of words, from differences of one running polynomial sum over all bytes."""

    def __init__(self):
        self.up = self.down = _powers(1, 0)

    def __call__(self, words: list[bytes]) -> np.ndarray:
        stream = b"".join(words)
        if len(stream) >= len(self.up):
            self.up = _powers(_MULTIPLIER, len(stream))
            self.down = _powers(pow(_MULTIPLIER, -1, 1 << 64), len(stream))
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        starts = np.concatenate([[0], ends[:-1]])
        codes = _BYTE_CODES[np.frombuffer(stream, np.uint8)] * self.up[:len(stream)]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(codes)])
        return mixed((sums[ends] - sums[starts]) * self.down[starts])


def pack(ids: np.ndarray, owners: np.ndarray, hashes: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Hashes sorted by their text, as the texts' ids, how many each has, and the hashes."""
    present, counts = np.unique(owners, return_counts=True)
    return ids[present].tobytes(), counts.astype("<u4").tobytes(), hashes.tobytes()


def pack_by_range(ids: np.ndarray, owners: np.ndarray, hashes: np.ndarray, ranges: int,
                  keep: type = np.uint32) -> pa.RecordBatch:
    """A packed row per range; `keep` is the type that holds the lower bits of the hashes.

    The upper half of a hash chooses its range.
    """
    part = ((hashes >> np.uint64(32)) % np.uint64(ranges)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    owners, hashes = owners[order], hashes[order].astype(keep)
    cuts = np.searchsorted(part[order], np.arange(ranges + 1))
    rows = [(n, *pack(ids, owners[a:b], hashes[a:b]))
            for n, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int64()),
         *(pa.array([r[k] for r in rows], pa.binary()) for k in (1, 2, 3))],
        names=["range", "id_list", "counts", "hashes"])


def unpack(rows: pd.DataFrame, kept: type = np.uint32) -> tuple[np.ndarray, np.ndarray]:
    """Id and hash of every packed hash."""
    ids = np.frombuffer(b"".join(rows["id_list"]), np.int64)
    counts = np.frombuffer(b"".join(rows["counts"]), "<u4")
    return np.repeat(ids, counts), np.frombuffer(b"".join(rows["hashes"]), kept)


class HashedTable:
    """Values by 64-bit key, looked up for whole arrays; 0 is not a key."""

    def __init__(self, parts: list[tuple[np.ndarray, np.ndarray]]):
        """Parts are arrays of distinct keys and of their values; no two share a key."""
        size = sum(len(keys) for keys, _ in parts)
        bits = max(4, (size * 4 // 3).bit_length())  # at most three quarters full
        self.shift = np.uint64(64 - bits)
        self.keys = np.zeros(1 << bits, np.uint64)
        self.values = np.zeros(1 << bits, np.float32)
        for keys, values in parts:
            self._insert(keys, values)

    def _insert(self, keys: np.ndarray, values: np.ndarray) -> None:
        place = self._home(keys)
        left = np.arange(len(keys))
        while len(left):
            free = left[self.keys[place[left]] == 0]
            self.keys[place[free]] = keys[free]  # of keys that want one place, the last stays
            settled = self.keys[place[left]] == keys[left]
            self.values[place[left[settled]]] = values[left[settled]]
            left = left[~settled]
            place[left] = (place[left] + 1) % len(self.keys)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Value of each key; NaN where there is none."""
        place = self._home(keys)
        found = self.keys[place]
        out = np.where(found == keys, self.values[place], np.float32(np.nan))
        going = np.flatnonzero((found != keys) & (found != 0))
        while len(going):
            place[going] = (place[going] + 1) % len(self.keys)
            found = self.keys[place[going]]
            hit = found == keys[going]
            out[going[hit]] = self.values[place[going[hit]]]
            going = going[~hit & (found != 0)]
        return out
