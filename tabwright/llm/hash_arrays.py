"""Read-only lookup tables from 64-bit hashes to integer rows, as memory-mapped sorted arrays.

A table is split into shards, one file each. Within a shard, keys are sorted and grouped by their
leading bits into buckets of about 16, so only a 32-bit fingerprint is stored per key. The false
positive rate is about one in 200 million lookups. Value rows are highly repetitive, so they are
dictionary-encoded: each key stores only an index into the shard's distinct rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tabwright.llm.support.arrays import extend_hash, runs, splitmix64
from tabwright.llm.support.blocks import argsort_by_shard, assign_shards
from tabwright.llm.support.shared_files import memory_map, write_unique_file

# Linux allows about 65,000 memory mappings per process, so cap the number cached per table.
# Any further shards are mapped again for each lookup.
_KEPT_MAPPINGS = 4096


def _split(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's bucket and fingerprint, rehashing because a shard's keys share a prefix."""
    hash_prefixes = splitmix64(keys) >> (32 - bits)
    return (hash_prefixes >> 32).astype(np.int64), hash_prefixes.astype(np.uint32)


def write_shard(folder: str, keys: np.ndarray, values: np.ndarray) -> str:
    """Write a shard of distinct keys, each with a column of ``values``, and return its file name."""
    order = np.argsort(splitmix64(keys))
    bits = (len(keys) // 16).bit_length()
    buckets, fingerprints = _split(keys[order], bits)
    bounds = np.searchsorted(buckets, np.arange((1 << bits) + 1)).astype(np.uint32)

    row_hashes = np.zeros(len(keys), np.uint64)
    for column in values:
        row_hashes = extend_hash(row_hashes, column)
    distinct_hashes = np.unique(row_hashes)
    codes = np.searchsorted(distinct_hashes, row_hashes).astype(
        np.min_scalar_type(len(distinct_hashes))
    )
    rows = np.zeros((len(distinct_hashes), len(values)), np.int64)
    rows[codes] = values.T

    header = np.array([len(keys), bits, *rows.shape], np.int64)
    sections = (header, rows, bounds, fingerprints, codes[order])
    return write_unique_file(
        folder, ".hashes", b"".join(section.tobytes() for section in sections)
    )


class _Shard:
    def __init__(self, folder: str, name: str) -> None:
        buffer, offset = memory_map(folder, name), 0

        def read_array(dtype: type | np.dtype, count: int) -> np.ndarray:
            nonlocal offset
            array = np.frombuffer(buffer, dtype, count, offset)
            offset += array.nbytes
            return array

        n_keys, self.bits, n_rows, width = read_array(np.int64, 4).tolist()
        self.rows = read_array(np.int64, n_rows * width).reshape(n_rows, width)
        self.bounds = read_array(np.uint32, (1 << self.bits) + 1)
        self.stored = read_array(np.uint32, n_keys)
        self.codes = read_array(np.min_scalar_type(n_rows), n_keys)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys found and their value rows, using a vectorised binary search."""
        buckets, fingerprints = _split(keys, self.bits)
        pos = self.bounds[buckets].astype(np.int64)
        end = self.bounds[buckets + 1]
        for power in reversed(range(int((end - pos).max()).bit_length())):
            probe = pos + (1 << power)
            advance = (probe < end) & (
                self.stored.take(probe, mode="clip") <= fingerprints
            )
            pos += advance.astype(np.int64) << power
        is_present = (pos < end) & (self.stored.take(pos, mode="clip") == fingerprints)
        return is_present, self.rows[self.codes[pos[is_present]]]


class ShardedHashTable:
    """A hash table with one lazily memory-mapped file per shard, or None for an empty shard."""

    def __init__(self, folder: str, files: Sequence[str | None], width: int) -> None:
        self.folder = folder
        self.files = files
        self.width = width
        self._mapped: dict[int, _Shard] = {}

    def look_up(self, keys: np.ndarray, shards: np.ndarray | None = None) -> np.ndarray:
        """Return one row of ``width`` values per key, with zeros for missing keys.

        ``shards`` gives the shard to search for each key and defaults to ``assign_shards``.
        """
        values = np.zeros((len(keys), self.width), np.int64)
        shards = assign_shards(keys, len(self.files)) if shards is None else shards
        order = argsort_by_shard(shards)
        for start, length in zip(*runs(shards[order]), strict=True):
            key_indices = order[start : start + length]
            shard_id = shards[key_indices[0]]
            if self.files[shard_id]:
                is_present, rows = self._shard(shard_id).find(keys[key_indices])
                values[key_indices[is_present]] = rows
        return values

    def _shard(self, number: int) -> _Shard:
        shard = self._mapped.get(number) or _Shard(self.folder, self.files[number])
        if len(self._mapped) < _KEPT_MAPPINGS:
            self._mapped[number] = shard
        return shard
