"""Exact deduplication using an extendible hash index stored on a shared file system.

A text's key is a prefix of its SHA-256 digest. The directory maps the first ``depth`` bits of a
key to a bucket, stored as one Parquet file of texts. Each bucket's key range is owned by one task,
which resolves hash collisions by chaining and byte comparison and splits the bucket when it
overflows. The directory doubles when a split exceeds its depth. Buckets that a batch does not
touch are neither read nor written, so the index can be updated incrementally.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, lit, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from tabwright.llm.support.frames import (
    group_by_shard,
    select_id_and_text,
    deduplicate_by_id_and_text,
    compute_shard_count,
    create_shared_folder,
    materialise,
    exclude_ids,
)
from tabwright.llm.support.shared_files import read, write_unique_file
from tabwright.llm.support.texts import build_byte_table, release_memory, slices
from tabwright.sources.files import Location

KEY_BITS = 63
# Per-entry overhead added to the text size, so that buckets of very short texts also fill up.
_ENTRY_BYTES = 256
_WAITING_BYTES = 1 << 20
_TO_SPACES = build_byte_table(b"\t\n\v\f\r", lower=False)

_BUCKET_FILE = pa.schema(
    {
        "key": pa.int64(),
        "text": pa.large_binary(),
        "keep_id": pa.int64(),
        "size": pa.int64(),
    }
)
# Duplicates found within one task share a ``ticket``, which is later used as a join key. Only the
# first of these rows includes the text in the shuffle to the bucket's owner task.
_OFFER = pa.schema(
    {
        "owner": pa.int32(),
        "ticket": pa.int64(),
        "doc_id": pa.int64(),
        "key": pa.int64(),
        "text": pa.binary(),
        "size": pa.int64(),
    }
)
_ANSWER = pa.schema(
    {
        "ticket": pa.int64(),
        "doc_id": pa.int64(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "kept": pa.bool_(),
        "text_sha256": pa.string(),
        "bucket": pa.string(),
    }
)


class Bucket(NamedTuple):
    """The range of keys whose first ``depth`` bits equal ``prefix``, and the file storing them.

    After a split, ``file`` may still refer to the parent bucket's file.
    """

    prefix: int
    depth: int
    file: str | None = None
    n_bytes: int = 0

    def holds(self, key: int) -> bool:
        return key >> (KEY_BITS - self.depth) == self.prefix

    def halves(self) -> list[Bucket]:
        depth, n_bytes = self.depth + 1, self.n_bytes // 2
        return [
            Bucket(2 * self.prefix + bit, depth, self.file, n_bytes) for bit in (0, 1)
        ]


class BucketDirectory:
    """A directory of ``2 ** depth`` slots, each pointing to the bucket with a matching prefix."""

    def __init__(self, buckets: Iterable[Bucket] = ()) -> None:
        self.depth = 0
        self.slots = [Bucket(0, 0)]
        for bucket in buckets:
            self.put(bucket)

    def put(self, bucket: Bucket) -> None:
        while bucket.depth > self.depth:
            self.slots = [slot for slot in self.slots for _ in range(2)]
            self.depth += 1
        n_slots = 1 << (self.depth - bucket.depth)
        self.slots[bucket.prefix * n_slots : (bucket.prefix + 1) * n_slots] = [
            bucket
        ] * n_slots

    def buckets(self) -> list[Bucket]:
        return list(dict.fromkeys(self.slots))

    def owners(self) -> np.ndarray:
        """Return the index into ``buckets()`` for each slot."""
        slot_counts = [1 << (self.depth - bucket.depth) for bucket in self.buckets()]
        return np.repeat(np.arange(len(slot_counts), dtype=np.int32), slot_counts)


class HashIndex:
    """A persistent index of distinct texts, stored in ``folder`` or a new shared scratch folder.

    ``bucket_bytes`` limits the text per bucket, and therefore task memory. ``key_bits`` is fixed
    when the index is created; fewer bits cause more collisions but do not change the results. Only
    the directory, with one entry per bucket, is collected to the driver. Concurrent writers are
    not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        bucket_bytes: int = 32 << 20,
        key_bits: int = KEY_BITS,
    ) -> None:
        self._spark = spark
        self.folder = create_shared_folder(spark, folder, "hash-index")
        self.bucket_bytes = bucket_bytes
        self.key_bits = key_bits
        self.version = 0
        self.directory = BucketDirectory()
        if versions := Location(spark, self.folder).find("directory-*.json"):
            metadata = Location(spark, f"{self.folder}/{versions[-1]}").read_json()
            self.key_bits = metadata["key_bits"]
            self.version = metadata["version"]
            self.directory = BucketDirectory(
                Bucket(*fields) for fields in metadata["buckets"]
            )

    def insert(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Insert a batch and return one result per row, as described in ``find_exact_duplicates``.

        A text indexed by an earlier batch retains its ``keep_id``, and ``group_size`` counts rows
        across all batches. The directory is committed last, so an interrupted insert leaves the
        index unchanged.
        """
        texts = select_id_and_text(docs, id_col, text_col)
        directory = self._split_ahead(texts)
        processor = _BucketProcessor(
            self.folder, directory.buckets(), self.bucket_bytes, self.key_bits
        )

        def process_bucket(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield from processor.settle(key[0].as_py(), batches)
            release_memory()

        # Sort so that ``ticket`` values are deterministic across task retries.
        candidates = texts.sortWithinPartitions(
            asc_nulls_last("doc_id"), "text"
        ).mapInArrow(
            partial(
                _emit_candidates, owners=directory.owners(), key_bits=self.key_bits
            ),
            from_arrow_schema(_OFFER),
        )
        by_owner = group_by_shard(candidates, len(processor.buckets), "owner")
        results = materialise(
            by_owner.applyInArrow(process_bucket, from_arrow_schema(_ANSWER)),
            "verdicts",
        )
        for (bucket_json,) in results.select("bucket").dropna().collect():
            directory.put(Bucket(*json.loads(bucket_json)))
        self._commit(directory)

        output_cols = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
        representatives = results.where("text_sha256 IS NOT NULL")
        duplicates = results.where("text_sha256 IS NULL AND bucket IS NULL").select(
            "ticket", "doc_id"
        )
        duplicates = duplicates.join(
            representatives.drop("doc_id"), "ticket"
        ).withColumn("kept", lit(False))
        return representatives.select(output_cols).union(duplicates.select(output_cols))

    def _split_ahead(self, texts: DataFrame) -> BucketDirectory:
        """Pre-split the buckets that this batch would overflow, to limit the input per task.

        Keys are uniformly distributed, so a bucket's share of the batch is estimated from its depth.
        """
        row_bytes = coalesce(octet_length("text"), lit(0)).cast("long") + _ENTRY_BYTES
        input_bytes = texts.agg(F.sum(row_bytes)).first()[0] or 0
        n_tasks = compute_shard_count(self._spark, input_bytes, self.bucket_bytes)
        directory = BucketDirectory()
        pending = self.directory.buckets()
        while pending:
            bucket = pending.pop()
            would_overflow = (
                bucket.n_bytes + (input_bytes >> bucket.depth) > self.bucket_bytes
            )
            if (
                would_overflow or 1 << bucket.depth < n_tasks
            ) and bucket.depth < self.key_bits:
                pending += bucket.halves()
            else:
                directory.put(bucket)
        return directory

    def _commit(self, directory: BucketDirectory) -> None:
        version = self.version + 1
        Location(self._spark, f"{self.folder}/directory-{version:08d}.json").write_json(
            {
                "version": version,
                "key_bits": self.key_bits,
                "buckets": directory.buckets(),
            }
        )
        self.version, self.directory = version, directory


def find_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row.

    Texts are compared byte for byte, without truncation, after collapsing each run of ASCII
    whitespace to one space. Null is treated as the empty string. Exactly one row per group is
    marked ``kept``, even if rows are fully duplicated: the one with the smallest id, nulls last.
    Empty input produces an empty result.
    """
    return HashIndex(docs.sparkSession).insert(docs, id_col, text_col)


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all their columns.

    Rows with a null id cannot be matched to a result, so one is retained per distinct text.
    """
    duplicate_ids = (
        find_exact_duplicates(docs, id_col, text_col)
        .where("doc_id != keep_id")
        .select("doc_id")
    )
    return deduplicate_by_id_and_text(
        exclude_ids(docs, id_col, duplicate_ids), id_col, text_col
    )


def _normalise_whitespace(text: bytes | None) -> bytes:
    translated = (text or b"").translate(_TO_SPACES)
    return re.sub(b"  +", b" ", translated) if b"  " in translated else translated


def _nulls_last_key(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


@dataclass
class _DedupCandidate:
    number: int
    first_id: int | None
    size: int = 1


def _emit_candidates(
    batches: Iterable[pa.RecordBatch], owners: np.ndarray, key_bits: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate duplicates within a partition and route each candidate to its key's owner.

    Input rows must be sorted by ascending id.
    """
    depth = len(owners).bit_length() - 1
    ticket_ids = count(TaskContext.get().partitionId() << 32)
    candidates: dict[bytes, _DedupCandidate] = {}

    def pop_candidate(text: bytes) -> tuple:
        candidate = candidates.pop(text)
        hash_prefix = int.from_bytes(hashlib.sha256(text).digest()[:8]) >> (
            64 - key_bits
        )
        key = hash_prefix << (KEY_BITS - key_bits)
        owner = owners[key >> (KEY_BITS - depth)]
        return owner, candidate.number, candidate.first_id, key, text, candidate.size

    def to_batches(rows: list[tuple]) -> list[pa.RecordBatch]:
        return (
            [pa.record_batch(list(zip(*rows, strict=True)), schema=_OFFER)]
            if rows
            else []
        )

    for batch in slices(batches):
        rows, texts = [], map(
            _normalise_whitespace, batch["text"].cast(pa.large_binary()).to_pylist()
        )
        for doc_id, text in zip(batch["doc_id"].to_pylist(), texts, strict=True):
            if candidate := candidates.get(text):
                candidate.size += 1
                # Duplicate rows can pass through any task, so salt them to avoid skew.
                salted_owner = owners[
                    hash((candidate.number, candidate.size)) % len(owners)
                ]
                rows.append((salted_owner, candidate.number, doc_id, None, None, None))
            else:
                candidates[text] = _DedupCandidate(next(ticket_ids), doc_id)
        # Buffer the most frequent texts until the task ends, so that each is emitted only once.
        by_frequency = sorted(candidates, key=lambda text: -candidates[text].size)
        cumulative_bytes = accumulate(len(text) + _ENTRY_BYTES for text in by_frequency)
        n_buffered = sum(n_bytes <= _WAITING_BYTES for n_bytes in cumulative_bytes)
        yield from to_batches(
            rows + [pop_candidate(text) for text in by_frequency[n_buffered:]]
        )
    yield from to_batches([pop_candidate(text) for text in list(candidates)])


@dataclass
class _IndexEntry:
    key: int
    text: bytes
    keep_id: int | None
    size: int
    is_new: bool = False
    # The smallest ``(doc_id, ticket)`` for this text in the current batch.
    best: tuple[float, float] = (float("inf"), float("inf"))


class _BucketProcessor(NamedTuple):
    """Merges candidates into a bucket, running in the task that owns the bucket's key range."""

    folder: str
    buckets: list[Bucket]
    bucket_bytes: int
    key_bits: int

    def settle(
        self, number: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bucket, chains, processed = self.buckets[number], None, []
        for batch in batches:
            duplicates = batch.filter(batch["text"].is_null()).select(
                ["ticket", "doc_id"]
            )
            yield pa.RecordBatch.from_pylist(duplicates.to_pylist(), _ANSWER)
            for candidate in batch.filter(batch["text"].is_valid()).to_pylist():
                chains = chains or self._load(bucket)
                entry = self._enter(chains[candidate["key"]], candidate)
                processed.append((candidate["ticket"], candidate["doc_id"], entry))
        if not processed:
            return
        results = [
            {
                "ticket": ticket,
                "doc_id": doc_id,
                "keep_id": entry.keep_id,
                "group_size": entry.size,
                "kept": ticket == entry.best[1] and doc_id == entry.keep_id,
                "text_sha256": hashlib.sha256(entry.text).hexdigest(),
            }
            for ticket, doc_id, entry in processed
        ]
        entries = [entry for chain in chains.values() for entry in chain]
        results += [
            {"bucket": json.dumps(new_bucket)}
            for new_bucket in self._store(bucket, entries)
        ]
        yield pa.RecordBatch.from_pylist(results, _ANSWER)

    @staticmethod
    def _enter(chain: list[_IndexEntry], candidate: dict) -> _IndexEntry:
        entry = next(
            (entry for entry in chain if entry.text == candidate["text"]), None
        )
        if entry is None:
            entry = _IndexEntry(
                candidate["key"], candidate["text"], None, 0, is_new=True
            )
            chain.append(entry)
        entry.size += candidate["size"]
        if (
            sort_key := (_nulls_last_key(candidate["doc_id"]), candidate["ticket"])
        ) < entry.best:
            entry.best = sort_key
            if entry.is_new:
                entry.keep_id = candidate["doc_id"]
        return entry

    def _load(self, bucket: Bucket) -> dict[int, list[_IndexEntry]]:
        chains = defaultdict(list)
        if bucket.file:
            table = pq.ParquetFile(
                pa.BufferReader(read(self.folder, bucket.file))
            ).read()
            for row in table.to_pylist():
                if bucket.holds(row["key"]):
                    chains[row["key"]].append(_IndexEntry(**row))
        return chains

    def _store(self, bucket: Bucket, entries: list[_IndexEntry]) -> Iterator[Bucket]:
        """Write the entries to Parquet, recursively splitting the bucket while it overflows."""
        # Cap each entry's counted size. Splitting cannot shrink a single oversized text, which
        # would otherwise keep doubling the directory.
        max_entry_bytes = self.bucket_bytes // 4
        n_bytes = sum(
            min(len(entry.text) + _ENTRY_BYTES, max_entry_bytes) for entry in entries
        )
        if n_bytes > self.bucket_bytes and bucket.depth < self.key_bits:
            for child in bucket.halves():
                yield from self._store(
                    child, [entry for entry in entries if child.holds(entry.key)]
                )
            return
        columns = {
            name: [getattr(entry, name) for entry in entries]
            for name in _BUCKET_FILE.names
        }
        sink = pa.BufferOutputStream()
        table = pa.table(columns, _BUCKET_FILE)
        pq.write_table(table, sink, compression="zstd", use_dictionary=False)
        file = write_unique_file(self.folder, ".parquet", sink.getvalue())
        yield bucket._replace(file=file, n_bytes=n_bytes)
