"""Prefix filtering: find each document's rarest shingles, which any similar document must overlap.

Shingles are ordered by document frequency across the whole corpus. A shingle that occurs in only
one document sorts first and cannot match anything, so it is counted but not stored. Most documents
have a prefix made up entirely of such shingles, and are pruned before the similarity join.

Shingles are encoded as tokens: a shard number plus 32 more bits of their hash. A token collision
only overestimates a shingle's frequency, which can add candidates but never causes false negatives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from tabwright.llm.support.arrays import (
    expand_counts,
    find_sorted,
    lengths_to_offsets,
    runs,
    splitmix64,
)
from tabwright.llm.support.blocks import (
    BLOCK_SCHEMA,
    Router,
    concat_blocks,
    assign_shards,
)
from tabwright.llm.support.frames import compute_shard_count, count_text_bytes
from tabwright.llm.support.texts import compute_shingle_sets, slices

BITMAP_WORDS = 32

_BYTES_PER_WORD = 6
# A shingle is hot if it would fill an eighth of a shard. This is its expected count in the sample.
_MIN_SAMPLE_OCCURRENCES = 64
_MAX_HOT_SHINGLES = 1_000_000
_HOT_SHINGLE_COUNT = 1 << 24


def compute_shingle_prefixes(
    texts: DataFrame, width: int, threshold: Fraction, shard_bytes: int
) -> DataFrame:
    """Return ``(doc_id, n_unique, prefix, bitmap)`` for documents that may have a near-duplicate.

    ``n_unique`` counts the shingles that occur in no other document, and ``prefix`` lists the
    prefix tokens that follow them. Each non-unique token flips one bit of ``bitmap``, so the
    Hamming distance between two bitmaps is a lower bound on the number of such tokens in which the
    documents differ.
    """
    text_bytes = count_text_bytes(texts)
    num_shards = compute_shard_count(texts.sparkSession, text_bytes, shard_bytes)
    router = Router(num_shards)
    hot = _find_hot_shingles(
        texts, width, text_bytes // _BYTES_PER_WORD // num_shards // 8
    )

    def count_tokens(blocks: pa.Table) -> pa.Table:
        return pa.table(_count_shard_tokens(blocks, router))

    def build_shard_prefixes(blocks: pa.Table) -> pa.Table:
        return _build_prefixes(blocks, threshold)

    tokens = texts.mapInArrow(
        partial(_partition_shingles, width=width, router=router, hot=hot), BLOCK_SCHEMA
    )
    shared_tokens = router.deliver(tokens).applyInArrow(count_tokens, BLOCK_SCHEMA)
    schema = "doc_id long, n_unique long, prefix array<long>, bitmap binary"
    return router.deliver(shared_tokens).applyInArrow(build_shard_prefixes, schema)


def _find_hot_shingles(texts: DataFrame, width: int, hot_threshold: int) -> np.ndarray:
    """Return the sorted hashes of shingles that are too frequent to count in a single task.

    Hot shingles are ranked last without being counted. The matched pairs are the same whichever
    shingles are treated as hot, so it is safe to find them from a sample and to cap their number.
    """
    sample_modulus = max(1, hot_threshold // _MIN_SAMPLE_OCCURRENCES)

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, counts = np.unique(
                compute_shingle_sets(batch["text"], width)[0], return_counts=True
            )
            yield pa.record_batch({"shingle": hashes.view(np.int64), "seen": counts})

    top_shingles = (
        texts.filter(pmod(xxhash64("doc_id"), lit(sample_modulus)) == 0)
        .mapInArrow(count_shingles, "shingle long, seen long")
        .groupBy("shingle")
        .agg(F.sum("seen").alias("seen"))
        .filter(col("seen") >= _MIN_SAMPLE_OCCURRENCES // 2)
        .orderBy(desc("seen"), "shingle")
        .limit(_MAX_HOT_SHINGLES)
    )
    return np.sort(top_shingles.toArrow()["shingle"].to_numpy().view(np.uint64))


def _partition_shingles(
    batches: Iterable[pa.RecordBatch], width: int, router: Router, hot: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Partition shingles by hash for counting, salting hot ones by document id to avoid skew."""
    for batch in slices(batches):
        hashes, offsets = compute_shingle_sets(batch["text"], width)
        set_sizes = np.diff(offsets)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), set_sizes)
        is_hot = find_sorted(hot, hashes) >= 0
        shard_ids = assign_shards(hashes, router.shards)
        shard_ids[is_hot] = assign_shards(splitmix64(doc_ids[is_hot]), router.shards)
        yield router.deal(
            shard_ids,
            [
                doc_ids,
                np.repeat(set_sizes, set_sizes),
                hashes.astype(np.uint32),
                is_hot,
            ],
        )


def _count_shard_tokens(blocks: pa.Table, router: Router) -> pa.RecordBatch:
    """Count one shard's tokens and repartition the non-unique ones by document id."""
    doc_ids, set_sizes, keys, is_hot = concat_blocks(blocks["block"])
    tokens = np.where(is_hot, router.shards, blocks["shard"][0].as_py()) << 32 | keys
    _, inverse, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    counts = np.where(is_hot, _HOT_SHINGLE_COUNT, counts[inverse])
    doc_ids, set_sizes, counts, tokens = (
        arr[counts > 1] for arr in (doc_ids, set_sizes, counts, tokens)
    )
    return router.deal(
        assign_shards(splitmix64(doc_ids), router.shards),
        [doc_ids, set_sizes, counts, tokens],
    )


def _build_prefixes(blocks: pa.Table, threshold: Fraction) -> pa.Table:
    records = concat_blocks(blocks["block"])
    _, inverse, n_shared = np.unique(
        records[0], return_inverse=True, return_counts=True
    )
    doc_ids, set_sizes, counts, tokens = records[
        :, n_shared[inverse] >= _compute_min_overlap(records[1], threshold)
    ]
    order = np.lexsort((tokens, counts, doc_ids))
    doc_ids = doc_ids[order]
    set_sizes = set_sizes[order]
    tokens = tokens[order]

    # Deduplicate repeated input rows. If a row occurs k times, each of its tokens appears here k
    # times, since none of them was dropped as unique.
    doc_starts, lengths = runs(doc_ids)
    doc_idx, rank = expand_counts(lengths)
    is_first_copy = rank % -(-lengths // set_sizes[doc_starts])[doc_idx] == 0
    doc_ids = doc_ids[is_first_copy]
    set_sizes = set_sizes[is_first_copy]
    tokens = tokens[is_first_copy]

    doc_starts, n_shared = runs(doc_ids)
    doc_idx, rank = expand_counts(n_shared)
    lengths = (
        n_shared - _compute_min_overlap(set_sizes[doc_starts], threshold) + 1
    ).clip(min=0)
    bitmaps = np.zeros((len(doc_starts), BITMAP_WORDS), np.int64)
    np.bitwise_xor.at(
        bitmaps, (doc_idx, (tokens >> 6) % BITMAP_WORDS), 1 << (tokens & 63)
    )
    prefixes = pa.ListArray.from_arrays(
        lengths_to_offsets(lengths), tokens[rank < lengths[doc_idx]]
    )
    return pa.table(
        {
            "doc_id": doc_ids[doc_starts],
            "n_unique": set_sizes[doc_starts] - n_shared,
            "prefix": prefixes,
            "bitmap": pa.array([bitmap.tobytes() for bitmap in bitmaps], pa.binary()),
        }
    )


def _compute_min_overlap(set_sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum number of shingles each set must share with another to meet the threshold."""
    return -(-set_sizes * threshold.numerator // threshold.denominator)
