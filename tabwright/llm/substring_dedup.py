"""Substring deduplication using content-defined chunking.

Each text is split at local minima of a rolling gear hash. Chunk boundaries depend only on nearby
content, so a passage produces the same chunks regardless of its position, and an insertion affects
only the surrounding chunks. Chunks are matched by 128-bit digest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    lead,
    lit,
    octet_length,
    rank,
    size,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from tabwright.llm.support.arrays import runs, splitmix64
from tabwright.llm.support.frames import select_id_and_text, materialise
from tabwright.llm.support.texts import slices, to_bytes

# About 20 words. Common phrases are shorter, while 50-word passages nearly always reach this size.
MIN_SPAN_BYTES = 128

# A 16-bit gear hash depends only on the last 16 bytes.
_GEAR_WINDOW_BYTES = 16
_GEAR_TABLE = (splitmix64(np.arange(256)) >> 48).astype(np.uint16)
# Hashes below this threshold (1 in 32) mark fallback chunk boundaries in text without spaces.
_RARE_HASH_THRESHOLD = 1 << 11
_SPANS_TYPE = "array<struct<start:int,end:int>>"


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash ``h = (h << 1) + GEAR[byte]`` at each byte by window doubling."""
    hashes = _GEAR_TABLE[data]
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] << width
    return hashes


@dataclass(frozen=True)
class Chunker:
    """Splits texts at word boundaries into chunks of ``min_bytes`` to ``max_bytes``.

    In each window of ``window_words`` words, the word with the lowest hash is a candidate boundary
    (winnowing, Schleimer et al., 2003). Unlike a hash threshold, this bounds the gap between
    candidates, so only a few words at each end of a passage can share a chunk with other text.

    If there is no candidate, as in scripts without spaces, the hash selects a character boundary
    instead. Failing that, the chunk ends at its maximum size. Characters are never split.
    """

    min_bytes: int = _GEAR_WINDOW_BYTES
    max_bytes: int = 128
    window_words: int = 10

    def __post_init__(self) -> None:
        if (
            not _GEAR_WINDOW_BYTES <= self.min_bytes <= self.max_bytes - 4
            or self.window_words < 1
        ):
            raise ValueError(
                f"need {_GEAR_WINDOW_BYTES} <= min_bytes <= max_bytes - 4 and window_words >= 1"
            )

    def cuts(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return the chunk boundary offsets for a buffer of concatenated texts."""
        byte_values = np.frombuffer(data, np.uint8)
        hashes = compute_gear_hashes(byte_values)
        is_char_end = np.append((byte_values[1:] & 0xC0) != 0x80, True)
        word_candidates = self._winnow(byte_values <= 32, hashes, offsets).tobytes()
        char_candidates = (is_char_end & (hashes < _RARE_HASH_THRESHOLD)).tobytes()
        char_ends = is_char_end.tobytes()

        boundaries = [0]
        for start, end in pairwise(offsets.tolist()):
            while start < end:
                first = start + self.min_bytes - 1
                limit = min(start + self.max_bytes, end)
                last = word_candidates.find(1, first, limit)
                if last < 0 and limit < end:
                    last = char_candidates.find(1, first, limit)
                    if last < 0:
                        last = char_ends.rfind(1, first, limit)
                start = last + 1 if last >= 0 else limit
                boundaries.append(start)
        return np.array(boundaries)

    def _winnow(
        self, is_space: np.ndarray, hashes: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Mark the space with the lowest hash in each window of a text. Ties go to the first."""
        spaces = np.flatnonzero(is_space)
        text_starts = np.repeat(offsets[:-1], np.diff(np.searchsorted(spaces, offsets)))
        # Skip the first hashes of each text, which still depend on the previous text.
        has_full_window = spaces - text_starts >= _GEAR_WINDOW_BYTES - 1
        spaces = spaces[has_full_window]
        text_starts = text_starts[has_full_window]
        sort_keys = hashes[spaces].astype(np.int64) << 32 | spaces
        num_windows = max(0, len(spaces) - self.window_words + 1)
        min_keys = reduce(
            np.minimum,
            (sort_keys[k : k + num_windows] for k in range(self.window_words)),
        )
        in_same_text = text_starts[:num_windows] == text_starts[self.window_words - 1 :]
        is_candidate = np.zeros(len(hashes), bool)
        is_candidate[min_keys[in_same_text] & 0xFFFFFFFF] = True
        return is_candidate


def find_repeated_spans(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_span_bytes: int = MIN_SPAN_BYTES,
    chunker: Chunker = Chunker(),
) -> DataFrame:
    """Return ``(doc_id, shared_spans, removed_spans)`` for documents that have a repeated chunk.

    Spans are ``[start, end)`` in UTF-8 bytes. A shared span is a run of chunks that each occur more
    than once in the corpus. A removed span is a run of chunks that each have an earlier occurrence,
    ordered by id and then offset. Runs shorter than ``min_span_bytes`` are treated as common
    phrases and omitted.
    """
    # Sort so that a retried task sees the same slices and flags the same local duplicates.
    texts = (
        select_id_and_text(docs, id_col, text_col)
        .dropna()
        .sortWithinPartitions("doc_id")
    )
    chunks = texts.mapInArrow(
        partial(_split_into_chunks, chunker=chunker),
        "high long, low long, doc_id long, start int, end int, is_copy boolean, has_copy boolean",
    )
    # Salt known duplicates to avoid skew, as they need no further comparison. Even a passage that
    # occurs in every document then sends only one row per input slice to the same window partition.
    salt = when(col("is_copy"), col("doc_id"))
    digest_window = Window.partitionBy("high", "low", salt).orderBy("doc_id", "start")
    is_copy = col("is_copy") | (rank().over(digest_window) > 1)
    has_copy = col("has_copy") | lead("start").over(digest_window).isNotNull()
    repeated_chunks = chunks.withColumns(
        {"is_copy": is_copy, "has_copy": has_copy}
    ).filter("is_copy OR has_copy")
    span = struct("start", "end")
    duplicate_span = when(col("is_copy"), span)
    return repeated_chunks.groupBy("doc_id").agg(
        _merge_adjacent_chunks(collect_set(span), min_span_bytes).alias("shared_spans"),
        _merge_adjacent_chunks(collect_set(duplicate_span), min_span_bytes).alias(
            "removed_spans"
        ),
    )


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_span_bytes: int = MIN_SPAN_BYTES,
    chunker: Chunker = Chunker(),
) -> DataFrame:
    """Keep the first occurrence of each repeated passage and remove the rest.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``shared_bytes``,
    ``removed_bytes`` and ``removed_spans``, as defined by ``find_repeated_spans``. The ends of a
    passage are kept if they share a chunk with other text.

    Null texts, empty texts and rows with a null id are returned unchanged. Texts are never
    truncated, and passages repeated within one text are also removed. Duplicate rows count as
    shared text but are not deduplicated against each other, so they all get the same result.
    Empty input produces an empty DataFrame.
    """
    spans = materialise(
        find_repeated_spans(docs, id_col, text_col, min_span_bytes, chunker), "spans"
    )
    joined = select_id_and_text(docs, id_col, text_col).join(spans, "doc_id", "left")
    removed_spans = coalesce("removed_spans", array().cast(_SPANS_TYPE))
    text = when(
        size(removed_spans) > 0, _remove_spans(col("text"), removed_spans)
    ).otherwise(col("text"))
    return joined.select(
        "doc_id",
        text.alias("text"),
        coalesce(_sum_span_lengths(col("shared_spans")), lit(0)).alias("shared_bytes"),
        _sum_span_lengths(removed_spans).alias("removed_bytes"),
        removed_spans.alias("removed_spans"),
    )


def _split_into_chunks(
    batches: Iterable[pa.RecordBatch], chunker: Chunker
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, offsets = to_bytes(batch["text"])
        if not data:
            continue
        boundaries = chunker.cuts(data, offsets)
        digests = [
            xxhash.xxh3_128_digest(data[a:b]) for a, b in pairwise(boundaries.tolist())
        ]
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        order = np.lexsort((low, high))
        row_indices = np.searchsorted(offsets, boundaries[:-1], side="right")[order] - 1
        high = high[order]
        low = low[order]
        doc_ids = batch["doc_id"].to_numpy()[row_indices]
        starts = boundaries[order] - offsets[row_indices]
        ends = boundaries[order + 1] - offsets[row_indices]
        run_starts, counts = runs(high, low)
        first_indices = np.repeat(run_starts, counts)
        yield pa.record_batch(
            {
                "high": high,
                "low": low,
                "doc_id": doc_ids,
                "start": starts.astype(np.int32),
                "end": ends.astype(np.int32),
                "is_copy": (doc_ids != doc_ids[first_indices])
                | (starts != starts[first_indices]),
                "has_copy": np.repeat(counts > 1, counts),
            }
        )


def _merge_adjacent_chunks(chunks: Column, min_bytes: int) -> Column:
    """Merge a text's adjacent chunks into spans and keep those of at least ``min_bytes``."""
    starts, ends = chunks["start"], chunks["end"]
    merged = arrays_zip(
        sort_array(array_except(starts, ends)), sort_array(array_except(ends, starts))
    )
    return F.filter(
        merged.cast(_SPANS_TYPE), lambda span: span["end"] - span["start"] >= min_bytes
    )


def _sum_span_lengths(spans: Column) -> Column:
    zero = lit(0).cast("long")
    return aggregate(spans, zero, lambda acc, span: acc + span["end"] - span["start"])


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], octet_length(text))
    segments = zip_with(
        starts,
        ends,
        lambda start, end: substring(text.cast("binary"), start + 1, end - start).cast(
            "string"
        ),
    )
    return array_join(segments, "")
