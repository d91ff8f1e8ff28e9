"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is partitioned by document into segments of bounded size, each stored as one row of a
Parquet table. A segment has its own term dictionary and a sorted list of positions for each term.
As a result, building and searching need no shuffle, and even the most frequent terms cause no data
skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, inline, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from tabwright.llm.support.arrays import (
    expand_counts,
    expand_counts_in_batches,
    lengths_to_offsets,
)
from tabwright.llm.support.blocks import pack_columns, unpack_columns
from tabwright.llm.support.frames import column, select_id_and_text, materialise
from tabwright.llm.support.texts import (
    ALPHANUMERIC_BYTE_TABLE,
    TokenizedTexts,
    from_bytes,
    slices,
    split_words,
    to_bytes,
)
from tabwright.runtime import new_scratch_path

_SEGMENT_SCHEMA = (
    "doc_ids array<long>, doc_lengths array<long>, terms binary, term_offsets binary, "
    "postings binary"
)
# Each row is megabytes in size, so the writer must check the row group size after every row.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}
_CANDIDATE_BATCH_SIZE = 1 << 20


class PhraseIndex:
    """A phrase index stored in a directory that all executors can access.

    Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(path)

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        path: str | None = None,
    ) -> PhraseIndex:
        """Index all words in ``docs``, writing to a new ``path`` (default: shared scratch)."""
        path = path or new_scratch_path(docs.sparkSession, "phrase-index")
        segments = select_id_and_text(docs, id_col, text_col).mapInArrow(
            _build_index_segments, _SEGMENT_SCHEMA
        )
        segments.write.options(**_WRITE_OPTIONS).parquet(path)
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return ``(doc_id, n_words)`` for each indexed row."""
        id_length_pairs = inline(arrays_zip("doc_ids", "doc_lengths"))
        return self._segments.select(id_length_pairs).toDF("doc_id", "n_words")

    def search(
        self,
        queries: DataFrame,
        id_col: str = "query_id",
        text_col: str = "text",
        window: int | None = None,
        slop: int = 0,
        block_bytes: int = 4 << 20,
    ) -> DataFrame:
        """Return ``(doc_id, query_id, start, end)`` for each matching word span ``[start, end)``.

        By default, each query is a single phrase. With ``window``, every n-gram of that many words
        is a phrase, and a shorter query is still a single phrase. A query with no words matches
        nothing. A phrase matches where its words occur in order, with at most ``slop`` intervening
        words in total. Overlapping matches of the same query are merged.

        Queries are sent to the tasks in blocks of about ``block_bytes``. Each block requires one
        scan of the index.
        """
        if slop < 0 or (window is not None and window < 1):
            raise ValueError("slop must not be negative and window must be positive")
        queries = queries.select(
            column(id_col).alias("query_id"),
            column(text_col).cast("string").alias("text"),
        )
        schema = f"doc_id long, query_id {queries.dtypes[0][1]}, start long, end long"
        match_dfs = []
        for query_block in _iter_query_blocks(queries, block_bytes):
            search_fn = partial(
                _search_segments, queries=query_block, window=window, slop=slop
            )
            match_dfs.append(
                materialise(self._segments.mapInArrow(search_fn, schema), "matches")
            )
        return reduce(DataFrame.union, match_dfs)


def _iter_query_blocks(
    queries: DataFrame, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition the queries into one or more blocks, collecting one block at a time."""
    row_bytes = octet_length("text").cast("long") + 16
    num_blocks = (queries.agg(F.sum(row_bytes)).first()[0] or 0) // block_bytes + 1
    schema = to_arrow_schema(queries.schema)
    assigned_block = pmod(xxhash64("query_id", "text"), lit(num_blocks))
    for block_id in range(num_blocks):
        rows = (
            queries.dropna(subset="text")
            .where(assigned_block == block_id)
            .distinct()
            .collect()
        )
        yield pa.RecordBatch.from_pylist([row.asDict() for row in rows], schema)


def _build_index_segments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = split_words(batch["text"], ALPHANUMERIC_BYTE_TABLE)
        num_words = len(words.codes)
        terms, term_offsets = to_bytes(words.vocabulary)
        postings = np.sort(
            words.codes.astype(np.int64) * num_words + np.arange(num_words)
        )
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "doc_lengths": pa.ListArray.from_arrays([0, len(batch)], words.lengths),
                "terms": [terms],
                "term_offsets": [pack_columns([term_offsets])],
                "postings": [pack_columns([postings])],
            }
        )


class _Segment(NamedTuple):
    """An index segment. Positions are word offsets into its concatenated documents.

    All posting lists are stored in one sorted array, encoded as ``term * size + position``.
    """

    doc_ids: pa.Array
    doc_offsets: np.ndarray
    terms: pa.Array
    postings: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch, row_idx: int) -> _Segment:
        term_offsets = unpack_columns(batch["term_offsets"][row_idx].as_py())[0]
        return cls(
            batch["doc_ids"][row_idx].values,
            lengths_to_offsets(batch["doc_lengths"][row_idx].values.to_numpy()),
            from_bytes(batch["terms"][row_idx].as_py(), term_offsets),
            np.append(
                unpack_columns(batch["postings"][row_idx].as_py())[0],
                np.iinfo(np.int64).max,
            ),
        )

    @property
    def size(self) -> int:
        return int(self.doc_offsets[-1])

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_offsets, positions, side="right") - 1

    def next_position(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after its given position, or else ``size``."""
        base = terms * self.size
        next_postings = self.postings[np.searchsorted(self.postings, base + positions)]
        return np.minimum(next_postings - base, self.size)

    def matches(self, phrases: np.ndarray, slop: int) -> Iterator[np.ndarray]:
        """Yield ``[phrase_idx, start, end]`` for equal-length phrases given as rows of term ids."""
        posting_starts = np.searchsorted(self.postings, phrases * self.size)
        counts = (
            np.searchsorted(self.postings, (phrases + 1) * self.size) - posting_starts
        )
        rarest_offsets, *other_offsets = np.argsort(counts, axis=1).T
        all_rows = np.arange(len(phrases))
        posting_starts = posting_starts[all_rows, rarest_offsets]
        counts = counts[all_rows, rarest_offsets]

        for phrase_idx, candidate_idx in expand_counts_in_batches(
            counts * (slop + 1), _CANDIDATE_BATCH_SIZE
        ):
            # The rarest term's positions, minus its offset in the phrase, give all candidate starts.
            posting_idx, gap = np.divmod(candidate_idx, slop + 1)
            start = (
                self.postings[posting_starts[phrase_idx] + posting_idx] % self.size
                - rarest_offsets[phrase_idx]
                - gap
            )
            phrase_idx = phrase_idx[start >= 0]
            start = start[start >= 0]
            for offsets in other_offsets:
                expected_pos = start + offsets[phrase_idx]
                within_slop = (
                    self.next_position(
                        phrases[phrase_idx, offsets[phrase_idx]], expected_pos
                    )
                    <= expected_pos + slop
                )
                phrase_idx = phrase_idx[within_slop]
                start = start[within_slop]

            # Remaining candidates must also be in order, within the slop and inside one document.
            is_valid = self.next_position(phrases[phrase_idx, 0], start) == start
            end = start + 1
            for terms in phrases.T[1:]:
                end = self.next_position(terms[phrase_idx], end) + 1
            is_valid &= end - start <= phrases.shape[1] + slop
            is_valid &= end <= self.doc_offsets[self.document_at(start) + 1]
            yield np.stack([phrase_idx, start, end])[:, is_valid]


def _iter_query_phrases(
    words: TokenizedTexts, window: int | None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query indices and word codes of the distinct phrases, grouped by phrase length."""
    widths = np.minimum(words.lengths, window) if window else words.lengths
    for width in np.unique(widths[widths > 0]):
        query_idx, word_offset = expand_counts(
            np.where(widths == width, words.lengths - width + 1, 0)
        )
        codes = words.codes[
            (words.offsets[query_idx] + word_offset)[:, None] + np.arange(width)
        ]
        distinct_phrases = np.unique(
            np.column_stack([query_idx.astype(codes.dtype), codes]), axis=0
        )
        yield distinct_phrases[:, 0], distinct_phrases[:, 1:]


def _merge_overlapping_spans(spans: np.ndarray, segment_size: int) -> np.ndarray:
    """Merge overlapping spans of the same query. Each column is ``[query_idx, start, end]``."""
    query_idx, start, end = spans[:, np.lexsort(spans[::-1])]
    running_max_end = np.maximum.accumulate(query_idx * segment_size + end)
    group_starts = np.flatnonzero(
        query_idx * segment_size + start
        >= np.append(-1, running_max_end[:-1])[: len(running_max_end)]
    )
    return np.stack(
        [
            query_idx[group_starts],
            start[group_starts],
            np.maximum.reduceat(end, group_starts),
        ]
    )


def _search_segments(
    batches: Iterable[pa.RecordBatch],
    queries: pa.RecordBatch,
    window: int | None,
    slop: int,
) -> Iterator[pa.RecordBatch]:
    words = split_words(queries["text"], ALPHANUMERIC_BYTE_TABLE)
    phrase_groups = list(_iter_query_phrases(words, window))
    for batch in batches:
        for row_idx in range(len(batch)):
            segment = _Segment.read(batch, row_idx)
            code_to_term = (
                pc.index_in(words.vocabulary, segment.terms).fill_null(-1).to_numpy()
            )
            spans = [np.zeros((3, 0), np.int64)]
            for phrase_to_query, codes in phrase_groups:
                in_vocab_idx = np.flatnonzero((code_to_term[codes] >= 0).all(axis=1))
                for matches in segment.matches(
                    code_to_term[codes[in_vocab_idx]].astype(np.int64), slop
                ):
                    matches[0] = phrase_to_query[in_vocab_idx[matches[0]]]
                    spans.append(_merge_overlapping_spans(matches, segment.size))
            query_idx, start, end = _merge_overlapping_spans(
                np.hstack(spans), segment.size
            )
            doc_idx = segment.document_at(start)
            yield pa.record_batch(
                {
                    "doc_id": segment.doc_ids.take(doc_idx),
                    "query_id": queries["query_id"].take(query_idx),
                    "start": start - segment.doc_offsets[doc_idx],
                    "end": end - segment.doc_offsets[doc_idx],
                }
            )
