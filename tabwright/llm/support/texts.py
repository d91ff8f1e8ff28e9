"""Vectorised byte conversion, tokenisation and shingling for text batches within a task."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tabwright.llm.support.arrays import (
    expand_counts,
    extend_hash,
    lengths_to_offsets,
    splitmix64,
)

# Maximum bytes of text that a task processes at a time. A longer text gets its own slice.
SLICE_BYTES = 8 << 20
# Small enough for the intermediate arrays to fit in the CPU cache.
_CACHE_SLICE_BYTES = 1 << 18
_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def build_byte_table(separators: Iterable[int] = b"", lower: bool = True) -> bytes:
    """Build a ``bytes.translate`` table mapping separators to spaces, and A-Z to a-z if ``lower``."""
    table = bytearray(bytes(range(256)).lower() if lower else range(256))
    for separator in separators:
        table[separator] = ord(" ")
    return bytes(table)


# Word delimiters are either ASCII whitespace only, or all non-alphanumeric ASCII characters.
WHITESPACE_BYTE_TABLE = build_byte_table(string.whitespace.encode())
ALPHANUMERIC_BYTE_TABLE = build_byte_table(
    [*range(32), *string.punctuation.encode(), 127]
)


def iter_slice_bounds(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices that each cover at most ``max_bytes`` of text, or a single oversized row."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        max_stop = (
            np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1
        )
        stop = max(start + 1, int(max_stop))
        yield slice(start, stop)
        start = stop


def release_memory() -> None:
    """Return freed Arrow and NumPy memory to the OS. Reused workers would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices, limiting the ``text`` column to ``SLICE_BYTES``."""
    release_memory()
    for batch in batches:
        for bounds in iter_slice_bounds(batch["text"]):
            yield batch[bounds]
    release_memory()


def to_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and their offsets. Nulls are treated as empty."""
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    texts = texts.fill_null("").cast(pa.large_string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def from_bytes(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from concatenated bytes and offsets. The inverse of ``to_bytes``."""
    offset_buffer = pa.py_buffer(np.ascontiguousarray(offsets, np.int64))
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, offset_buffer, pa.py_buffer(data)
    )


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)


def split_words(
    texts: pa.Array, byte_table: bytes = WHITESPACE_BYTE_TABLE
) -> TokenizedTexts:
    """Translate the texts' bytes with ``byte_table`` and split them on ASCII whitespace."""
    data, offsets = to_bytes(texts)
    tokens = pc.ascii_split_whitespace(from_bytes(data.translate(byte_table), offsets))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(is_word).dictionary_encode()
    token_offsets = tokens.offsets.to_numpy()
    num_empty_before = np.searchsorted(np.flatnonzero(~is_word), token_offsets)
    return TokenizedTexts(
        encoded.indices.to_numpy(), token_offsets - num_empty_before, encoded.dictionary
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, split on ASCII whitespace, and each text's word offsets.

    ASCII letters are lowercased. No vocabulary is built, so this is several times faster than
    ``split_words``: words are read eight bytes at a time, and most need only one read.
    """
    data, offsets = to_bytes(texts)
    padded = data.translate(WHITESPACE_BYTE_TABLE) + b" " * 8
    in_word = np.frombuffer(padded, np.uint8, len(data) + 1) != ord(" ")
    continues_word = in_word & np.roll(in_word, 1)
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word ^ continues_word)
    lengths = np.flatnonzero(in_word[:-1] ^ continues_word[1:]) + 1 - starts

    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    hashes = extend_hash(
        lengths.view(np.uint64),
        uint64_view[starts] & _BYTE_MASKS.take(lengths, mode="clip"),
    )
    long_words = np.flatnonzero(lengths > 8)
    word_indices, block_indices = expand_counts((lengths[long_words] - 1) // 8)
    byte_offsets = 8 * block_indices + 8
    tail_blocks = uint64_view[starts[long_words][word_indices] + byte_offsets]
    tail_blocks &= _BYTE_MASKS.take(
        lengths[long_words][word_indices] - byte_offsets, mode="clip"
    )
    tail_hashes = np.add.reduceat(
        extend_hash(splitmix64(byte_offsets), tail_blocks),
        np.flatnonzero(block_indices == 0),
    )
    hashes[long_words] = extend_hash(hashes[long_words], tail_hashes)
    return hashes, np.searchsorted(starts, offsets)


def split_hashed_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenise like ``split_words``, but store hashes from ``hash_words`` to save memory."""
    hashed_slices = [
        hash_words(texts[bounds])
        for bounds in iter_slice_bounds(texts, _CACHE_SLICE_BYTES)
    ]
    codes, vocabulary = pd.factorize(
        np.concatenate([hashes for hashes, _ in hashed_slices])
    )
    lengths = np.concatenate([np.diff(offsets) for _, offsets in hashed_slices])
    return TokenizedTexts(codes, lengths_to_offsets(lengths), pa.array(vocabulary))


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, with offsets.

    A text with fewer words has one shingle containing all of them. A text with no words has none.
    """
    shingles = [np.zeros(0, np.uint64)]
    for bounds in iter_slice_bounds(texts, _CACHE_SLICE_BYTES):
        word_hashes, offsets = hash_words(texts[bounds])
        # Hash the n-gram starting at each word, for every n up to `width`.
        ngram_hashes = [word_hashes]
        for shift in range(1, width):
            ngram_hashes.append(extend_hash(ngram_hashes[-1][:-1], word_hashes[shift:]))
        for start, stop in pairwise(offsets.tolist()):
            length = max(1, min(width, stop - start))
            shingles.append(
                np.sort(ngram_hashes[length - 1][start : stop - length + 1])
            )
    hashes = np.concatenate(shingles)
    offsets = np.cumsum(list(map(len, shingles)))
    is_duplicate = np.append(hashes == np.roll(hashes, 1), False)
    is_duplicate[offsets] = False
    return hashes[~is_duplicate[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_duplicate), offsets
    )
