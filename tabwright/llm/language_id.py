"""Language identification using kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the byte n-grams of length 1 to 4 that two texts share,
normalised so that a text has similarity 1 with itself (Popescu and Ionescu, 2013). A Nyström
approximation represents each text by its similarity to a few landmark texts. A one-vs-rest ridge
regression is then solved for each language from normal equations aggregated in Spark.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    make_valid_utf8,
    row_number,
    when,
    xxhash64,
)

from tabwright.llm.support.frames import column, map_texts, materialise
from tabwright.llm.support.texts import build_byte_table, iter_slice_bounds, to_bytes
from tabwright.runtime import create_small_dataframe

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
# N-grams are hashed to this many bits. A block of texts is a dense matrix with a column per hash.
_HASH_BITS = 16
_BLOCK_ROWS, _BLOCK_BYTES = 32, 1 << 20
_LETTER_BYTE_TABLE = build_byte_table(
    [*range(32), *(string.digits + string.punctuation).encode(), 127]
)


class LanguageClassifier(NamedTuple):
    """A linear model whose ``weights`` has one row per hashed n-gram and one column per language.

    A prediction is ``presence @ landmarks.T @ coefficients``. ``weights`` is the precomputed
    product of the last two factors.
    """

    languages: list[str]
    weights: np.ndarray


def fit_language_classifier(
    docs: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    examples_per_language: int = 4_000,
    landmarks: int = 256,
    ridge: float = 0.01,
    max_languages: int = 500,
) -> LanguageClassifier:
    """Train on up to ``examples_per_language`` distinct texts per language, sampled by hash.

    The ``landmarks`` are split evenly across languages, with at least two each. Rows with a null
    language or no letters are skipped. If no rows remain, the model has no languages. Raises
    ``ValueError`` if there are more than ``max_languages``, since the model is sent to every task.
    """
    limits = examples_per_language, max_languages
    languages, examples = _sample_training_examples(
        docs, text_col, language_col, *limits
    )
    if not languages:
        return LanguageClassifier([], np.zeros((1 << _HASH_BITS, 0), np.float32))

    landmarks_df = examples.filter(col("rank") <= max(2, landmarks // len(languages)))
    packed_df = landmarks_df.select(
        "language", "rank", map_texts(_pack_presence, "binary", col("text"))
    )
    bits = np.array(
        [np.frombuffer(row[2], np.uint8) for row in sorted(packed_df.collect())]
    )
    basis, n_landmarks = _Landmarks(bits), len(bits)

    compute_partial_sums = partial(
        _compute_normal_equations, bits=bits, languages=languages
    )
    cells_df = (
        examples.mapInArrow(compute_partial_sums, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    totals = cells_df.toArrow().sort_by("cell")[1].to_numpy()
    gram, targets = np.hsplit(totals.reshape(n_landmarks, -1), [n_landmarks])

    # In the whitened Nyström features this is an ordinary, well-conditioned ridge regression.
    eigenvalues, eigenvectors = np.linalg.eigh(
        (basis.matrix @ basis.matrix.T).astype(float)
    )
    is_significant = eigenvalues > 1e-5 * eigenvalues[-1]
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    regularised_gram = whitening.T @ gram @ whitening + ridge * np.eye(
        is_significant.sum()
    )
    coefficients = whitening @ np.linalg.solve(regularised_gram, whitening.T @ targets)
    weights = np.zeros((1 << _HASH_BITS, len(languages)), np.float32)
    weights[basis.columns] = basis.matrix.T @ coefficients.astype(np.float32)
    return LanguageClassifier(languages, weights)


def identify_languages(
    docs: DataFrame,
    model: LanguageClassifier,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, language, score)`` for each row, based only on that row's full text.

    ``score`` is the predicted language's regression output (target value 1), clipped to [0, 1].
    Ties go to the language that sorts first. Texts that are null or have no letters get ``und``
    with score 0, as do all texts if the model has no languages. Ids are passed through unchanged,
    including nulls and duplicates.
    """
    text = _null_if_no_letters(column(text_col))
    prediction = map_texts(
        partial(_predict, model=model), "language string, score double", text
    )
    return docs.select(
        column(id_col).alias("doc_id"), prediction.alias("found")
    ).select("doc_id", "found.*")


def _null_if_no_letters(text: Column) -> Column:
    """Return the text if it contains a letter, otherwise null."""
    text = make_valid_utf8(text.cast("string"))
    return when(text.rlike(r"\p{L}"), text)


def _sample_training_examples(
    docs: DataFrame, text_col: str, language_col: str, limit: int, max_languages: int
) -> tuple[list[str], DataFrame]:
    """Return the languages and ``(language, text, rank)`` for each language's lowest-hash texts."""
    labelled_df = docs.select(
        column(language_col).cast("string").alias("language"),
        _null_if_no_letters(column(text_col)).alias("text"),
        (xxhash64(column(text_col)) / 2.0**64 + 0.5).alias("lot"),
    ).dropna()
    counts = labelled_df.groupBy("language").agg(approx_count_distinct("lot", 0.02))
    counts = sorted(counts.limit(max_languages + 1).collect())
    if len(counts) > max_languages:
        raise ValueError(
            f"there are more than {max_languages} languages; raise max_languages"
        )

    # Oversample slightly with a hash threshold, so that only the sampled rows need to be ranked.
    counts_df = broadcast(
        create_small_dataframe(docs.sparkSession, counts, "language string, size long")
    )
    sampled_df = labelled_df.join(counts_df, "language").filter(
        col("lot") * col("size") <= 1.1 * limit + 20
    )
    rank = row_number().over(Window.partitionBy("language").orderBy("lot"))
    deduplicated_df = sampled_df.groupBy("language", "lot").agg(
        F.min("text").alias("text")
    )
    examples_df = deduplicated_df.withColumn("rank", rank).filter(col("rank") <= limit)
    return [language for language, _ in counts], materialise(
        examples_df.repartition("lot"), "examples"
    )


def _iter_presence_matrices(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield a binary n-gram presence matrix for each block of texts."""
    for bounds in iter_slice_bounds(texts, _BLOCK_BYTES):
        for start in range(bounds.start, bounds.stop, _BLOCK_ROWS):
            yield _build_presence_matrix(
                texts[start : min(start + _BLOCK_ROWS, bounds.stop)]
            )


def _build_presence_matrix(texts: pa.Array) -> np.ndarray:
    # Pad each text so that n-grams never cross text boundaries.
    padding = pa.scalar(" " * (_MAX_NGRAM_LENGTH - 1), texts.type)
    lowercased = pc.utf8_lower(texts.fill_null(""))
    separator = pa.scalar("", texts.type)
    data, offsets = to_bytes(
        pc.binary_join_element_wise(padding, lowercased, padding, separator)
    )
    letters = data.translate(_LETTER_BYTE_TABLE) + padding.as_py().encode()
    windows = np.ndarray(len(data), "<u4", letters, strides=1).copy()
    row_starts = np.repeat(np.arange(len(texts)) << _HASH_BITS, np.diff(offsets))
    presence = np.zeros(len(texts) << _HASH_BITS, np.float32)
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        ngrams = windows & np.uint32((1 << 8 * length) - 1)
        presence[row_starts + (ngrams * np.uint32(0x9E3779B1) >> (32 - _HASH_BITS))] = 1
    return presence.reshape(len(texts), -1)


def _compute_row_norms(presence: np.ndarray) -> np.ndarray:
    return np.sqrt(presence @ np.ones(presence.shape[1], np.float32))[:, None]


def _pack_presence(texts: pa.Array) -> pa.Array:
    rows = (
        row
        for block in _iter_presence_matrices(texts)
        for row in np.packbits(block > 0, axis=1)
    )
    return pa.array([row.tobytes() for row in rows], pa.binary())


class _Landmarks:
    """Landmark texts as unit vectors, restricted to n-grams present in at least one landmark."""

    def __init__(self, bits: np.ndarray) -> None:
        presence = np.unpackbits(bits, axis=1)
        self.columns = np.flatnonzero(presence.any(axis=0))
        self.matrix = presence[:, self.columns].astype(np.float32)
        self.matrix /= _compute_row_norms(self.matrix)

    def kernel(self, presence: np.ndarray) -> np.ndarray:
        return (
            presence.take(self.columns, axis=1)
            @ self.matrix.T
            / _compute_row_norms(presence)
        )


def _compute_normal_equations(
    batches: Iterable[pa.RecordBatch], bits: np.ndarray, languages: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sums of ``[K'K | K'Y]``, flattened to ``(cell, value)`` rows."""
    basis = _Landmarks(bits)
    sums = np.zeros((len(bits), len(bits) + len(languages)))
    for batch in batches:
        kernel = np.vstack(
            list(map(basis.kernel, _iter_presence_matrices(batch["text"])))
        ).astype(float)
        labels = pc.index_in(batch["language"], pa.array(languages)).to_numpy()
        sums += kernel.T @ np.hstack(
            [kernel, labels[:, None] == np.arange(len(languages))]
        )
    if sums.any():
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})


def _predict(texts: pa.Array, model: LanguageClassifier) -> pa.StructArray:
    label_names = pa.array([*model.languages, UNDETERMINED])
    labels = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    valid_indices = np.flatnonzero(texts.is_valid())
    if model.languages and len(valid_indices):
        blocks = _iter_presence_matrices(texts.take(valid_indices))
        outputs = np.vstack(
            [block @ model.weights / _compute_row_norms(block) for block in blocks]
        )
        labels[valid_indices], scores[valid_indices] = outputs.argmax(
            axis=1
        ), outputs.max(axis=1).clip(0, 1)
    return pa.StructArray.from_arrays(
        [label_names.take(labels), pa.array(scores)], ["language", "score"]
    )
