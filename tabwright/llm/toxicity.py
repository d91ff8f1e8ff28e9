"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

Apart from a short built-in list, the lexicons are learned from words and stems that occur mostly
in toxic examples. To avoid target leakage, the trees are trained on out-of-fold features: each fold
is featurized with a lexicon learned from the other folds. The calibration is likewise fitted on
out-of-fold margins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from tabwright.llm.boosting import (
    GradientBoosting,
    Calibration,
    TreeEnsemble,
    fit_isotonic,
)
from tabwright.llm.support.arrays import runs
from tabwright.llm.support.frames import (
    column,
    select_id_and_text,
    map_texts,
    materialise,
)
from tabwright.llm.support.texts import compute_shingle_sets, slices
from tabwright.llm.toxicity_features import (
    FEATURES,
    MILD_STEM,
    MILD_WORD,
    STRONG_STEM,
    STRONG_WORD,
    Featurizer,
    Term,
    split_tokens,
    extract_terms,
    deobfuscate_tokens,
)

_NUM_FOLDS = 5
# Terms are counted per fold and class. An example counts once per distinct word form of a stem, up
# to this limit, so that a stem with many inflections can be learned from only a few examples.
_MAX_WORD_FORMS = 5
_FOLD_COUNT_COLUMNS = [
    f"{kind}_{fold}" for fold in range(_NUM_FOLDS) for kind in ("clean", "toxic")
]
# Term selection thresholds: log-likelihood ratio against the base rate, and toxic share of counts.
_WORD_EVIDENCE, _STEM_EVIDENCE = 8.0, 16.0
_MILD_SHARE, _STRONG_SHARE = 0.4, 0.8
_MAX_TERMS = 50_000


class ToxicityModel(NamedTuple):
    terms: list[Term]
    forest: TreeEnsemble
    calibration: Calibration


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = 40_000,
    boosting: GradientBoosting = GradientBoosting(),
) -> ToxicityModel:
    """Fit a toxicity model on up to ``max_examples`` labelled documents, sampled by id hash.

    Only the examples' features and at most 50,000 terms are collected to the driver. Exact
    duplicates and most near-duplicates count once. Null ids and labels are skipped, and an id with
    conflicting labels is treated as toxic. If the examples contain a single class, every text gets
    that class; if there are no examples, every score is 0.
    """
    examples = _sample_training_examples(
        select_id_and_text(docs, id_col, text_col),
        labels,
        id_col,
        label_col,
        max_examples,
    )
    *fold_terms, all_terms = _learn_lexicons(examples)
    featurize = partial(
        _compute_fold_features, featurizers=list(map(Featurizer, fold_terms))
    )
    table = examples.mapInArrow(
        featurize, "family long, fold int, toxic int, x array<double>"
    )
    table = table.toArrow().sort_by([("family", "ascending"), ("toxic", "ascending")])
    x = table["x"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    y = table["toxic"].to_numpy()
    folds = table["fold"].to_numpy()

    margins = np.zeros(len(y))
    for fold in np.unique(folds):
        held_out = folds == fold
        margins[held_out] = boosting.fit(x[~held_out], y[~held_out]).margins(
            x[held_out]
        )
    return ToxicityModel(all_terms, boosting.fit(x, y), fit_isotonic(margins, y))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Return the probability, from 0 to 1, that each text is toxic. Null is treated as empty text.

    The score depends only on the text, so rows with identical text get identical scores.
    """
    featurize = Featurizer(model.terms)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.calibration.apply(model.forest.margins(featurize(texts))))

    return map_texts(score, "double", make_valid_utf8(text.cast("string")))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Filter to rows scoring below the threshold. Preserves all columns and needs no shuffle."""
    return docs.filter(toxicity_score(column(text_col), model) < threshold)


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame, id_col: str, label_col: str, max_examples: int
) -> DataFrame:
    """Return deduplicated ``(family, toxic, text, fold)`` rows; ``family`` is a shingle MinHash."""
    sampled_labels = (
        labels.select(
            column(id_col).cast("long").alias("doc_id"),
            column(label_col).cast("boolean").cast("int").alias("toxic"),
        )
        .dropna()
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .withColumn("family", map_texts(_compute_min_shingle_hash, "long", col("text")))
        .groupBy("family", "toxic")
        .agg(make_valid_utf8(F.min("text")).alias("text"))
        .withColumn("fold", pmod(xxhash64("family"), lit(_NUM_FOLDS)).cast("int"))
    )
    return materialise(examples, "examples")


def _compute_min_shingle_hash(texts: pa.Array) -> pa.Array:
    hashes, offsets = compute_shingle_sets(texts, 3)
    min_hashes = np.append(hashes, np.uint64(0))[offsets[:-1]].view(np.int64)
    return pa.array(np.where(np.diff(offsets) > 0, min_hashes, 0))


def _learn_lexicons(examples: DataFrame) -> list[list[Term]]:
    """Return one lexicon per held-out fold, followed by the lexicon learned from all folds."""
    text_size = octet_length("text").cast("long") + 1
    # Longer texts contain more terms, so weight the toxic base rate by text size.
    base_rate = examples.agg(
        F.sum(text_size * col("toxic")) / F.sum(text_size)
    ).first()[0]
    if not base_rate or base_rate == 1:
        return [[] for _ in range(_NUM_FOLDS + 1)]
    clean, toxic = (
        sum(col(name) for name in _FOLD_COUNT_COLUMNS[label::2]) for label in (0, 1)
    )
    schema = ", ".join(
        ["length int", "term string", *(f"{name} long" for name in _FOLD_COUNT_COLUMNS)]
    )
    candidates = (
        examples.mapInArrow(_count_terms, schema)
        .groupBy("length", "term")
        .agg(*(F.sum(name).alias(name) for name in _FOLD_COUNT_COLUMNS))
        .filter((toxic >= 3) & (toxic >= (toxic + clean) * _MILD_SHARE / 2))
        .orderBy(desc(toxic * toxic / (toxic + clean)), "length", "term")
        .limit(_MAX_TERMS)
        .toArrow()
    )
    term_keys = list(
        zip(
            candidates["length"].to_pylist(),
            candidates["term"].to_pylist(),
            strict=True,
        )
    )
    fold_counts = np.array(
        [candidates[name].to_numpy() for name in _FOLD_COUNT_COLUMNS]
    )
    fold_counts = fold_counts.reshape(_NUM_FOLDS, 2, len(term_keys))
    total = fold_counts.sum(axis=0)
    return [
        _select_terms(term_keys, *(total - held_out), base_rate)
        for held_out in [*fold_counts, 0]
    ]


def _select_terms(
    term_keys: Sequence[tuple[int, str]],
    clean: np.ndarray,
    toxic: np.ndarray,
    base_rate: float,
) -> list[Term]:
    toxic_rate = (toxic + base_rate) / (toxic + clean + 1)
    llr = toxic * np.log(toxic_rate / base_rate) + clean * np.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    min_llr = [_STEM_EVIDENCE if length else _WORD_EVIDENCE for length, _ in term_keys]
    terms = []
    for index in np.flatnonzero(
        (llr >= min_llr) & (toxic_rate >= max(_MILD_SHARE, base_rate))
    ):
        length, text = term_keys[index]
        strong, mild = (STRONG_STEM, MILD_STEM) if length else (STRONG_WORD, MILD_WORD)
        terms.append(
            Term(length, text, strong if toxic_rate[index] >= _STRONG_SHARE else mild)
        )
    return terms


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        tokens = split_tokens(batch["text"])
        normalised = deobfuscate_tokens(tokens.vocabulary)[0].dictionary_encode()
        word_codes, rows, _ = _count_pairs(
            normalised.indices.to_numpy()[tokens.codes], tokens.rows()
        )
        count_column_by_row = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
        for length, terms in extract_terms(normalised.dictionary):
            encoded = terms.dictionary_encode(null_encoding="encode")
            num_terms = len(encoded.dictionary)
            term_codes, term_rows, form_counts = _count_pairs(
                encoded.indices.to_numpy()[word_codes], rows
            )
            bins = count_column_by_row[term_rows] * num_terms + term_codes
            counts = np.bincount(
                bins,
                form_counts.clip(max=_MAX_WORD_FORMS),
                len(_FOLD_COUNT_COLUMNS) * num_terms,
            )
            columns = {"length": np.full(num_terms, length, np.int32)}
            columns["term"] = encoded.dictionary.cast(pa.string())
            columns |= zip(
                _FOLD_COUNT_COLUMNS,
                counts.astype(int).reshape(len(_FOLD_COUNT_COLUMNS), num_terms),
                strict=True,
            )
            yield pa.record_batch(columns).drop_null()


def _count_pairs(
    codes: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the code, row and occurrence count of each distinct ``(code, row)`` pair."""
    pairs = np.sort(codes.astype(np.int64) << 32 | rows)
    run_starts, counts = runs(pairs)
    return pairs[run_starts] >> 32, pairs[run_starts] & 0xFFFFFFFF, counts


def _compute_fold_features(
    batches: Iterable[pa.RecordBatch], featurizers: Sequence[Featurizer]
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        for fold, featurize in enumerate(featurizers):
            if len(fold_batch := batch.filter(batch["fold"].to_numpy() == fold)):
                x = pa.FixedSizeListArray.from_arrays(
                    featurize(fold_batch["text"]).ravel(), len(FEATURES)
                )
                labelled = fold_batch.select(["family", "fold", "toxic"])
                yield labelled.append_column("x", x.cast(pa.list_(pa.float64())))
