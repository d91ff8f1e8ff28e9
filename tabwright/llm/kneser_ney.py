"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

Spark counts words and then n-grams, from the highest order down, with one shuffle per order.
N-grams are pre-aggregated within each task. Highest-order n-grams are then partitioned by
``_NgramPartitioner`` and the rest by their own hash, so frequent words and contexts do not cause
skew. Nothing is pruned. Counts are stored as sorted hash arrays that the scoring tasks memory-map,
so scoring needs no shuffle. The model is about the size of its training text, and every scoring
node reads all of it.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tabwright.llm.hash_arrays import ShardedHashTable, write_shard
from tabwright.llm.support.arrays import extend_hash, lengths_to_offsets, runs
from tabwright.llm.support.blocks import (
    BLOCK_SCHEMA,
    Router,
    concat_blocks,
    assign_shards,
)
from tabwright.llm.support.frames import (
    limit_arrow_batch_size,
    column,
    select_id_and_text,
    map_texts,
    compute_shard_count,
    create_shared_folder,
    materialise,
    count_text_bytes,
)
from tabwright.llm.support.texts import TokenizedTexts, slices, split_hashed_words
from tabwright.sources.files import Location

# The end token is counted as a word with this hash. The start token only appears as context.
_END_HASH = 0
_START_ID = 1
_MANIFEST = "model.json"
_STEP_SCHEMA = f"{BLOCK_SCHEMA}, report string"
# Discounts for counts of 1, 2 and 3+ when the corpus is too small or atypical to estimate them.
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
_UNIGRAM_SMOOTHING = 0.1
_SCORED_BYTES = 4 << 20
_PORTIONS_PER_SHARD = 16


@dataclass(frozen=True)
class KneserNeyModel:
    """Shard locations and global statistics of a trained model.

    ``files[0]`` lists the shards of the vocabulary, which maps each word to its count and id.
    ``files[n]`` lists the n-gram shards. Highest-order n-grams store their count. Lower-order
    n-grams store their continuation count (the number of distinct preceding words) and four context
    statistics: the total count of their successors and the number of successors with a count of
    1, 2 and 3+. ``root`` holds these four statistics for the empty context. ``portion`` is the skew
    threshold of the ``_NgramPartitioner`` used for the highest-order n-grams.
    """

    folder: str
    files: list[list[str | None]]
    discounts: list[list[float]]
    root: list[int]
    n_tokens: int
    n_words: int
    portion: int

    @property
    def order(self) -> int:
        return len(self.discounts)


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    order: int = 3,
    folder: str | None = None,
    shard_bytes: int = 8 << 20,
) -> KneserNeyModel:
    """Train a model on all texts and save it to ``folder`` (shared scratch space by default).

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null is
    treated as empty text, and duplicate rows are all counted. With empty input, every token maps to
    the unknown word, with probability 1. Each task holds the n-grams of at most ``shard_bytes`` of
    text.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    texts = docs.select(column(text_col).cast("string").alias("text"))
    folder = create_shared_folder(spark, folder, "language-model")
    shards = compute_shard_count(spark, count_text_bytes(texts), shard_bytes)
    files = [[None] * shards for _ in range(order + 1)]
    # Per table: the total count, then the number of entries with a count of 1, 2, 3, 4 and 5+.
    count_stats = np.zeros((order + 1, 6), np.int64)

    def write_tables(blocks: DataFrame, lengths: Iterable[int]) -> None:
        steps = blocks.withColumn("report", lit(None).cast("string"))
        for length in lengths:
            steps = _ShardWriter(folder, shards, length, order).apply(steps)
        for (report,) in materialise(steps.select("report"), "model-shards").collect():
            length, shard, file, shard_stats = json.loads(report)
            files[length][shard] = file
            count_stats[length] += shard_stats

    write_tables(
        texts.mapInArrow(
            partial(_build_word_count_blocks, shards=shards), BLOCK_SCHEMA
        ),
        [0],
    )
    n_tokens = int(count_stats[0, 0])
    partitioner = _NgramPartitioner(
        shards, portion=max(1, n_tokens // (_PORTIONS_PER_SHARD * shards))
    )
    vocabulary = ShardedHashTable(folder, files[0], 2)
    count_ngrams = partial(
        _build_ngram_count_blocks,
        vocabulary=vocabulary,
        order=order,
        placement=partitioner,
    )
    write_tables(texts.mapInArrow(count_ngrams, BLOCK_SCHEMA), range(order, 0, -1))

    model = KneserNeyModel(
        folder,
        files,
        discounts=[
            _compute_discounts(*stats[1:5].tolist()) for stats in count_stats[1:]
        ],
        root=[*count_stats[1, :3].tolist(), int(count_stats[1, 3:].sum())],
        n_tokens=n_tokens,
        n_words=int(count_stats[0, 1:].sum()),
        portion=partitioner.portion,
    )
    Location(spark, f"{folder}/{_MANIFEST}").write_json(asdict(model))
    return model


def load_language_model(spark: SparkSession, folder: str) -> KneserNeyModel:
    manifest = Location(spark, f"{folder}/{_MANIFEST}").read_json()
    return KneserNeyModel(**manifest | {"folder": Location(spark, folder).uri})


def score_texts(
    docs: DataFrame,
    model: KneserNeyModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score the full text of each row, using the same tokenisation as training.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``log10_probability``,
    ``perplexity`` and, as a baseline, ``unigram_log10_probability`` with add-0.1 smoothing.
    A null or empty text consists of just the end token. Ids are passed through unchanged, including
    nulls and duplicates.
    """
    scores = map_texts(
        _Scorer(model).score,
        "n_tokens long, n_known long, log10_probability double, unigram_log10_probability double",
        col("text"),
        _SCORED_BYTES,
    )
    return (
        select_id_and_text(docs, id_col, text_col)
        .select("doc_id", scores.alias("scores"))
        .select("doc_id", "scores.*")
        .withColumn(
            "perplexity", F.pow(10, -col("log10_probability") / col("n_tokens"))
        )
    )


def _compute_discounts(*n: int) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the counts-of-counts n1 to n4."""
    if not all(n):
        return _FALLBACK_DISCOUNTS
    scale = n[0] / (n[0] + 2 * n[1])
    discounts = [k - (k + 1) * scale * n[k] / n[k - 1] for k in (1, 2, 3)]
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _get_token_hashes(words: TokenizedTexts) -> np.ndarray:
    return np.append(words.vocabulary.to_numpy(), np.uint64(_END_HASH))


def _build_token_stream(
    words: TokenizedTexts, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts, padding each with ``order - 1`` start tokens and one end token.

    Returns the token codes and the positions of all non-start tokens. The end and start tokens take
    the two codes after the vocabulary, in that order.
    """
    end_code = len(words.vocabulary)
    codes = np.full(
        len(words.codes) + order * len(words.lengths), end_code + 1, np.int32
    )
    codes[np.arange(len(words.codes)) + order * words.rows() + order - 1] = words.codes
    codes[lengths_to_offsets(words.lengths + order)[1:] - 1] = end_code
    return codes, np.flatnonzero(codes <= end_code)


def _hash_ngrams(ids: np.ndarray) -> np.ndarray:
    return reduce(extend_hash, ids, np.zeros(ids.shape[1], np.uint64))


def _sum_by_ngram(ids: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the columns of ``ids``, summing the matching columns of ``values``."""
    keys = ids[0]
    for row in ids[1:]:
        base = int(row.max()) + 1
        if (int(keys.max()) + 1) * base >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * base + row
    sort_indices = np.argsort(keys)
    run_starts, _ = runs(keys[sort_indices])
    sums = [np.add.reduceat(row[sort_indices], run_starts) for row in values]
    return ids.take(sort_indices[run_starts], axis=1), np.stack(sums)


def _partition_ngrams(
    ids: np.ndarray, values: np.ndarray, shards: int
) -> pa.RecordBatch:
    return Router(shards).deal(
        assign_shards(_hash_ngrams(ids), shards), [*ids, *values]
    )


def _build_word_count_blocks(
    batches: Iterable[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = split_hashed_words(batch["text"])
        hashes = _get_token_hashes(words)
        counts = np.append(np.bincount(words.codes), len(batch))
        sort_indices = np.argsort(hashes)
        yield Router(shards).deal(
            assign_shards(hashes[sort_indices], shards),
            [hashes[sort_indices], counts[sort_indices]],
        )


@dataclass(frozen=True)
class _NgramPartitioner:
    """Partitions highest-order n-grams by their pivot: the second-to-last word, or the only word.

    The pivot is part of both an n-gram's suffix and its context, so each shard can pre-aggregate
    these before the next shuffle, regardless of the shard count. To avoid skew, a word that occurs
    more than ``portion`` times is salted with the hash of the whole n-gram, across one shard per
    ``portion`` occurrences.
    """

    shards: int
    portion: int

    def spreads(self, counts: np.ndarray) -> np.ndarray:
        """Return the number of shards per token code. The start token uses the end token's count."""
        return (-(-np.append(counts, counts[-1]) // self.portion)).clip(1, self.shards)

    def shard(
        self, hashes: np.ndarray, pivots: np.ndarray, salt_buckets: np.ndarray
    ) -> np.ndarray:
        return (pivots + assign_shards(hashes, salt_buckets)) % self.shards


def _build_ngram_count_blocks(
    batches: Iterable[pa.RecordBatch],
    vocabulary: ShardedHashTable,
    order: int,
    placement: _NgramPartitioner,
) -> Iterator[pa.RecordBatch]:
    """Count highest-order n-grams, moving their last two words to the front to compress best."""
    for batch in slices(batches):
        words = split_hashed_words(batch["text"])
        codes, positions = _build_token_stream(words, order)
        word_counts, word_ids = vocabulary.look_up(_get_token_hashes(words)).T
        word_ids = np.append(word_ids, _START_ID)
        token_ids = word_ids[codes]
        ids = np.stack(
            [token_ids[positions - lag] for lag in np.roll(np.arange(order)[::-1], 2)]
        )
        ids, counts = _sum_by_ngram(ids, np.ones((1, len(positions)), np.int64))

        run_starts, run_lengths = runs(ids[0])
        sort_indices = np.argsort(word_ids)
        pivot_codes = sort_indices[
            np.searchsorted(word_ids[sort_indices], ids[0, run_starts])
        ]
        salt_buckets = np.repeat(
            placement.spreads(word_counts)[pivot_codes], run_lengths
        )
        shard_ids = placement.shard(
            _hash_ngrams(np.roll(ids, -2, axis=0)), ids[0], salt_buckets
        )
        yield Router(placement.shards).deal(shard_ids, [*ids, *counts])


@dataclass(frozen=True)
class _ShardWriter:
    """Writes the shards for n-grams of the given ``length``, or for the vocabulary if it is 0."""

    folder: str
    shards: int
    length: int
    order: int

    def apply(self, steps: DataFrame) -> DataFrame:
        def process_shard(rows: pa.Table) -> pa.Table:
            return self._run(rows)

        return (
            Router(self.shards).deliver(steps).applyInArrow(process_shard, _STEP_SCHEMA)
        )

    def _run(self, rows: pa.Table) -> pa.Table:
        """Write one shard and return its report, earlier reports and the (n-1)-gram blocks."""
        output = [rows.filter(rows["report"].is_valid())]
        if len(blocks := rows["block"].drop_null()):
            shard = rows["shard"][0].as_py()
            records = concat_blocks(blocks)
            ids, values = _sum_by_ngram(*np.split(records, [max(1, self.length)]))
            del records
            if self.length == self.order:
                ids = np.roll(ids, -2, axis=0)
            if self.length:
                file = write_shard(self.folder, _hash_ngrams(ids), values)
            else:
                file = write_shard(
                    self.folder, ids[0].view(np.uint64), self._number(values, shard)
                )
            shard_stats = [
                values[0].sum(),
                *np.bincount(values[0].clip(max=5), minlength=6)[1:],
            ]
            report = json.dumps([self.length, shard, file, list(map(int, shard_stats))])
            output.append(
                pa.Table.from_pylist([{"shard": shard, "report": report}], rows.schema)
            )
            if self.length > 1:
                output += map(pa.table, self._shorten(ids, values[0]))
        return pa.concat_tables(output, promote_options="default")

    def _number(self, values: np.ndarray, shard: int) -> np.ndarray:
        """Assign word ids. Frequent words get small ids, which reduces the n-gram shuffle size."""
        ranks = np.argsort(np.argsort(-values[0], kind="stable"))
        return np.stack([values[0], _START_ID + 1 + ranks * self.shards + shard])

    def _shorten(self, ids: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield (n-1)-gram blocks: continuation counts by suffix and successor stats by context."""
        ids = ids[:, counts > 0]
        counts = counts[counts > 0]
        if not len(counts):
            return
        suffixes, continuation_counts = _sum_by_ngram(
            ids[1:], np.ones((1, len(counts)), np.int64)
        )
        yield _partition_ngrams(
            suffixes, np.pad(continuation_counts, [(0, 4), (0, 0)]), self.shards
        )
        successor_stats = np.stack([counts, counts == 1, counts == 2, counts > 2])
        contexts, successor_stats = _sum_by_ngram(ids[:-1], successor_stats)
        yield _partition_ngrams(
            contexts, np.pad(successor_stats, [(1, 0), (0, 0)]), self.shards
        )


class _Scorer:
    def __init__(self, model: KneserNeyModel) -> None:
        self.model = model
        self.placement = _NgramPartitioner(len(model.files[0]), model.portion)
        widths = [2, *[5] * (model.order - 1), 1]
        self.vocabulary, *self.tables = map(
            partial(ShardedHashTable, model.folder), model.files, widths
        )

    def score(self, texts: pa.Array) -> pa.StructArray:
        model = self.model
        words = split_hashed_words(texts)
        codes, positions = _build_token_stream(words, model.order)
        counts, ids = self.vocabulary.look_up(_get_token_hashes(words)).T
        salt_buckets = self.placement.spreads(counts)
        probability = self._probabilities(
            np.append(ids, _START_ID), salt_buckets, codes, positions
        )
        counts = counts[codes[positions]]
        smoothed_total = model.n_tokens + _UNIGRAM_SMOOTHING * (model.n_words + 1)
        token_metrics = {
            "n_tokens": np.ones(len(positions), np.int64),
            "n_known": (counts > 0).astype(np.int64),
            "log10_probability": np.log10(probability),
            "unigram_log10_probability": np.log10(
                (counts + _UNIGRAM_SMOOTHING) / smoothed_total
            ),
        }
        text_starts = lengths_to_offsets(words.lengths + 1)[:-1]
        sums = [
            pa.array(np.add.reduceat(values, text_starts))
            for values in token_metrics.values()
        ]
        return pa.StructArray.from_arrays(sums, list(token_metrics))

    def _rows(
        self, ids: np.ndarray, salt_buckets: np.ndarray, codes: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the stored values of the n-gram ending at each position."""
        hashes = _hash_ngrams(ids[None])
        pivots = slice(None)
        for length, table in enumerate(self.tables, 1):
            if length > 1:
                hashes = extend_hash(np.roll(hashes, 1), ids[codes])
                pivots = np.roll(codes, 1)
            shard_ids = None
            if length == self.model.order:
                shard_ids = self.placement.shard(
                    hashes, ids[pivots], salt_buckets[pivots]
                )
            rows = table.look_up(hashes, shard_ids)
            if length == 1:
                # Unigrams were looked up once per distinct word, so expand to one per occurrence.
                rows = rows.take(codes, axis=0)
                hashes = hashes[codes]
            yield rows

    def _probabilities(
        self,
        ids: np.ndarray,
        salt_buckets: np.ndarray,
        codes: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        """Interpolate token probabilities, from the uniform distribution up to the highest order."""
        probability = np.full(len(positions), 1 / (self.model.n_words + 1))
        context, rows_by_order = np.array([self.model.root]), self._rows(
            ids, salt_buckets, codes
        )
        for rows, discounts in zip(rows_by_order, self.model.discounts, strict=True):
            count, total = rows[positions, 0], context[:, 0]
            discounted_count = count - np.array([0, *discounts])[count.clip(max=3)]
            backoff_mass = sum(context[:, k + 1] * discounts[k] for k in range(3))
            interpolated = (discounted_count + backoff_mass * probability) / total.clip(
                min=1
            )
            probability = np.where(total > 0, interpolated, probability)
            context = rows.take(positions - 1, axis=0)[:, 1:]
        return probability
