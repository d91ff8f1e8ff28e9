"""Near-duplicate clustering using an exact Jaccard self-join on word shingles.

This is a grouped prefix join (Bouros, Ge and Mamoulis, 2012). Documents with the same size and
prefix are collapsed into one group. Groups whose prefixes share a token are paired and pruned by
length and position filters. Only the remaining pairs are expanded to their members and verified
against the full shingle sets.

A cluster of n near-duplicates has O(n^2) edges, but only O(n) are needed to connect it. Each group
is therefore first compared with one hub document per token. Later passes pair only documents in
different components, until no candidates remain. The resulting connected components are identical
to those of the full join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from tabwright.llm.shingle_prefixes import BITMAP_WORDS, compute_shingle_prefixes
from tabwright.llm.support.arrays import (
    expand_counts,
    expand_counts_in_batches,
    find_sorted,
    runs,
)
from tabwright.llm.support.components import connected_components
from tabwright.llm.support.frames import (
    select_id_and_text,
    deduplicate_by_id_and_text,
    salted_join,
    materialise,
    exclude_ids,
)
from tabwright.llm.support.texts import compute_shingle_sets, slices

_PAIR_BATCH_SIZE = 1 << 15
_TILE_KEYS = ["token", "left_block", "right_block"]


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``width``-word shingle sets meet a Jaccard similarity ``threshold``.

    The other settings only control how the work is partitioned. Each task counts shingles for
    ``shard_bytes`` of text at a time. Documents sharing a token are paired in tiles of about
    ``tile_rows`` rows per side. A tile initially emits the top ``partners`` candidates for each
    document. This limit grows eightfold on each pass until no candidates are truncated.
    """

    width: int = 5
    threshold: float = 0.8
    shard_bytes: int = 8 << 20
    tile_rows: int = 512
    partners: int = 4

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.width, self.tile_rows, self.partners) < 1
        ):
            raise ValueError(
                "threshold must be in (0, 1], and the other settings positive"
            )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def components(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id)`` for every row.

        ``component_id`` is the smallest id in the row's connected component, including its own.
        Texts are tokenised on ASCII whitespace, without truncation, and A-Z are lowercased. A text
        with fewer than ``width`` words has one shingle. Null or blank texts have no shingles and
        are never linked. Rows with a null id are never linked and get a null component. The
        threshold is inclusive. Duplicate rows get the same result, and empty input produces an
        empty result.
        """
        profiles = self._profiles(select_id_and_text(docs, id_col, text_col))
        shingle_sets = materialise(_deduplicate_shingle_sets(profiles), "sets")
        postings = materialise(_build_postings(shingle_sets), "postings")

        def build_edges(pairs: DataFrame) -> DataFrame:
            return self._verified(pairs, profiles).drop("similarity")

        labels = connected_components(
            build_edges(self._hub_pairs(shingle_sets, postings))
        )
        max_candidates, is_truncated = self.partners, True
        while is_truncated:
            pairs = materialise(
                self._open_pairs(
                    _assign_set_components(shingle_sets, labels),
                    postings,
                    max_candidates,
                ),
                "pairs",
            )
            n_pairs, is_truncated = pairs.agg(count("*"), bool_or("held_back")).first()
            if n_pairs:
                labels = connected_components(labels.union(build_edges(pairs)))
            max_candidates *= 8
        return _assign_row_components(
            profiles, _assign_set_components(shingle_sets, labels)
        )

    def links(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> tuple[DataFrame, DataFrame]:
        """Return the full join as ``(doc_id, other_id, similarity)`` and ``(doc_id, class_id)``.

        Documents with identical shingle sets form an equivalence class, identified by its smallest
        id. The first DataFrame lists each edge between two classes once, larger id first. The
        second maps each row to its class. Edge cases are handled as in ``components``. Prefer that
        method for deduplication, as this output is inherently quadratic in the number of distinct
        near-duplicates of a text.
        """
        profiles = self._profiles(select_id_and_text(docs, id_col, text_col))
        shingle_sets = materialise(
            _deduplicate_shingle_sets(profiles), "sets"
        ).withColumn("component", col("doc_id"))
        pairs = self._open_pairs(
            shingle_sets,
            materialise(_build_postings(shingle_sets), "postings"),
            partners=None,
        )
        classes = _assign_row_components(profiles, shingle_sets).selectExpr(
            "doc_id", "component_id AS class_id"
        )
        return self._verified(pairs, profiles).distinct(), classes

    def drop_near_duplicates(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return one row per component, the one with the smallest id, with all its columns."""
        duplicates = self.components(docs, id_col, text_col).filter(
            "doc_id != component_id"
        )
        return deduplicate_by_id_and_text(
            exclude_ids(docs, id_col, duplicates.select("doc_id")), id_col, text_col
        )

    def _profiles(self, texts: DataFrame) -> DataFrame:
        """Compute each row's shingle count, plus its prefix and full set if it may have a match."""
        prefixes = compute_shingle_prefixes(
            texts.dropna(), self.width, self._ratio, self.shard_bytes
        )
        profiles = texts.join(
            materialise(prefixes, "prefixes"), "doc_id", "left"
        ).mapInArrow(
            partial(_compute_shingle_profiles, width=self.width),
            "doc_id long, n_unique long, prefix array<long>, bitmap binary, size long, "
            "shingles binary, digest binary",
        )
        return materialise(profiles, "profiles")

    def _hub_pairs(self, shingle_sets: DataFrame, postings: DataFrame) -> DataFrame:
        """Pair each group's members with the hub (most representative document) of each token."""
        hub = F.min(struct("n_unique", "position", "size", "leader"))
        hubs = postings.groupBy("token").agg(
            hub.alias("hub"), F.sum("members").alias("listed")
        )
        filter_cols = [
            col(name) for name in ("size", "position", "hub.size", "hub.position")
        ]
        group_pairs = (
            salted_join(postings, hubs.filter("listed > 1"), "token", spread_by="group")
            .filter(_passes_candidate_filters(*filter_cols, self._ratio))
            .select("group", col("hub.leader").alias("other_id"))
            .distinct()
        )
        pairs = salted_join(
            shingle_sets.select("group", "doc_id"), group_pairs, "group", "doc_id"
        )
        return materialise(pairs.filter("doc_id != other_id").drop("group"), "pairs")

    def _open_pairs(
        self, members: DataFrame, postings: DataFrame, partners: int | None
    ) -> DataFrame:
        """Return cross-component candidate pairs as ``(doc_id, other_id, held_back)``.

        Each token's documents are hash-partitioned into blocks: outer blocks for those outside its
        largest component, followed by inner blocks for those inside it. Inner blocks are never
        paired with each other, so an already connected cluster takes only linear work.
        """
        members = materialise(
            members.select("doc_id", "component", "group", "bitmap"), "members"
        )
        member_counts = members.groupBy("group", "component").count()
        token_stats = (
            salted_join(
                member_counts,
                postings.select("group", "token"),
                "group",
                spread_by="component",
            )
            .groupBy("token", "component")
            .agg(F.sum("count").alias("n"))
            .groupBy("token")
            .agg(
                F.max(struct("n", "component")).alias("largest"),
                F.sum("n").alias("listed"),
            )
            .filter("listed > largest.n")
        )
        active_postings = salted_join(postings, token_stats, "token", spread_by="group")
        member_postings = salted_join(
            members, active_postings, "group", spread_by="doc_id"
        )

        # Outer documents are replicated to every inner block, so inner blocks can be small when
        # there are few outer documents.
        n_outer_docs = col("listed") - col("largest.n")
        n_inner_blocks = ceil(
            col("largest.n") / least(4 * n_outer_docs, lit(self.tile_rows))
        )
        n_outer_blocks = ceil(n_outer_docs / self.tile_rows)
        is_inner = col("component") == col("largest.component")
        doc_hash = xxhash64("doc_id")
        block = when(
            is_inner, n_outer_blocks + pmod(doc_hash, n_inner_blocks)
        ).otherwise(pmod(doc_hash, n_outer_blocks))
        paired_blocks = sequence(
            lit(0),
            when(is_inner, n_outer_blocks).otherwise(n_outer_blocks + n_inner_blocks)
            - 1,
        )
        tiles = (
            member_postings.withColumns({"block": block, "met": explode(paired_blocks)})
            .withColumn("left_block", least("block", "met"))
            .withColumn("right_block", greatest("block", "met"))
            .select(
                *_TILE_KEYS,
                "block",
                "leader",
                "size",
                "position",
                "n_unique",
                *members.columns,
            )
            .drop("group")
            .repartition(*_TILE_KEYS)
            .sortWithinPartitions(*_TILE_KEYS, "block", "leader", "position", "doc_id")
        )
        generate_pairs = partial(
            _generate_candidate_pairs, threshold=self._ratio, partners=partners
        )
        pairs = tiles.mapInArrow(
            generate_pairs, "doc_id long, other_id long, held_back boolean"
        )
        return pairs.groupBy("doc_id", "other_id").agg(
            bool_or("held_back").alias("held_back")
        )

    def _verified(self, pairs: DataFrame, profiles: DataFrame) -> DataFrame:
        """Return ``(doc_id, other_id, similarity)`` for pairs whose full sets meet the threshold."""
        shingle_sets = profiles.filter("digest IS NOT NULL").select(
            "doc_id", "shingles"
        )
        # Both sides of each join are plain shuffles, so Spark can split a hub's skewed partition.
        pairs_with_shingles = (
            pairs.select("doc_id", "other_id")
            .join(shingle_sets, "doc_id")
            .join(shingle_sets.toDF("other_id", "other_shingles"), "other_id")
        )
        verify = partial(_verify_candidate_pairs, threshold=self._ratio)
        return pairs_with_shingles.mapInArrow(
            verify, "doc_id long, other_id long, similarity double"
        )


def _deduplicate_shingle_sets(profiles: DataFrame) -> DataFrame:
    """Return one row per shingle set that may have a match, with its smallest id and group key."""
    return (
        profiles.filter("digest IS NOT NULL")
        .groupBy("digest", "size", "n_unique", "prefix", "bitmap")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("group", md5(to_json(struct("size", "n_unique", "prefix"))))
    )


def _assign_row_components(profiles: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Assign each row the ``component`` of its shingle set, falling back to its own id."""
    labels = shingle_sets.groupBy("digest").agg(F.min("component").alias("component"))
    rows = profiles.select("doc_id", "size", "digest")
    return salted_join(rows, labels, "digest", spread_by="doc_id", how="left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component", "doc_id").alias("component_id"),
    )


def _build_postings(shingle_sets: DataFrame) -> DataFrame:
    """Return one row per group and prefix token, with its rank in each member as ``position``."""
    groups = shingle_sets.groupBy("group", "size", "n_unique", "prefix").agg(
        F.min("doc_id").alias("leader"), count("*").alias("members")
    )
    postings = groups.select("*", posexplode("prefix").alias("position", "token")).drop(
        "prefix"
    )
    return postings.withColumn("position", col("position") + col("n_unique"))


def _assign_set_components(shingle_sets: DataFrame, labels: DataFrame) -> DataFrame:
    joined = shingle_sets.join(
        labels.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _meets_threshold(overlap, total_size, threshold: Fraction):
    """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )


def _passes_candidate_filters(
    size, position, other_size, other_position, threshold: Fraction
) -> Column | np.ndarray:
    """Apply the length and position filters, given the ranks of two groups' first common token.

    The overlap is bounded by the number of tokens remaining in each set from that token onwards.
    """
    total_size = size + other_size
    return _meets_threshold(size - position, total_size, threshold) & _meets_threshold(
        other_size - other_position, total_size, threshold
    )


def _compute_shingle_profiles(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        hashes, offsets = compute_shingle_sets(batch["text"], width)
        shingle_sets = [
            hashes[offsets[row] : offsets[row + 1]].tobytes() if has_prefix else None
            for row, has_prefix in enumerate(batch["prefix"].is_valid().to_pylist())
        ]
        digests = [
            shingles and xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
        ]
        yield (
            batch.drop_columns(["text"])
            .append_column("size", pa.array(np.diff(offsets)))
            .append_column("shingles", pa.array(shingle_sets, pa.binary()))
            .append_column("digest", pa.array(digests, pa.binary()))
        )


def _verify_candidate_pairs(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_match, similarities = [], []
        for shingle_pair in zip(
            batch["shingles"], batch["other_shingles"], strict=True
        ):
            left, right = (
                np.frombuffer(shingles.as_py(), np.uint64) for shingles in shingle_pair
            )
            overlap = int(np.count_nonzero(find_sorted(left, right) >= 0))
            is_match.append(
                _meets_threshold(overlap, len(left) + len(right), threshold)
            )
            similarities.append(overlap / (len(left) + len(right) - overlap))
        pairs = batch.select(["doc_id", "other_id"])
        yield pairs.append_column("similarity", pa.array(similarities)).filter(
            pa.array(is_match)
        )


def _align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no tile spans two batches."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        if last_tile_start := runs(*(pending[name].to_numpy() for name in _TILE_KEYS))[
            0
        ][-1]:
            yield pending[:last_tile_start]
            pending = pending[last_tile_start:]
    if pending is not None:
        yield pending


def _generate_candidate_pairs(
    batches: Iterable[pa.RecordBatch], threshold: Fraction, partners: int | None
) -> Iterator[pa.RecordBatch]:
    for batch in _align_batches_to_tiles(batches):
        tiles, is_truncated = _TileBatch(batch, threshold), False
        candidates = (
            pairs
            for groups in tiles.group_pairs()
            for pairs in tiles.member_pairs(*groups)
        )
        if partners is not None:
            top_pairs, is_truncated = _select_top_candidates(candidates, partners)
            candidates = [top_pairs]
        for pairs in candidates:
            other_id, doc_id = np.sort(
                batch["doc_id"].to_numpy()[pairs[[0, 2]]], axis=0
            )
            truncated_flags = np.full(len(doc_id), is_truncated)
            yield pa.record_batch(
                {"doc_id": doc_id, "other_id": other_id, "held_back": truncated_flags}
            )


def _select_top_candidates(
    candidates: Iterable[np.ndarray], partners: int
) -> tuple[np.ndarray, bool]:
    """Return each row's top pairs by fewest differing shingles, and whether any were dropped."""
    top_pairs = np.zeros((3, 0), np.int64)
    is_truncated = False
    for pairs in filter(np.size, candidates):
        merged = np.hstack([top_pairs, pairs])
        merged = merged[:, np.lexsort(merged[::-1])]
        top_pairs = merged[:, expand_counts(runs(merged[0])[1])[1] < partners]
        is_truncated |= top_pairs.size < merged.size
    return top_pairs, is_truncated


class _TileBatch:
    """A batch of complete tiles, sorted so that a group's members are contiguous within a block."""

    def __init__(self, batch: pa.RecordBatch, threshold: Fraction) -> None:
        self.threshold = threshold
        self.rows = {
            name: batch[name].to_numpy()
            for name in batch.column_names
            if name != "bitmap"
        }
        bitmaps = np.frombuffer(b"".join(batch["bitmap"].to_pylist()), np.uint64)
        self.bitmaps = bitmaps.reshape(-1, BITMAP_WORDS)
        self.firsts, self.counts = runs(
            *(self.rows[name] for name in [*_TILE_KEYS, "block", "leader", "position"])
        )

    def group_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield group pairs from each tile's left and right blocks that pass the filters."""
        groups = {name: values[self.firsts] for name, values in self.rows.items()}

        def find_run_ends(*key_cols: str) -> np.ndarray:
            starts, lengths = runs(*(groups[name] for name in key_cols))
            return np.repeat(starts + lengths, lengths)

        is_diagonal = groups["left_block"] == groups["right_block"]
        right_starts = np.where(
            is_diagonal,
            np.arange(len(self.firsts)),
            find_run_ends(*_TILE_KEYS, "block"),
        )
        size = groups["size"]
        position = groups["position"]
        for left, offset in expand_counts_in_batches(
            find_run_ends(*_TILE_KEYS) - right_starts, _PAIR_BATCH_SIZE
        ):
            right = right_starts[left] + offset
            mask = _passes_candidate_filters(
                size[left], position[left], size[right], position[right], self.threshold
            )
            yield left[mask], right[mask]

    def member_pairs(self, left: np.ndarray, right: np.ndarray) -> Iterator[np.ndarray]:
        """Expand group pairs into ``[row, lower bound on differing shingles, other row]``."""
        component, size, n_unique = (
            self.rows[name] for name in ("component", "size", "n_unique")
        )
        for pair_idx, offset in expand_counts_in_batches(
            self.counts[left] * self.counts[right], _PAIR_BATCH_SIZE
        ):
            i, j = np.divmod(offset, self.counts[right[pair_idx]])
            i = i + self.firsts[left[pair_idx]]
            j = j + self.firsts[right[pair_idx]]
            is_candidate = (i < j) & (component[i] != component[j])
            i, j = i[is_candidate], j[is_candidate]
            hamming_distance = np.bitwise_count(self.bitmaps[i] ^ self.bitmaps[j]).sum(
                axis=1, dtype=int
            )
            min_differing = hamming_distance + n_unique[i] + n_unique[j]
            total_size = size[i] + size[j]
            mask = _meets_threshold(
                (total_size - min_differing) // 2, total_size, self.threshold
            )
            yield np.stack([i, min_differing, j])[:, mask]
