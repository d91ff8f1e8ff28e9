"""Dense NumPy kernels that Spark tasks run on Arrow record batches.

Each batch contains the feature columns, followed by a label, a part (fold or split ID) and a key.
This module is pickled by value and shipped to the workers, so it must not import anything else
from the package, and its results must consist of plain tuples and arrays.
"""

from __future__ import annotations

import functools
import itertools
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Sentinel for a missing feature value that each view imputes separately. Nulls arrive as NaN.
GAP = np.inf
NO_PART = -1

BLOCK_SCHEMA = "rows int, block binary"
PARTIAL_SCHEMA = "partial binary"

# Small enough for a block's intermediate arrays to fit in the CPU cache.
_BLOCK_ROWS = 2500

# Probabilities for thousands of weight vectors would not fit in the cache, so compute them in tiles.
_TILE_ROWS, _TILE_WEIGHTS = 500, 64


class FeatureBlock(NamedTuple):
    """A record batch as NumPy arrays. ``values`` has shape (features, rows)."""

    values: np.ndarray
    labels: np.ndarray
    parts: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> FeatureBlock:
        *features, labels, parts = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns[:-1]
        )
        return cls(np.array(features), labels, parts)

    def keep(self, rows: np.ndarray) -> FeatureBlock:
        """Return the rows selected by a boolean mask."""
        return FeatureBlock(
            _filter_rows(self.values, rows), self.labels[rows], self.parts[rows]
        )


class ModelView(NamedTuple):
    """Per-model row selection and preprocessing, which lets many models share one pass.

    The model trains on all parts except ``held_out``. The view selects the features at ``columns``,
    imputes ``GAP`` values with ``fills``, and computes the model inputs as ``(x - center) @ basis``.
    The input at ``left_out`` is zeroed in every row, which excludes it from the model.
    """

    held_out: int = NO_PART
    columns: np.ndarray | None = None
    fills: np.ndarray | None = None
    center: np.ndarray | None = None
    basis: np.ndarray | None = None
    left_out: int | None = None

    @property
    def width(self) -> int:
        """The number of weights: the intercept plus one per input."""
        return 1 + self.basis.shape[1]

    def blank(self, values: np.ndarray, *axes: int) -> np.ndarray:
        """Return ``values`` with the excluded input zeroed along the given weight axes."""
        if self.left_out is not None:
            values = values.copy()
            for axis in axes:
                values.swapaxes(0, axis)[1 + self.left_out] = 0
        return values

    def features(
        self, block: FeatureBlock, rows: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the imputed features, optionally filtered by a boolean row mask."""
        values = block.values if rows is None else _filter_rows(block.values, rows)
        if self.columns is not None:
            values = values[self.columns]
        if self.fills is not None:
            values = np.where(values == GAP, self.fills[:, None], values)
        return values

    def inputs(self, block: FeatureBlock) -> FeatureBlock:
        """Return model inputs for the complete rows of all parts, with a leading row of ones."""
        values = self.features(block)
        inputs = np.empty((self.width, len(block.labels)))
        inputs[0] = 1.0
        np.matmul(self.basis.T, values - self.center[:, None], out=inputs[1:])
        is_complete = np.isfinite(values.sum(axis=0) + block.labels)
        return FeatureBlock(self.blank(inputs, 0), block.labels, block.parts).keep(
            is_complete
        )


class LossQuery(NamedTuple):
    """The weight vectors, one per row, at which to evaluate a model's log loss and derivatives.

    Hessians are computed in the floating-point precision of ``hessians_at``.
    """

    view: ModelView
    gradients_at: np.ndarray
    hessians_at: np.ndarray
    losses_at: np.ndarray


def as_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split the feature array into columns. Spark transfers a single array about twice as fast."""
    for batch in filter(len, batches):
        flat_values = batch["features"].flatten().to_numpy(zero_copy_only=False)
        features = flat_values.reshape(batch.num_rows, -1).T.copy()
        columns = {f"x{index}": values for index, values in enumerate(features)}
        yield pa.record_batch(
            columns | {name: batch[name] for name in ("label", "part", "key")}
        )


def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise batches as compressed blocks, so later passes avoid per-row overhead."""
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    for batch in as_columns(batches):
        for start in range(0, batch.num_rows, _BLOCK_ROWS):
            chunk = batch.slice(start, _BLOCK_ROWS)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, chunk.schema, options=options) as writer:
                writer.write_batch(chunk)
            row_count = pa.array([chunk.num_rows], pa.int32())
            yield pa.record_batch(
                {"rows": row_count, "block": [sink.getvalue().to_pybytes()]}
            )


def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialise the blocks produced by :func:`pack` into record batches."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for block in batch["block"]:
            yield from pa.ipc.open_stream(block.as_buffer(), options=options)


def reduce_rows(
    batches: Iterable[pa.RecordBatch],
    read: Callable,
    measure: Callable[[FeatureBlock], list[tuple]],
    merge: Callable[[tuple, tuple], tuple],
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition into one list of partial results."""
    return _merge_partial_batches(
        (measure(FeatureBlock.of(batch)) for batch in read(batches)), merge
    )


def reduce_partials(
    batches: Iterable[pa.RecordBatch], merge: Callable[[tuple, tuple], tuple]
) -> Iterator[pa.RecordBatch]:
    """Merge the partial results of many partitions into one."""
    buffers = (scalar.as_buffer() for batch in batches for scalar in batch["partial"])
    return _merge_partial_batches(map(pickle.loads, buffers), merge)


def merge_partials(
    partials: Iterable[list], merge: Callable[[tuple, tuple], tuple]
) -> list | None:
    """Merge lists of partial results element-wise, or return ``None`` if there are none."""
    merged = None
    for partial in partials:
        merged = partial if merged is None else list(map(merge, merged, partial))
    return merged


def _merge_partial_batches(
    partials: Iterable[list], merge: Callable
) -> Iterator[pa.RecordBatch]:
    merged = merge_partials(partials, merge)
    if merged is not None:
        yield pa.record_batch({"partial": [pickle.dumps(merged)]})


def describe(block: FeatureBlock, views: Sequence[ModelView]) -> list[tuple]:
    """Compute statistics of each view's training rows, treating the label as an extra variable.

    Each result holds the row count and two tuples of (count, mean, scatter, minimum, maximum):
    univariate over each variable's finite values, then multivariate over the complete rows.
    """
    return [_summarize_block(block, view) for view in views]


def _summarize_block(block: FeatureBlock, view: ModelView) -> tuple:
    train_mask = block.parts != view.held_out
    values = np.vstack([view.features(block, train_mask), block.labels[train_mask]])
    is_finite = np.isfinite(values)
    complete_values = _filter_rows(values, is_finite.all(axis=0))
    count = complete_values.shape[1]
    mean = complete_values.sum(axis=1) / max(count, 1)
    centered = complete_values - mean[:, None]
    scatter = centered @ centered.T
    min_max = complete_values.min(axis=1, initial=np.inf), complete_values.max(
        axis=1, initial=-np.inf
    )

    is_incomplete = ~is_finite.all(axis=0)
    values = values[:, is_incomplete]
    is_finite = is_finite[:, is_incomplete]
    incomplete_mean = values.sum(axis=1, where=is_finite) / np.maximum(
        is_finite.sum(axis=1), 1
    )
    incomplete_moments = (
        is_finite.sum(axis=1),
        incomplete_mean,
        np.square(values - incomplete_mean[:, None]).sum(axis=1, where=is_finite),
        values.min(axis=1, where=is_finite, initial=np.inf),
        values.max(axis=1, where=is_finite, initial=-np.inf),
    )
    column_moments = _merge_moments(
        (count, mean, scatter.diagonal(), *min_max), incomplete_moments
    )
    return len(is_incomplete), column_moments, (count, mean, scatter, *min_max)


def merge_descriptions(a: tuple, b: tuple) -> tuple:
    """Merge two partial :func:`describe` results for the same view."""
    return a[0] + b[0], _merge_moments(a[1], b[1]), _merge_moments(a[2], b[2])


def _merge_moments(a: tuple, b: tuple) -> tuple:
    # Use the pairwise update of Chan, Golub and LeVeque to avoid catastrophic cancellation.
    count_a, mean_a, scatter_a, min_a, max_a = a
    count_b, mean_b, scatter_b, min_b, max_b = b
    fraction_b = count_b / np.maximum(count_a + count_b, 1)
    delta = mean_b - mean_a
    delta_product = np.outer(delta, delta) if scatter_a.ndim == 2 else delta * delta
    return (
        count_a + count_b,
        mean_a + delta * fraction_b,
        scatter_a + scatter_b + delta_product * (count_a * fraction_b),
        np.minimum(min_a, min_b),
        np.maximum(max_a, max_b),
    )


def log_loss_sums(block: FeatureBlock, probes: Sequence[LossQuery]) -> list[tuple]:
    """Return each query's row count and summed gradients, Hessians, losses and lenient losses.

    Consecutive queries whose views differ only in ``held_out`` or ``left_out``, such as the folds
    of one model, share their inputs and most of the Hessian computation.
    """
    sums = []
    for _, transform_group in itertools.groupby(
        probes, lambda query: _get_transform_key(query.view)
    ):
        queries = list(transform_group)
        shared_block = _build_shared_inputs(block, [query.view for query in queries])
        train_masks = [shared_block.parts != query.view.held_out for query in queries]
        hessians_iter = iter(
            _compute_hessians(queries, train_masks, shared_block.values)
        )
        for held_out, fold_group in itertools.groupby(
            queries, lambda query: query.view.held_out
        ):
            fold_queries, (inputs, labels, _) = list(fold_group), shared_block.keep(
                shared_block.parts != held_out
            )
            for query, gradients in zip(
                fold_queries,
                _compute_gradients(fold_queries, inputs, labels),
                strict=True,
            ):
                zero_excluded = query.view.blank
                hessians = next(hessians_iter)
                losses = np.sum(
                    _compute_log_losses(
                        zero_excluded(query.losses_at, 1), inputs, labels
                    ),
                    axis=2,
                )
                sums.append(
                    (
                        len(labels),
                        zero_excluded(gradients, 1),
                        zero_excluded(hessians, 1, 2),
                        *losses,
                    )
                )
    return sums


def _get_transform_key(view: ModelView) -> list[int]:
    return list(map(id, (view.columns, view.fills, view.center, view.basis)))


def _build_shared_inputs(block: FeatureBlock, views: list[ModelView]) -> FeatureBlock:
    """Build all inputs for views that share a transform, over the union of their training rows."""
    train_mask = np.any([block.parts != view.held_out for view in views], axis=0)
    return views[0]._replace(left_out=None).inputs(block.keep(train_mask))


def _compute_gradients(
    probes: list[LossQuery], inputs: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    counts = [len(query.gradients_at) for query in probes]
    weights = np.vstack([query.view.blank(query.gradients_at, 1) for query in probes])
    sums = np.zeros(weights.shape)
    for row_slice in _split_evenly(len(labels), _TILE_ROWS):
        tile = inputs[:, row_slice].copy()
        for weight_slice in _split_evenly(len(weights), _TILE_WEIGHTS):
            sums[weight_slice] += _probabilities(weights[weight_slice], tile) @ tile.T
    return np.split(sums - inputs @ labels, np.cumsum(counts)[:-1])


def _split_evenly(length: int, max_size: int) -> list[slice]:
    """Split ``length`` items into the fewest near-equal slices of at most ``max_size`` items."""
    count = -(-length // max_size)
    return [slice(length * i // count, length * (i + 1) // count) for i in range(count)]


def _probabilities(weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    buffer = -weights @ inputs
    with np.errstate(over="ignore"):
        np.exp(buffer, out=buffer)
    buffer += 1
    return np.divide(1, buffer, out=buffer)


def _compute_hessians(
    probes: list[LossQuery], masks: list[np.ndarray], inputs: np.ndarray
) -> list[np.ndarray]:
    counts = [len(query.hessians_at) for query in probes]
    weights = np.vstack([query.view.blank(query.hessians_at, 1) for query in probes])
    inputs = inputs.astype(weights.dtype, copy=False)
    probabilities = _probabilities(weights, inputs)
    curvatures = probabilities * (1 - probabilities) * np.repeat(masks, counts, axis=0)
    return np.split(
        _compute_weighted_gram_matrices(inputs, curvatures), np.cumsum(counts)[:-1]
    )


def _compute_log_losses(
    weights: np.ndarray, inputs: np.ndarray, labels: np.ndarray
) -> tuple:
    """Return each row's exact log loss and a lenient, probability-based one with log(0) = 0."""
    wrong_class_margins = weights @ inputs * (1 - 2 * labels)
    exact_losses = np.maximum(wrong_class_margins, 0) + np.log1p(
        np.exp(-np.abs(wrong_class_margins))
    )
    true_class_probs = np.abs(1 - labels - _probabilities(weights, inputs))
    return exact_losses, -np.log(np.where(true_class_probs > 0, true_class_probs, 1))


def _compute_weighted_gram_matrices(
    inputs: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Compute one weighted Gram matrix of the inputs for each vector of sample weights."""
    width = len(inputs)
    grams = np.empty((len(sample_weights), width, width))
    if len(sample_weights) <= width:
        for index, sample_weight in enumerate(sample_weights):
            weighted_inputs = inputs * np.sqrt(sample_weight)
            grams[index] = weighted_inputs @ weighted_inputs.T
    else:
        # With many weight vectors, it is faster to compute each pairwise product only once.
        row_idx, col_idx = np.triu_indices(width)
        pair_products = np.empty((len(row_idx), inputs.shape[1]), inputs.dtype)
        for index, start in enumerate(np.searchsorted(row_idx, range(width))):
            np.multiply(
                inputs[index],
                inputs[index:],
                out=pair_products[start : start + width - index],
            )
        grams[:, row_idx, col_idx] = grams[:, col_idx, row_idx] = (
            sample_weights @ pair_products.T
        )
    return grams


def add_sums(a: tuple, b: tuple) -> tuple:
    """Add two partial results element-wise, such as :func:`log_loss_sums` for the same query."""
    return tuple(x + y for x, y in zip(a, b, strict=True))


def count_apart(
    block: FeatureBlock, first: ModelView, second: ModelView
) -> list[tuple]:
    """Count input values that differ beyond tolerance between views, on ``first``'s training rows."""
    (first_inputs, _, parts), second_inputs = (
        first.inputs(block),
        second.inputs(block).values,
    )
    return [
        (
            int(
                (~np.isclose(first_inputs, second_inputs))[
                    :, parts != first.held_out
                ].sum()
            ),
        )
    ]


def held_out_margins(
    batches: Iterable[pa.RecordBatch], models: Sequence[tuple[ModelView, np.ndarray]]
) -> Iterator[pa.RecordBatch]:
    """Compute each model's margins for its held-out rows in the packed batches."""
    for batch in unpack(batches):
        block, scored_batches = FeatureBlock.of(batch), []
        for index, (view, weights) in enumerate(models):
            held_out_mask = block.parts == view.held_out
            centered = view.features(block, held_out_mask) - view.center[:, None]
            # Rounding in a matrix product can depend on row position. Summing term by term gives
            # identical rows identical scores, which preserves ties.
            terms = centered * (view.basis @ view.blank(weights, 0)[1:])[:, None]
            margins = functools.reduce(np.add, terms) + weights[0]
            columns = {
                "model": np.full(len(margins), index, dtype=np.int32),
                "key": batch["key"].filter(held_out_mask),
                "label": pa.array(block.labels[held_out_mask], from_pandas=True),
                "margin": pa.array(margins, from_pandas=True),
            }
            scored_batches.append(pa.record_batch(columns))
        yield pa.concat_batches(scored_batches)


def _filter_rows(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return values if rows.all() else values.compress(rows, axis=1)
