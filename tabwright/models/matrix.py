"""Aggregations over a numeric table whose result size is independent of the row count.

Spark's aggregate functions would need one expression per pair of features. Instead, each task
processes its rows in batches with BLAS, and the partial results are merged by tree aggregation.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tabwright.functions import sql
from tabwright.models import kernels
from tabwright.models.compact import build_feature_array_sql
from tabwright.models.kernels import LossQuery, ModelView
from tabwright.models.summary import Summary
from tabwright.operators.columns import require_columns
from tabwright.runtime import (
    cached,
    get_scratch_root,
    create_small_dataframe,
    estimate_task_count,
    temporary_table,
)

# Pickle the kernels by value so that workers need NumPy and Arrow, but not this package.
cloudpickle.register_pickle_by_value(kernels)

# Approximate number of partial results merged per task, and the maximum collected to the driver.
_FAN_IN = 32

# Skew threshold: a partition this many rows above three times the mean per task slows every pass.
_TOLERATED_EXCESS_ROWS = 30_000

# Coalescing merges whole partitions, which can double a task's rows while other cores are idle. To
# limit this, keep up to this multiple of the task count, provided tasks average this many rows.
_SPARE_TASK_FACTOR, _SPARE_TASK_ROWS = 4, 30_000


def summarize(
    df: DataFrame, columns: Sequence[str], label: str | None = None
) -> Summary:
    """Compute the moments and covariances of numeric columns and a label in one scan."""
    return summarize_views(df, columns, [ModelView()], label)[0]


def summarize_views(
    df: DataFrame,
    columns: Sequence[str],
    views: Sequence[ModelView],
    label: str | None = None,
    part: str | None = None,
) -> list[Summary]:
    """Summarise each view's training rows in one scan. ``part`` names the fold or split column."""
    input_df = _select_kernel_columns(df, columns, label, part)
    describe = partial(kernels.describe, views=views)
    view_stats = _reduce(
        input_df, len(columns), kernels.as_columns, describe, kernels.merge_descriptions
    )
    return [Summary.of_description(columns, stats) for stats in view_stats]


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Correlate each ordered pair of columns over complete rows. Constant columns yield null."""
    matrix = summarize(df, columns).complete.correlation().tolist()
    records = [
        (a, b, None if math.isnan(value) else value)
        for a, row in zip(columns, matrix, strict=True)
        for b, value in zip(columns, row, strict=True)
    ]
    schema = "column_a string, column_b string, correlation double"
    return create_small_dataframe(df.sparkSession, records, schema)


class LossSums(NamedTuple):
    """The result of a :class:`LossQuery`, summed over the training rows of its view."""

    rows: int
    gradients: np.ndarray
    hessians: np.ndarray
    losses: np.ndarray
    lenient_losses: np.ndarray


@dataclass(frozen=True)
class FeatureMatrix:
    """A feature table cached as compressed columnar blocks for iterative solvers.

    The blocks keep their lineage, so Spark can recompute them if an executor is lost.
    """

    blocks: DataFrame
    columns: Sequence[str]
    key_type: str
    tasks: int

    @classmethod
    @contextmanager
    def cache(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        label: str,
        part: str | None = None,
        key: str | None = None,
    ) -> Iterator[FeatureMatrix]:
        """Cache the matrix within a ``with`` block. ``part`` names the fold or split column."""
        get_scratch_root(df.sparkSession)
        input_df = _select_kernel_columns(df, columns, label, part, key)
        with ExitStack() as stack:
            packed_df = input_df.mapInArrow(kernels.pack, kernels.BLOCK_SCHEMA)
            blocks_df = stack.enter_context(cached(packed_df))
            partition_sizes = (
                blocks_df.groupBy(spark_partition_id())
                .sum("rows")
                .toArrow()[1]
                .to_numpy()
            )
            num_tasks = estimate_task_count(df.sparkSession, int(partition_sizes.sum()))
            if (
                partition_sizes.max(initial=0)
                > 3 * partition_sizes.sum() / num_tasks + _TOLERATED_EXCESS_ROWS
            ):
                # Block boundaries may change on recomputation, so materialise before repartitioning.
                rebalanced_df = stack.enter_context(
                    temporary_table(packed_df, "blocks")
                ).repartition(num_tasks)
                blocks_df = stack.enter_context(cached(rebalanced_df))
                packed_df.unpersist()
            else:
                task_limit = min(
                    _SPARE_TASK_FACTOR * num_tasks,
                    int(partition_sizes.sum()) // _SPARE_TASK_ROWS,
                )
                blocks_df = blocks_df.coalesce(max(num_tasks, task_limit))
                num_tasks = max(num_tasks, min(task_limit, len(partition_sizes)))
            key_type = input_df.schema["key"].dataType.simpleString()
            yield cls(blocks_df.select("block"), columns, key_type, num_tasks)

    def summarize(
        self, views: Sequence[ModelView], names: Sequence[Sequence[str]] | None = None
    ) -> list[Summary]:
        """Summarise each view's training rows in one pass, before centring and projection.

        ``names`` must supply the column names if the views select their own columns.
        """
        view_stats = self._reduce(
            partial(kernels.describe, views=views), kernels.merge_descriptions
        )
        return list(
            map(
                Summary.of_description, names or [self.columns] * len(views), view_stats
            )
        )

    def probe(self, probes: Sequence[LossQuery]) -> list[LossSums]:
        """Evaluate the log loss and its derivatives for all queries in one pass."""
        results = self._reduce(
            partial(kernels.log_loss_sums, probes=probes), kernels.add_sums
        )
        return [LossSums(*sums) for sums in results]

    def inputs_close(self, first: ModelView, second: ModelView) -> bool:
        """Return whether both views' inputs match within tolerance on ``first``'s training rows."""
        count_mismatches = partial(kernels.count_apart, first=first, second=second)
        return self._reduce(count_mismatches, kernels.add_sums) == [(0,)]

    def held_out_margins(
        self, views: Sequence[ModelView], weights: Sequence[np.ndarray]
    ) -> DataFrame:
        """Score each view's held-out rows, returning ``model``, ``key``, ``label`` and ``margin``.

        ``model`` is the view's index. The margin is null for a row with a missing feature. The
        result is valid only while the matrix is cached.
        """
        score = partial(
            kernels.held_out_margins, models=list(zip(views, weights, strict=True))
        )
        schema = f"model int, key {self.key_type}, label double, margin double"
        return self.blocks.mapInArrow(score, schema)

    def _reduce(self, measure: Callable, merge: Callable) -> list[tuple]:
        return _reduce(
            self.blocks, len(self.columns), kernels.unpack, measure, merge, self.tasks
        )


def _select_kernel_columns(
    df: DataFrame,
    columns: Sequence[str],
    label: str | None,
    part: str | None = None,
    key: str | None = None,
) -> DataFrame:
    """Project the DataFrame to the schema that the kernels expect."""
    if not columns:
        raise ValueError("there are no feature columns")
    require_columns(df, filter(None, [label, part, key]))
    return df.selectExpr(
        f"{build_feature_array_sql(df, columns)} AS features",
        f"double({sql.name(label) if label else 0}) AS label",
        f"int({sql.name(part) if part else 0}) AS part",
        f"{sql.name(key) if key else 0} AS key",
    )


def _reduce(
    df: DataFrame,
    width: int,
    read: Callable,
    measure: Callable,
    merge: Callable,
    num_tasks: int | None = None,
) -> list[tuple]:
    """Apply ``measure`` to every block and combine the results by tree aggregation."""
    reduce_partition = partial(
        kernels.reduce_rows, read=read, measure=measure, merge=merge
    )
    partials_df = df.mapInArrow(reduce_partition, kernels.PARTIAL_SCHEMA)
    for num_partitions in _iter_merge_task_counts(df, num_tasks):
        partials_df = partials_df.repartition(num_partitions).mapInArrow(
            partial(kernels.reduce_partials, merge=merge), kernels.PARTIAL_SCHEMA
        )
    merged = kernels.merge_partials(
        (pickle.loads(row.partial) for row in partials_df.collect()), merge
    )
    if merged is None:
        return measure(
            kernels.FeatureBlock(np.empty((width, 0)), np.empty(0), np.empty(0))
        )
    return merged


def _iter_merge_task_counts(df: DataFrame, num_tasks: int | None) -> Iterator[int]:
    """Yield the number of tasks at each level of the aggregation tree."""
    # Querying the partition count could trigger a shuffle, so assume it is large if unknown.
    num_partials = (
        num_tasks or _FAN_IN + 4 * df.sparkSession.sparkContext.defaultParallelism
    )
    while num_partials > _FAN_IN:
        num_partials = math.ceil(num_partials / _FAN_IN)
        yield num_partials
