"""Exact medians without sorting, shuffling or collecting the raw values.

Spark's built-in ``median`` merges all distinct values of a column in a single task. Instead, each
scan here builds a bounded-size histogram, and the next scan refines the bin containing the middle
rank. Each bin tracks its minimum and maximum, so discrete columns such as counts and ratings
resolve in the first scan, regardless of duplicates. Continuous columns need one or two more scans,
which read only those columns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tabwright.functions import sql
from tabwright.operators.columns import require_columns, stack

# Each histogram has at most _MAX_BINS bins, reduced as needed to keep a scan within _BIN_BUDGET.
_MAX_BINS = 2**15
_MIN_BINS = 2**4
_BIN_BUDGET = 2**22

# While a column's range is unknown, half of the bins cover absolute values below this threshold.
_TYPICAL_MAGNITUDE = 100.0

_NO_FOLD = -1


class Median(NamedTuple):
    """A column's non-missing value count and its median, which is ``None`` if the count is 0."""

    n_values: int
    value: float | None


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, Median]:
    """Compute each column's exact median, ignoring null and NaN.

    For an even number of values, the two middle values are averaged.
    """
    return _search_medians(df.withColumn("_fold", lit(0)), columns, [_NO_FOLD])[0]


def out_of_fold_medians(
    df: DataFrame, columns: Sequence[str], fold: str, folds: int
) -> list[dict[str, Median]]:
    """For each fold, compute exact medians over all other folds. Scans are shared across folds."""
    return _search_medians(df.withColumn("_fold", col(fold)), columns, range(folds))


def approx_medians(
    df: DataFrame, columns: Sequence[str], rank_error: float = 1e-3
) -> dict[str, Median]:
    """Approximate each column's median to within a relative rank error of ``rank_error``.

    The result is always a value from the column. The search stops once it is within tolerance, so
    the number of scans does not grow with the table size.
    """
    return _search_medians(
        df.withColumn("_fold", lit(0)), columns, [_NO_FOLD], rank_error
    )[0]


class _ValueRange(NamedTuple):
    """An inclusive range of a column's values, from ``low`` to ``high``."""

    column: str
    low: float = -math.inf
    high: float = math.inf


class _RankTarget(NamedTuple):
    """A search for the value at a 0-based rank in a range, with a rank tolerance of ``slack``."""

    within: _ValueRange
    rank: int
    slack: int

    @property
    def is_found(self) -> bool:
        return self.within.low == self.within.high

    def narrow(self, histogram: np.recarray) -> _RankTarget:
        """Return this target narrowed to the histogram bin that contains its rank."""
        target_bin = histogram.bin[
            np.searchsorted(histogram.rows.cumsum(), self.rank, side="right")
        ]
        rank = self.rank - int(histogram.rows[histogram.bin < target_bin].sum())
        bin_stats = histogram[histogram.bin == target_bin]
        low = float(bin_stats.low.min())
        high = float(bin_stats.high.max())
        if rank <= self.slack:
            high = low
        elif rank >= bin_stats.rows.sum() - 1 - self.slack:
            low = high
        return _RankTarget(_ValueRange(self.within.column, low, high), rank, self.slack)


def _search_medians(
    df: DataFrame,
    columns: Sequence[str],
    left_out: Sequence[int],
    rank_error: float = 0.0,
) -> list[dict[str, Median]]:
    def get_middle_ranks(count: int) -> set[int]:
        if not count:
            return set()
        return {count // 2} if rank_error else {(count - 1) // 2, count // 2}

    require_columns(df, columns)
    histograms = _compute_histograms(
        df, [_ValueRange(column) for column in columns], len(left_out)
    )
    counts, targets = {}, {}
    for full_range, histogram in histograms.items():
        for fold in left_out:
            count = counts[full_range.column, fold] = int(
                histogram.rows[histogram.fold != fold].sum()
            )
            for rank in get_middle_ranks(count):
                targets[full_range.column, fold, rank] = _RankTarget(
                    full_range, rank, int(rank_error * count)
                )

    while histograms:
        for (column, fold, rank), target in targets.items():
            if not target.is_found:
                histogram = histograms[target.within]
                targets[column, fold, rank] = target.narrow(
                    histogram[histogram.fold != fold]
                )
        unresolved_ranges = {
            target.within for target in targets.values() if not target.is_found
        }
        histograms = _compute_histograms(df, sorted(unresolved_ranges), len(left_out))

    def compute_median(column: str, fold: int) -> Median:
        count = counts[column, fold]
        middle_values = [
            targets[column, fold, rank].within.low for rank in get_middle_ranks(count)
        ]
        return Median(
            count,
            (
                sum(value / len(middle_values) for value in middle_values)
                if middle_values
                else None
            ),
        )

    return [
        {column: compute_median(column, fold) for column in columns}
        for fold in left_out
    ]


def _compute_histograms(
    df: DataFrame, ranges: Sequence[_ValueRange], folds: int
) -> dict[_ValueRange, np.recarray]:
    """For each range, compute the count, minimum and maximum per bin and fold, sorted by bin."""
    if not ranges:
        return {}
    num_bins = min(_MAX_BINS, max(_MIN_BINS, _BIN_BUDGET // (len(ranges) * folds)))
    values_df = stack(
        df, [sql.number(value_range.column) for value_range in ranges], keep=["_fold"]
    )
    if math.isinf(ranges[0].low):
        # Every operation here is monotonic in floating point, so the bins preserve value order.
        scaled_magnitude = (
            f"1 - {_TYPICAL_MAGNITUDE}D / (abs(value) + {_TYPICAL_MAGNITUDE}D)"
        )
        normalized_value = (
            f"signum(value) * if(abs(value) = double('inf'), 2, {scaled_magnitude}) / 2"
        )
        values_df = values_df.filter("value IS NOT NULL")
    else:
        low = f"{sql.array(value_range.low for value_range in ranges)}[slot]"
        high = f"{sql.array(value_range.high for value_range in ranges)}[slot]"
        normalized_value = f"(value - {low}) / ({high} - {low})"
        values_df = values_df.filter(f"value >= {low} AND value <= {high}")
    bin_stats = (
        values_df.groupBy(
            "slot",
            expr(f"int({normalized_value} * {num_bins}) AS bin"),
            expr("_fold AS fold"),
        )
        .agg(
            expr("count(*) AS rows"),
            expr("min(value) AS low"),
            expr("max(value) AS high"),
        )
        .toArrow()
        .sort_by([("slot", "ascending"), ("bin", "ascending")])
    )
    records = np.rec.fromarrays(
        [column.to_numpy() for column in bin_stats], names=bin_stats.column_names
    )
    split_indices = np.searchsorted(records.slot, np.arange(1, len(ranges)))
    return dict(zip(ranges, np.split(records, split_indices), strict=True))
