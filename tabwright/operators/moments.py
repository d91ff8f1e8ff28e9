"""Count, mean, standard deviation and range of numeric columns, ignoring missing values."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tabwright.operators.columns import aggregate_columns, numbers


@dataclass(frozen=True)
class Moments:
    """Summary statistics for a column. All but ``count`` are ``None`` if it has no values."""

    count: int
    mean: float | None = None
    variance: float | None = None
    minimum: float | None = None
    maximum: float | None = None

    def deviation(self, ddof: int = 0) -> float | None:
        """Return the standard deviation with divisor ``count - ddof``; exactly 0 if constant."""
        if not self.variance:
            return self.variance
        return math.sqrt(self.variance * self.count / (self.count - ddof))


def collect_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Collect the moments of each column in a single scan."""
    moments_by_column = {
        name: Moments(*values) for name, *values in _aggregate(df, columns).collect()
    }
    return {column: moments_by_column[column] for column in columns}


def column_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its count, mean, sample and population std, min and max."""
    return _aggregate(df, columns).selectExpr(
        "column_name",
        "n_values",
        "mean",
        "sqrt(variance * try_divide(n_values, n_values - 1)) AS std_sample",
        "sqrt(variance) AS std_population",
        "min_value",
        "max_value",
    )


def _aggregate(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    # Merging partial aggregates can give a constant column a variance of around 1e-30, and scaling
    # by that would amplify floating-point noise. Checking min = max detects constants exactly.
    return aggregate_columns(
        df,
        numbers(df, columns),
        n_values="count(value)",
        mean="if(min(value) = max(value), min(value), avg(value))",
        variance="if(min(value) = max(value), 0D, var_pop(value))",
        min_value="min(value)",
        max_value="max(value)",
    )
