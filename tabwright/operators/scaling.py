"""Standard and min-max scaling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tabwright.functions import sql
from tabwright.operators.columns import require_columns, with_expressions
from tabwright.operators.moments import Moments, collect_moments


@dataclass(frozen=True)
class Scaler:
    """Maps each column to ``(x - center) / spread``.

    A spread of 0 marks a constant column, which scales to 0. A spread of ``None`` marks a column
    that had no values, which scales to null. Missing values always scale to null.
    """

    centers: Mapping[str, float | None]
    spreads: Mapping[str, float | None]

    @classmethod
    def standard(cls, moments: Mapping[str, Moments], ddof: int = 0) -> Scaler:
        """Build a z-score scaler from the population standard deviation (sample if ``ddof=1``)."""
        return cls(
            {column: stats.mean for column, stats in moments.items()},
            {column: stats.deviation(ddof) for column, stats in moments.items()},
        )

    @classmethod
    def minmax(cls, moments: Mapping[str, Moments]) -> Scaler:
        """Build a scaler that maps the observed range to [0, 1], without clipping other values."""
        return cls(
            {column: stats.minimum for column, stats in moments.items()},
            {
                column: stats.maximum - stats.minimum if stats.count else None
                for column, stats in moments.items()
            },
        )

    @property
    def columns(self) -> list[str]:
        return list(self.centers)

    def leaving(self, columns: Sequence[str]) -> Scaler:
        """Return a copy of this scaler that passes the given columns through unchanged."""
        return Scaler(
            {**self.centers, **dict.fromkeys(columns, 0.0)},
            {**self.spreads, **dict.fromkeys(columns, 1.0)},
        )

    def vectors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the centers to subtract and the factors to multiply by, in column order."""
        centers = [self.centers[column] or 0.0 for column in self.columns]
        spreads = [self.spreads[column] or np.inf for column in self.columns]
        return np.array(centers), 1 / np.array(spreads)

    def expression(self, column: str) -> str:
        """Return the SQL expression that scales one column."""
        value = sql.number(column)
        center = self.centers[column]
        spread = self.spreads[column]
        if spread is None:
            return "double(NULL)"
        if spread == 0:
            return f"nvl2({value}, 0D, NULL)"
        return f"(({value} - {sql.literal(center)}) / {sql.literal(spread)})"

    def stacked_expression(self) -> str:
        """Return SQL that scales ``value`` in a long-format table with column index ``slot``."""
        center = f"{sql.array(self.centers[column] for column in self.columns)}[slot]"
        spread = f"{sql.array(self.spreads[column] for column in self.columns)}[slot]"
        return f"if({spread} = 0, nvl2(value, 0D, NULL), (value - {center}) / {spread})"

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the columns with their scaled values."""
        require_columns(df, self.columns)
        return with_expressions(
            df, {column: self.expression(column) for column in self.columns}
        )


def standard_scale(df: DataFrame, columns: Sequence[str], ddof: int = 0) -> DataFrame:
    """Standardize columns to z-scores using their own means and standard deviations."""
    return Scaler.standard(collect_moments(df, columns), ddof).transform(df)


def minmax_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale columns to [0, 1] using their own ranges."""
    return Scaler.minmax(collect_moments(df, columns)).transform(df)
