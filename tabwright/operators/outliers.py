"""Outlier detection and replacement based on standard deviations from the column mean."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions import sql
from tabwright.operators.columns import numbers, stack, with_expressions
from tabwright.operators.medians import exact_medians
from tabwright.operators.moments import Moments, collect_moments
from tabwright.runtime import run_concurrently


def find_sigma_outliers(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    sigmas: float = 3.0,
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return a row per value strictly more than ``sigmas`` sample standard deviations from its mean.

    ``names`` optionally maps columns to the aliases reported in ``column_name``.
    """
    bounds = [
        _sigma_bounds(moments, sigmas)
        for moments in collect_moments(df, columns).values()
    ]
    lower_bounds, upper_bounds = zip(*bounds, strict=True)
    display_names = [(names or {}).get(column, column) for column in columns]
    return (
        stack(df, numbers(df, columns).values(), keep=[key])
        .selectExpr(
            sql.name(key),
            f"{sql.array(display_names)}[slot] AS column_name",
            "value",
            f"{sql.array(lower_bounds)}[slot] AS lower_bound",
            f"{sql.array(upper_bounds)}[slot] AS upper_bound",
        )
        .filter("value < lower_bound OR value > upper_bound")
    )


@dataclass(frozen=True)
class OutlierReplacer:
    """Replaces values outside each column's bounds with that column's median."""

    bounds: Mapping[str, Sequence[float]]
    medians: Mapping[str, float | None]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], sigmas: float = 3.0
    ) -> OutlierReplacer:
        """Learn the :func:`find_sigma_outliers` bounds and exact medians, outliers included."""
        moments, medians = run_concurrently(
            df.sparkSession,
            lambda: collect_moments(df, columns),
            lambda: exact_medians(df, columns),
        )
        return cls(
            {column: _sigma_bounds(moments[column], sigmas) for column in columns},
            {column: medians[column].value for column in columns},
        )

    def outliers_per_row(self) -> Column:
        """Return a column counting the values in each row that :meth:`transform` would replace."""
        indicator_exprs = [
            f"if({self._is_outside(column)}, 1, 0)" for column in self.bounds
        ]
        return F.expr(sql.total(indicator_exprs))

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace outliers with the column median. Missing values become null."""
        median_literals = {
            column: sql.literal(median) for column, median in self.medians.items()
        }
        replacement_exprs = {
            column: f"if({self._is_outside(column)}, {median_literals[column]}, {expr})"
            for column, expr in numbers(df, list(self.bounds)).items()
        }
        return with_expressions(df, replacement_exprs)

    def _is_outside(self, column: str) -> str:
        lower, upper = map(sql.literal, self.bounds[column])
        return f"{sql.number(column)} NOT BETWEEN {lower} AND {upper}"


def _sigma_bounds(moments: Moments, sigmas: float) -> list[float]:
    stddev = moments.deviation(ddof=1)
    if not stddev:
        return [-math.inf, math.inf]
    return [moments.mean - sigmas * stddev, moments.mean + sigmas * stddev]
