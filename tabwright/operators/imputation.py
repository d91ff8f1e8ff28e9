"""Missing value imputation. Fitting is an aggregation and transforming is a projection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from tabwright.functions import sql
from tabwright.operators.categories import collect_modes
from tabwright.operators.columns import (
    columns_of_type,
    missing_to_null_exprs,
    require_columns,
    with_expressions,
)
from tabwright.operators.medians import exact_medians


@dataclass(frozen=True)
class Imputer:
    """Replaces null and NaN with a per-column fill value. A fill of ``None`` yields null."""

    fills: Mapping[str, str | float | None]

    @classmethod
    def by_type(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        string_fill: str,
        numeric_fill: float,
    ) -> Imputer:
        """Impute string columns with ``string_fill`` and all others with ``numeric_fill``."""
        require_columns(df, columns)
        string_columns = columns_of_type(df, StringType)
        return cls(
            {
                column: string_fill if column in string_columns else numeric_fill
                for column in columns
            }
        )

    @classmethod
    def by_median(
        cls, df: DataFrame, columns: Sequence[str], fallback: float | None = None
    ) -> Imputer:
        """Impute each column with its exact median in ``df``, or ``fallback`` if it has none."""
        medians = exact_medians(df, columns).items()
        return cls(
            {name: value if count else fallback for name, (count, value) in medians}
        )

    @classmethod
    def by_mode(cls, df: DataFrame, columns: Sequence[str]) -> Imputer:
        """Impute each column with its mode in ``df``. Ties go to the smallest value."""
        return cls(collect_modes(df, columns))

    def __or__(self, other: Imputer) -> Imputer:
        return Imputer({**self.fills, **other.fills})

    def transform(self, df: DataFrame) -> DataFrame:
        """Fill missing values in ``df``. Blank strings are not treated as missing."""
        exprs = missing_to_null_exprs(df, self.fills)
        return with_expressions(
            df,
            {
                column: sql.fill_null(exprs[column], fill)
                for column, fill in self.fills.items()
            },
        )
