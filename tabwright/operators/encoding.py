"""Per-column numeric encoding of flags, categories and lists.

To preprocess all columns of a table together, use a :class:`~tabwright.models.recipe.Recipe`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import StringType

from tabwright.functions import sql
from tabwright.operators.categories import collect_levels, count_flags
from tabwright.operators.columns import (
    columns_of_type,
    require_columns,
    with_expressions,
)
from tabwright.runtime import create_small_dataframe


def detect_flag_columns(df: DataFrame) -> list[str]:
    """Return the string columns that contain both ``t`` and ``f`` and no nulls or other values."""
    counts_by_column = count_flags(df, columns_of_type(df, StringType))
    return [column for column, counts in counts_by_column.items() if counts.is_flag()]


def encode_flags(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Encode ``t`` as 1, ``f`` as 0 and other values as null in the given or detected columns."""
    columns = detect_flag_columns(df) if columns is None else columns
    require_columns(df, columns)
    return with_expressions(
        df,
        {
            name: f"CASE {sql.name(name)} WHEN 't' THEN 1 WHEN 'f' THEN 0 END"
            for name in columns
        },
    )


@dataclass(frozen=True)
class OneHotEncoder:
    """Encodes a categorical column as an array with one 0/1 entry per level, dropping none."""

    column: str
    levels: Sequence[str]

    @classmethod
    def fit(
        cls, df: DataFrame, column: str, max_levels: int | None = None
    ) -> OneHotEncoder:
        """Learn the levels, sorted by code point. ``max_levels`` bounds the broadcast size."""
        return cls(column, collect_levels(df, column, max_levels))

    @property
    def names(self) -> list[str]:
        """The feature name of each array entry."""
        return [f"{self.column}_{level}" for level in self.levels]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the column with ``feature`` (the active entry's name) and ``indicators``.

        Null or unseen values produce a null feature and an all-zero array. The feature names are
        stored in the metadata of ``indicators``, keyed by the name of the encoded column.
        """
        require_columns(df, [self.column])
        num_levels = len(self.levels)
        vocabulary_df = create_small_dataframe(
            df.sparkSession,
            zip(self.levels, range(num_levels), self.names, strict=True),
            "_level string, _entry int, feature string",
        )
        one_hot_expr = f"concat(array_repeat(0, _entry), array(1), array_repeat(0, {num_levels - 1} - _entry))"
        indicators = expr(
            f"if(_entry IS NULL, array_repeat(0, {num_levels}), {one_hot_expr})"
        )
        level = col(sql.name(self.column)).cast("string")
        return (
            df.join(broadcast(vocabulary_df), level == col("_level"), "left")
            .select(
                "*", indicators.alias("indicators", metadata={self.column: self.names})
            )
            .drop(self.column, "_level", "_entry")
        )
