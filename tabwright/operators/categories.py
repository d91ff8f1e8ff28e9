"""Statistics for categorical columns: modes, levels, list tokens and boolean flags.

String comparisons are always exact. All counts are partially aggregated before the shuffle, so
heavily skewed values cost no more than rare ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, posexplode

from tabwright import settings
from tabwright.functions import parse_list, sql
from tabwright.operators.columns import (
    aggregate_columns,
    missing_to_null_exprs,
    melt,
    require_columns,
    stack,
)
from tabwright.operators.ranking import add_row_numbers, top_k
from tabwright.runtime import create_small_dataframe


class TooManyLevelsError(ValueError):
    """Raised when a column's cardinality exceeds the limit for one-hot encoding."""


def column_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its mode and frequency. Ties go to the smallest value.

    The columns must have the same type. A column with no values has a null mode and frequency 0.
    """
    modes_df = (
        stack(df, missing_to_null_exprs(df, columns).values())
        .filter("value IS NOT NULL")
        .groupBy("slot", "value")
        .count()
        .groupBy("slot")
        .agg(F.expr("min(struct(-count AS rarity, value)) AS best"))
    )
    names_df = create_small_dataframe(
        df.sparkSession, enumerate(columns), "slot int, column_name string"
    )
    return names_df.join(broadcast(modes_df), "slot", "left").selectExpr(
        "column_name",
        "best.value AS mode_value",
        "coalesce(-best.rarity, 0) AS frequency",
    )


def collect_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Collect the mode of each column, or ``None`` if the column has no values."""
    if not columns:
        return {}
    return {
        row.column_name: row.mode_value for row in column_modes(df, columns).collect()
    }


def distinct_values(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Return each column's distinct values, including null, numbered by their minimum key."""
    levels_df = (
        melt(df, missing_to_null_exprs(df, columns), keep=[key])
        .groupBy("column_name", "value")
        .agg(F.min(key).alias("first_id"), F.count("*").alias("n_rows"))
    )
    return add_row_numbers(levels_df, order=["first_id"], by=["column_name"])


def collect_levels(
    df: DataFrame, column: str, max_levels: int | None = None
) -> list[str]:
    """Collect a column's distinct non-null values as strings, sorted by code point.

    Raises :class:`TooManyLevelsError` if there are more than ``max_levels``, which defaults to
    ``settings.MAX_LEVELS``.
    """
    require_columns(df, [column])
    limit_name = "max_levels" if max_levels else settings.MAX_LEVELS.name
    max_levels = max_levels or settings.MAX_LEVELS.of(df.sparkSession)
    levels_df = (
        df.selectExpr(f"string({sql.name(column)}) AS level").dropna().distinct()
    )
    levels = [
        row.level for row in levels_df.orderBy("level").limit(max_levels + 1).collect()
    ]
    if len(levels) > max_levels:
        raise TooManyLevelsError(
            f"{column} has more than {max_levels} levels; raise {limit_name} to encode them all"
        )
    return levels


def first_k_distinct(
    df: DataFrame, column: str, key: str, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` distinct tokens of a list column, ordered by key, then list index.

    Each row has the ``token``, its rank (``position``), and the key (``first_id``) and list index
    (``place``) of its first occurrence.
    """
    return top_k(
        _explode_tokens_with_first_id(df, column, key, by),
        k,
        ["first_id", "place", "token"],
        by,
    )


def collect_first_tokens(df: DataFrame, column: str, key: str, k: int) -> list[str]:
    """Collect the same tokens as :func:`first_k_distinct` into an ordered list."""
    tokens_df = (
        _explode_tokens_with_first_id(df, column, key)
        .orderBy("first_id", "place", "token")
        .limit(k)
    )
    return [row.token for row in tokens_df.collect()]


def first_tokens_outside_folds(
    df: DataFrame, column: str, key: str, k: int, fold: str, folds: int
) -> list[list[str]]:
    """For each fold, return the first ``k`` distinct tokens across all other folds."""
    # Collecting k tokens per fold is enough: any token in the overall first k is also in the
    # first k of the fold where it first occurs.
    candidates = first_k_distinct(df, column, key, k, by=[fold]).collect()
    candidates.sort(key=lambda row: (row.first_id, row.place, row.token))
    return [
        list(
            dict.fromkeys(row.token for row in candidates if row[fold] != held_out_fold)
        )[:k]
        for held_out_fold in range(folds)
    ]


def _explode_tokens_with_first_id(
    df: DataFrame, column: str, key: str, by: Sequence[str] = ()
) -> DataFrame:
    # List strings are highly repetitive, so deduplicate them before parsing.
    require_columns(df, [column, key])
    return (
        df.groupBy(*by, col(sql.name(column)).alias("text"))
        .agg(F.min(sql.name(key)).alias("first_id"))
        .select(
            *by, "first_id", posexplode(parse_list(col("text"))).alias("place", "token")
        )
        .filter("token IS NOT NULL")
        .groupBy(*by, "token")
        .agg(F.expr("min(struct(first_id, place)) AS first"))
        .select(*by, "token", "first.*")
    )


class FlagCounts(NamedTuple):
    """Counts of ``t``, ``f``, null and other values in a string column."""

    n_t: int
    n_f: int
    n_null: int
    n_other: int

    @property
    def majority(self) -> str | None:
        """The more frequent of ``t`` and ``f``: ``f`` on a tie, ``None`` if neither occurs."""
        if not self.n_t and not self.n_f:
            return None
        return "t" if self.n_t > self.n_f else "f"

    def is_flag(self, fill: str | None = None) -> bool:
        """Return whether the values are exactly ``t`` and ``f`` after filling nulls with ``fill``."""
        value_counts = [("t", self.n_t), ("f", self.n_f), (fill, self.n_null)]
        return not self.n_other and {
            value for value, count in value_counts if count
        } == {"t", "f"}


def detect_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per string column with its :class:`FlagCounts` and ``is_flag``.

    Nulls are not imputed, so a column that contains any is not a flag.
    """
    count_exprs = {
        name: f"count_if(value = {field_index})"
        for field_index, name in enumerate(FlagCounts._fields)
    }
    return aggregate_columns(
        df, _flag_index_exprs(df, columns), **count_exprs
    ).selectExpr("*", "n_t > 0 AND n_f > 0 AND n_null = 0 AND n_other = 0 AS is_flag")


def count_flags(df: DataFrame, columns: Sequence[str]) -> dict[str, FlagCounts]:
    """Compute the flag counts of each string column in a single scan."""
    (counts,) = _flag_counts_by_fold(
        df.withColumn("_fold", lit(0)), columns, "_fold", 1
    )
    return _to_flag_counts(columns, counts)


def count_flags_out_of_fold(
    df: DataFrame, columns: Sequence[str], fold: str, folds: int
) -> list[dict[str, FlagCounts]]:
    """For each fold, compute the flag counts over all other folds. Uses a single scan."""
    counts = _flag_counts_by_fold(df, columns, fold, folds)
    return [
        _to_flag_counts(columns, train_counts)
        for train_counts in counts.sum(axis=0) - counts
    ]


def _flag_counts_by_fold(
    df: DataFrame, columns: Sequence[str], fold: str, folds: int
) -> np.ndarray:
    counts = np.zeros((folds, len(columns), len(FlagCounts._fields)), dtype=np.int64)
    if columns:
        stacked_df = stack(df, _flag_index_exprs(df, columns).values(), keep=[fold])
        for fold_id, slot, field_index, count in (
            stacked_df.groupBy(fold, "slot", "value").count().collect()
        ):
            counts[fold_id, slot, field_index] = count
    return counts


def _to_flag_counts(
    columns: Sequence[str], counts: np.ndarray
) -> dict[str, FlagCounts]:
    return {
        name: FlagCounts(*row)
        for name, row in zip(columns, counts.tolist(), strict=True)
    }


def _flag_index_exprs(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Build a SQL expression per column that maps each value to its ``FlagCounts`` field index."""
    return {
        column: f"CASE string({expr}) WHEN 't' THEN 0 WHEN 'f' THEN 1 ELSE nvl2({expr}, 3, 2) END"
        for column, expr in missing_to_null_exprs(df, columns).items()
    }
