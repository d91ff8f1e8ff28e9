"""Compact feature tables that store each categorical as a level index instead of one-hot columns.

The index is stored under the name of the categorical's first indicator column. It is 1-based, with
0 meaning that no indicator is set, and the column metadata records the number of indicators. It is
expanded only where needed, so query plans and generated code do not grow with the number of levels.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby, islice

from pyspark.sql import DataFrame

from tabwright.functions import sql
from tabwright.models.rules import Feature
from tabwright.operators.columns import require_columns
from tabwright.operators.scaling import Scaler

_INDICATORS_KEY = "indicators"


def select_compact(
    parsed_df: DataFrame, features: Mapping[str, Feature], keep: Sequence[str]
) -> DataFrame:
    """Select the ``keep`` columns and ``features`` (keyed by output column) in compact form."""
    expressions, widths = {}, {}
    for category, group in groupby(features, lambda column: features[column].category):
        columns = list(group)
        if category is None:
            expressions |= {column: features[column].expression for column in columns}
        else:
            levels = sql.array(features[column].level for column in columns)
            expressions[columns[0]] = (
                f"int(coalesce(array_position({levels}, {category}), 0))"
            )
            widths[columns[0]] = len(columns)
    aliased = [
        f"{expression} AS {sql.name(column)}"
        for column, expression in expressions.items()
    ]
    compact_df = parsed_df.selectExpr(*map(sql.name, keep), *aliased)
    for column, width in widths.items():
        compact_df = compact_df.withMetadata(column, {_INDICATORS_KEY: width})
    return compact_df


def build_feature_array_sql(df: DataFrame, columns: Sequence[str]) -> str:
    """Build SQL that assembles a compact or expanded table's features into an array of doubles."""
    parts = []
    for is_categorical, group in _group_feature_columns(df, columns):
        if is_categorical:
            level, width = sql.name(group[0]), len(group)
            one_hot = f"array_repeat(0D, {level} - 1), array(1D), array_repeat(0D, {width} - {level})"
            parts.append(
                f"if({level} = 0, array_repeat(0D, {width}), concat({one_hot}))"
            )
        else:
            parts.append(
                f"array({', '.join(f'double({sql.name(column)})' for column in group)})"
            )
    return parts[0] if len(parts) == 1 else f"concat({', '.join(parts)})"


def build_scaled_sum_sql(
    df: DataFrame, scaler: Scaler, weights: Mapping[str, float], bias: float
) -> str:
    """Build SQL for the weighted sum of scaled features plus bias (null if a feature is null)."""
    terms = []
    for is_categorical, group in _group_feature_columns(df, list(weights)):
        if not is_categorical:
            terms += [
                f"{scaler.expression(column)} * {sql.literal(weights[column])}"
                for column in group
            ]
        elif any(scaler.spreads[column] is None for column in group):
            terms.append("double(NULL)")
        else:
            # A categorical's total contribution depends only on its level, so precompute a lookup.
            scaled_weights = {
                column: weights[column] / (scaler.spreads[column] or float("inf"))
                for column in group
            }
            baseline = -sum(
                weight * scaler.centers[column]
                for column, weight in scaled_weights.items()
            )
            by_level = sql.array(
                baseline + weight for weight in [0.0, *scaled_weights.values()]
            )
            terms.append(f"{by_level}[{sql.name(group[0])}]")
    return sql.total([*terms, sql.literal(float(bias))])


def _group_feature_columns(
    df: DataFrame, columns: Sequence[str]
) -> Iterator[tuple[bool, list[str]]]:
    """Yield ``(is_categorical, columns)`` for each categorical and each run of other columns."""
    widths = {field.name: field.metadata.get(_INDICATORS_KEY) for field in df.schema}
    remaining = iter(columns)
    groups = [
        [first, *islice(remaining, (widths.get(first) or 1) - 1)] for first in remaining
    ]
    require_columns(df, [group[0] for group in groups])
    for is_categorical, run in groupby(groups, lambda group: bool(widths[group[0]])):
        if is_categorical:
            yield from ((True, group) for group in run)
        else:
            yield False, [column for (column,) in run]
