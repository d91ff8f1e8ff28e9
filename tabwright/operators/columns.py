"""Helpers for selecting, validating and reshaping columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, posexplode_outer
from pyspark.sql.types import DataType, DoubleType, FloatType, LongType

from tabwright.functions import parse_list, sql
from tabwright.runtime import create_small_dataframe

TypeSelector = type[DataType] | tuple[type[DataType], ...]


class MissingColumnError(ValueError):
    """Raised when a required column is missing from a DataFrame."""


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "the table"
) -> None:
    """Raise :class:`MissingColumnError` if any of the columns is missing.

    Many Spark operations would silently ignore an unknown column name.
    """
    existing_columns = set(df.columns)
    missing_columns = [
        column for column in dict.fromkeys(columns) if column not in existing_columns
    ]
    if missing_columns:
        raise MissingColumnError(
            f"{table_name} has no column {', '.join(missing_columns)}"
        )


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order."""
    require_columns(df, columns)
    return df.selectExpr(*map(sql.name, columns))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the named columns, raising :class:`MissingColumnError` if any is missing."""
    require_columns(df, columns)
    return select_columns(
        df, [column for column in df.columns if column not in columns]
    )


def columns_of_type(
    df: DataFrame, include: TypeSelector = DataType, exclude: TypeSelector = ()
) -> list[str]:
    """Return the names of the columns whose type matches ``include`` but not ``exclude``."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, include)
        and not isinstance(field.dataType, exclude)
    ]


def select_by_type(
    df: DataFrame, include: TypeSelector = DataType, exclude: TypeSelector = ()
) -> DataFrame:
    """Select the columns whose type matches ``include`` but not ``exclude``."""
    return select_columns(df, columns_of_type(df, include, exclude))


def missing_to_null_exprs(df: DataFrame, columns: Iterable[str]) -> dict[str, str]:
    """Build a SQL expression per column that converts NaN to null and preserves the type."""
    columns = list(columns)
    require_columns(df, columns)
    float_columns = set(columns_of_type(df, (DoubleType, FloatType)))
    quoted_names = {column: sql.name(column) for column in columns}
    return {
        column: f"if(isnan({name}), NULL, {name})" if column in float_columns else name
        for column, name in quoted_names.items()
    }


def numbers(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Build a SQL expression per numeric column that casts to double, with null if missing."""
    require_columns(df, columns)
    return {column: sql.number(column) for column in columns}


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns in place or append new ones, like ``withColumns`` for SQL strings."""
    projection = {column: sql.name(column) for column in df.columns} | dict(expressions)
    return df.selectExpr(
        *[f"{expr} AS {sql.name(column)}" for column, expr in projection.items()]
    )


def drop_null_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (all columns by default).

    Unlike ``na.drop``, this allows predicate pushdown to the scan.
    """
    columns = df.columns if columns is None else columns
    require_columns(df, columns)
    float_columns = set(columns_of_type(df, (DoubleType, FloatType)))
    predicates = [f"{sql.name(column)} IS NOT NULL" for column in columns]
    predicates += [
        f"NOT isnan({sql.name(column)})"
        for column in columns
        if column in float_columns
    ]
    return df.filter(" AND ".join(predicates)) if predicates else df


def assemble_features(df: DataFrame, key: str, label: str) -> DataFrame:
    """Return ``(key, features, label)``, with all other columns in the ``features`` array.

    The feature names are stored in order under ``names`` in that column's metadata.
    """
    feature_names = drop_columns(df, [key, label]).columns
    features = F.expr(
        f"array({', '.join(f'double({sql.name(name)})' for name in feature_names)})"
    )
    return df.select(
        sql.name(key),
        features.alias("features", metadata={"names": feature_names}),
        col(sql.name(label)).alias("label"),
    )


def explode_list(
    df: DataFrame, column: str, keep: Sequence[str], item: str
) -> DataFrame:
    """Explode a string-encoded list into one row per element, with a 1-based ``position``.

    Rows with no elements are kept, with position 0 and a null item.
    """
    passthrough_columns = list(map(sql.name, keep))
    elements = posexplode_outer(parse_list(col(sql.name(column)))).alias(
        "position", item
    )
    return df.select(*passthrough_columns, elements).selectExpr(
        *passthrough_columns, "coalesce(position + 1, 0) AS position", sql.name(item)
    )


def stack(
    df: DataFrame, expressions: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot expressions into ``(slot, value)`` rows, where ``slot`` is the expression index."""
    explode_expr = f"posexplode(array({', '.join(expressions)})) AS (slot, value)"
    return df.selectExpr(*map(sql.name, keep), explode_expr)


def melt(
    df: DataFrame,
    expressions: Mapping[str, str],
    keep: Sequence[str],
    name: str = "column_name",
) -> DataFrame:
    """Unpivot named expressions into rows of ``keep`` columns, expression name and ``value``."""
    name_expr = f"string({sql.array(expressions)}[slot]) AS {sql.name(name)}"
    return stack(df, expressions.values(), keep).selectExpr(
        *map(sql.name, keep), name_expr, "value"
    )


def aggregate_columns(
    df: DataFrame, expressions: Mapping[str, str], **aggregates: str
) -> DataFrame:
    """Aggregate multiple columns in a single scan, returning one row per ``column_name``.

    Each aggregate is a SQL expression over ``value``. Unpivoting keeps the generated code small
    regardless of table width, and each task shuffles only one partial aggregate per column. Empty
    input still produces a row for every column, with counts of 0.
    """
    aggregated_df = (
        stack(df, expressions.values())
        .groupBy("slot")
        .agg(
            *[
                F.expr(f"{aggregate} AS {name}")
                for name, aggregate in aggregates.items()
            ]
        )
    )
    names_df = create_small_dataframe(
        df.sparkSession, enumerate(expressions), "slot int, column_name string"
    )
    count_columns = columns_of_type(aggregated_df, LongType)
    return names_df.join(broadcast(aggregated_df), "slot", "left").selectExpr(
        "column_name",
        *[
            f"coalesce({name}, 0) AS {name}" if name in count_columns else name
            for name in aggregates
        ],
    )
