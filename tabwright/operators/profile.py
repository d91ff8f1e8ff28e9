"""Table-level profiling and data quality reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, hll_sketch_estimate, hll_union_agg
from pyspark.sql.types import StringType

from tabwright.functions import sql
from tabwright.functions.text import BLANK_PATTERN
from tabwright.operators.columns import (
    aggregate_columns,
    columns_of_type,
    missing_to_null_exprs,
)
from tabwright.operators.medians import exact_medians
from tabwright.operators.moments import collect_moments
from tabwright.runtime import (
    run_concurrently,
    partition_group_key,
    create_small_dataframe,
)

# HyperLogLog sketches of 2**15 registers have a standard error of about 0.6%.
_SKETCH_BITS = 15


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    return df.selectExpr("count(*) AS n_rows", f"{len(df.columns)} AS n_columns")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its kind, the table shape, and missing and blank counts."""
    string_columns = columns_of_type(df, StringType)
    is_blank_exprs = {
        column: (
            f"{value} RLIKE {sql.literal(BLANK_PATTERN)}"
            if column in string_columns
            else f"nvl2({value}, false, NULL)"
        )
        for column, value in missing_to_null_exprs(df, df.columns).items()
    }
    counts_df = aggregate_columns(
        df,
        is_blank_exprs,
        n_rows="count(*)",
        n_known="count(value)",
        n_blank="count_if(value)",
    )
    return counts_df.selectExpr(
        "column_name",
        f"if(array_contains({sql.array(string_columns)}, column_name), 'text', 'number') AS kind",
        "n_rows",
        f"{len(df.columns)} AS n_columns",
        "n_rows - n_known AS n_missing",
        "n_blank",
    )


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return one row per column with its non-missing count and approximate distinct count."""
    hash_exprs = [
        f"nvl2({value}, xxhash64({value}), NULL) AS hash{i}"
        for i, value in enumerate(missing_to_null_exprs(df, df.columns).values())
    ]
    sketch_exprs = [
        f"""struct({sql.literal(column)} AS column_name, count(hash{i}) AS n_values,
                   hll_sketch_agg(hash{i}, {_SKETCH_BITS}) AS sketch)"""
        for i, column in enumerate(df.columns)
    ]
    partial_sketches_df = (
        df.selectExpr(*hash_exprs)
        .withColumn("lot", partition_group_key())
        .groupBy("lot")
        .agg(expr(f"array({', '.join(sketch_exprs)}) AS sketches"))
        .selectExpr("inline(sketches)")
    )
    # Placeholder rows keep every column in the result even if the table is empty.
    placeholders = [(column, 0, None) for column in df.columns]
    schema = "column_name string, n_values bigint, sketch binary"
    return (
        partial_sketches_df.union(
            create_small_dataframe(df.sparkSession, placeholders, schema)
        )
        .groupBy("column_name")
        .agg(
            F.sum("n_values").alias("n_values"),
            hll_sketch_estimate(hll_union_agg("sketch", True)).alias("approx_distinct"),
        )
    )


def column_drift(
    train_df: DataFrame, score_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row per numeric column measuring drift from ``train_df`` to ``score_df``.

    Each row has both tables' missing rate and median, plus the mean shift and the standard
    deviation of ``score_df``, both in units of the training standard deviation.
    """
    spark = train_df.sparkSession
    stat_funcs = [
        lambda df: df.count(),
        partial(exact_medians, columns=columns),
        partial(collect_moments, columns=columns),
    ]
    n_train, n_score, train_medians, score_medians, train_moments, score_moments = (
        run_concurrently(
            spark,
            *[partial(func, df) for func in stat_funcs for df in (train_df, score_df)],
        )
    )

    def build_drift_row(column: str) -> tuple:
        train_stats = train_moments[column]
        score_stats = score_moments[column]
        train_std = train_stats.deviation() if score_stats.count else None
        return (
            column,
            (n_train - train_stats.count) / n_train if n_train else None,
            (n_score - score_stats.count) / n_score if n_score else None,
            train_medians[column].value,
            score_medians[column].value,
            (score_stats.mean - train_stats.mean) / train_std if train_std else None,
            score_stats.deviation() / train_std if train_std else None,
        )

    return create_small_dataframe(
        spark,
        map(build_drift_row, columns),
        "column_name string, train_missing double, score_missing double, train_median double, "
        "score_median double, mean_shift double, std_ratio double",
    )
