"""Univariate feature selection: score each feature by its association with the label."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    format_string,
)

from tabwright.functions import parse_list, sql
from tabwright.models.matrix import summarize
from tabwright.operators.columns import drop_null_rows, require_columns
from tabwright.runtime import create_small_dataframe

# Round scores to nine significant digits before ranking, so that floating-point summation order
# cannot affect tie-breaking.
_RANKING_FORMAT = "%.8e"

# A squared correlation this close to 1 is perfect up to floating-point error.
_PERFECT_CORRELATION_TOLERANCE = 1e-14


def f_statistic(correlation: np.ndarray, n_rows: int) -> np.ndarray:
    """Compute ``(n - 2) r^2 / (1 - r^2)``: 0 if ``r`` is undefined, infinite if ``|r|`` is 1."""
    r_squared = np.nan_to_num(correlation) ** 2
    scores = (
        (n_rows - 2)
        * r_squared
        / np.maximum(1 - r_squared, _PERFECT_CORRELATION_TOLERANCE)
    )
    return np.where(1 - r_squared < _PERFECT_CORRELATION_TOLERANCE, np.inf, scores)


def top_k_indices(scores: Sequence[float], k: int) -> list[int]:
    """Return the sorted indices of the ``k`` highest scores. Ties favour the higher index."""
    if k < 1:
        raise ValueError("k must be at least 1")
    ranked = sorted(
        (float(_RANKING_FORMAT % score), index) for index, score in enumerate(scores)
    )
    return sorted(index for _, index in ranked[-k:])


def f_scores(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Return each column's ``correlation`` and ``f_score``, computed over complete rows."""
    comoments = summarize(df, columns, label).complete
    correlation = comoments.label_correlation()
    rows = zip(
        columns,
        [None if math.isnan(value) else value for value in correlation.tolist()],
        f_statistic(correlation, comoments.count).tolist(),
        strict=True,
    )
    schema = "column_name string, correlation double, f_score double"
    return create_small_dataframe(df.sparkSession, rows, schema)


def select_k_best(
    df: DataFrame, columns: Sequence[str], label: str, k: int
) -> list[str]:
    """Return the ``k`` columns with the highest F scores, preserving input order."""
    comoments = summarize(df, columns, label).complete
    scores = f_statistic(comoments.label_correlation(), comoments.count)
    return [columns[index] for index in top_k_indices(scores, k)]


def token_f_scores(df: DataFrame, column: str, label: str) -> DataFrame:
    """Score each ``token`` of a list column as a binary feature against a binary label.

    Indicator columns are never materialised. The ``f_score`` is derived from the number of rows
    containing the token (``n_rows``) and the positives among them (``n_positive``), so only
    per-token counts are needed.
    """
    require_columns(df, [column])
    labelled_df = drop_null_rows(df, [label]).selectExpr(
        f"{sql.name(column)} AS text", f"{sql.name(label)} = 1 AS positive"
    )
    total, positives = labelled_df.selectExpr("count(*)", "count_if(positive)").first()
    counts_df = (
        labelled_df.select(
            explode(array_distinct(parse_list(col("text")))).alias("token"), "positive"
        )
        .filter("token IS NOT NULL")
        .groupBy("token")
        .agg(count("*").alias("n_rows"), count_if("positive").alias("n_positive"))
    )
    # Use decimals: these products can overflow bigint, exceed double precision and nearly cancel.
    scaled_cov = f"double({total}BD * n_positive - {positives}BD * n_rows)"
    scaled_label_var = sql.literal(float(positives * (total - positives)))
    r_squared = f"try_divide(pow({scaled_cov}, 2), {scaled_label_var} * n_rows * ({total} - n_rows))"
    return counts_df.selectExpr("*", f"{r_squared} AS explained").selectExpr(
        *counts_df.columns,
        f"""CASE WHEN explained IS NULL THEN 0D
                 WHEN 1 - explained < {sql.literal(_PERFECT_CORRELATION_TOLERANCE)} THEN double('inf')
                 ELSE ({total} - 2) * explained / (1 - explained) END AS f_score""",
    )


def select_top_tokens(df: DataFrame, column: str, label: str, k: int) -> list[str]:
    """Return the top ``k`` tokens by F score. Ties favour the later token in code point order."""
    score = format_string(_RANKING_FORMAT, "f_score").cast("double")
    top_df = (
        token_f_scores(df, column, label).orderBy(score.desc(), desc("token")).limit(k)
    )
    return sorted(row.token for row in top_df.collect())
