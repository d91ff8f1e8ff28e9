"""Key-based joins, comparisons and upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, forall, lit, when, zip_with

from tabwright.functions import sql
from tabwright.operators.columns import require_columns, select_columns
from tabwright.operators.ranking import top_k


def attach_columns(
    df: DataFrame,
    extra_df: DataFrame,
    key: str,
    sides: tuple[str, str] = ("table", "extra"),
) -> DataFrame:
    """Full outer join on a unique key, placing the columns of ``extra_df`` first.

    ``found_in`` is ``both`` for matched rows, ``sides[0]`` for rows only in ``df`` and
    ``sides[1]`` for rows only in ``extra_df``.
    """
    require_columns(df, [key])
    require_columns(extra_df, [key], "the attached table")
    if duplicate_columns := set(df.columns) & set(extra_df.columns) - {key}:
        raise ValueError(
            f"both tables have a column {', '.join(sorted(duplicate_columns))}"
        )
    table_label, extra_label = map(sql.literal, sides)
    found_in = expr(
        f"CASE WHEN _in_extra IS NULL THEN {table_label} "
        f"WHEN _in_table IS NULL THEN {extra_label} ELSE 'both' END"
    )
    return (
        extra_df.withColumn("_in_extra", lit(True))
        .join(df.withColumn("_in_table", lit(True)), key, "full")
        .withColumn("found_in", found_in)
        .drop("_in_extra", "_in_table")
    )


def is_close(a: Column, b: Column, rtol: float = 1e-5, atol: float = 1e-8) -> Column:
    """Return whether ``a`` is within ``atol + rtol * |b|`` of ``b``."""
    return F.abs(a - b) <= atol + rtol * F.abs(b)


def compare_values(
    df_a: DataFrame,
    df_b: DataFrame,
    key: str,
    column: str,
    rtol: float = 1e-5,
    atol: float = 1e-8,
) -> DataFrame:
    """Compare a numeric column by key, returning ``value_a``, ``value_b`` and ``status``.

    In order of precedence, the status is ``only_a``, ``only_b``, ``missing``, ``close`` or
    ``different``.
    """
    left_df = df_a.selectExpr(sql.name(key), f"{sql.number(column)} AS value_a")
    right_df = df_b.selectExpr(sql.name(key), f"{sql.number(column)} AS value_b")
    within_tolerance = is_close(col("value_a"), col("value_b"), rtol, atol)
    status = (
        when(col("found_in") != "both", col("found_in"))
        .when(within_tolerance.isNull(), "missing")
        .when(within_tolerance, "close")
        .otherwise("different")
    )
    joined_df = attach_columns(right_df, left_df, key, sides=("only_b", "only_a"))
    return joined_df.withColumn("status", status).drop("found_in")


def tables_close(
    df_a: DataFrame, df_b: DataFrame, key: str, rtol: float = 1e-5, atol: float = 1e-8
) -> bool:
    """Return whether two numeric tables have the same columns, keys and values within tolerance."""
    if set(df_a.columns) != set(df_b.columns):
        return False
    values_expr = f"array({', '.join(sql.number(column) for column in df_a.columns if column != key)})"
    joined_df = df_a.selectExpr(sql.name(key), f"{values_expr} AS _a").join(
        df_b.selectExpr(sql.name(key), f"{values_expr} AS _b"), key, "full"
    )
    matches = zip_with("_a", "_b", lambda x, y: is_close(x, y, rtol, atol))
    return joined_df.filter(
        ~forall(matches, lambda is_match: is_match).eqNullSafe(True)
    ).isEmpty()


def get_latest_records(
    events_df: DataFrame, key: str, version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, as ordered by ``version_columns``.

    Each task deduplicates by key before the shuffle, so hot keys do not cause partition skew.
    """
    return top_k(
        events_df, 1, [desc(name) for name in version_columns], by=[key], position=None
    )


def upsert(
    target_df: DataFrame,
    events_df: DataFrame,
    key: str,
    version_columns: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Upsert the latest event for each key into ``target_df``, replacing matched rows in full.

    The result also includes the event's ``keep`` columns and an ``action``: ``inserted``,
    ``updated`` or ``kept``. The target is joined only to the changed keys, so its wide rows are
    not shuffled when those keys are few enough for Spark to broadcast.
    """
    columns = [*target_df.columns, *keep]
    require_columns(events_df, [*columns, *version_columns], "the events")
    existing_keys_df = target_df.select(key, lit("updated").alias("action"))
    changed_df = (
        select_columns(get_latest_records(events_df, key, version_columns), columns)
        .join(existing_keys_df, key, "left")
        .fillna({"action": "inserted"})
    )
    unchanged_df = target_df.join(events_df.select(key).distinct(), key, "left_anti")
    merged_df = changed_df.unionByName(
        unchanged_df.withColumn("action", lit("kept")), allowMissingColumns=True
    )
    return select_columns(merged_df, [*columns, "action"])
