"""Ranking within groups, for skewed data where one group may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id, struct

from tabwright.functions import sql
from tabwright.operators.sorted_scans import first_distinct_rows
from tabwright.runtime import materialize

RANGE_BUCKET = "_slice"
_RANK = "_rank"


def top_k(
    df: DataFrame,
    k: int,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    position: str | None = "position",
) -> DataFrame:
    """Return the first ``k`` rows per group by ``order``, with a 1-based rank in ``position``.

    Each partition is limited to ``k`` rows per group before the groups are shuffled together.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if not by:
        df = df.orderBy(*order).limit(k)
    elif k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Above this threshold Spark no longer pushes down the per-partition limit itself.
        bucketed_df = df.withColumn(RANGE_BUCKET, spark_partition_id())
        df = _filter_by_rank(bucketed_df, k, order, [*by, RANGE_BUCKET]).drop(
            RANGE_BUCKET, _RANK
        )
    ranked_df = _filter_by_rank(df, k, order, by)
    return (
        ranked_df.withColumnRenamed(_RANK, position)
        if position
        else ranked_df.drop(_RANK)
    )


def top_k_distinct(
    df: DataFrame, k: int, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`top_k` to deduplicated rows. Nested columns are not supported.

    Each task emits at most ``k`` rows per group, however many duplicates the top rows have.
    """
    sorted_df = df.sortWithinPartitions(*by, *order, *map(sql.name, df.columns))
    candidates_df = sorted_df.mapInArrow(
        partial(first_distinct_rows, k=k, by=by), df.schema
    )
    return top_k(candidates_df.distinct(), k, order, by)


def head_rows(df: DataFrame, key: str, n: int = 5, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``n`` rows with the lowest keys in each group, as a deterministic preview."""
    return top_k(df, n, [key], by)


def _filter_by_rank(
    df: DataFrame, k: int, order: Sequence[Column | str], by: Sequence[str]
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(_RANK, rank).filter(f"{_RANK} <= {k}")


def assign_range_buckets(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition rows into similar-sized buckets, numbered in order in ``RANGE_BUCKET``.

    The boundaries are sampled and differ between evaluations, so either use the result only once
    or materialize it first.
    """
    return df.repartitionByRange(*order).withColumn(RANGE_BUCKET, spark_partition_id())


def add_row_numbers(
    df: DataFrame, order: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add a 1-based row number per group as ``position``, splitting large groups across tasks.

    Rows are numbered within range buckets, then offset by their group's count in earlier buckets.
    """
    bucketed_df = materialize(assign_range_buckets(df, [*by, *order]), "slices")
    bucketed_df = bucketed_df.withColumn("_group", struct(*by))
    running_count = F.sum("count").over(
        Window.partitionBy("_group").orderBy(RANGE_BUCKET)
    )
    offsets_df = (
        bucketed_df.groupBy("_group", RANGE_BUCKET)
        .count()
        .select("_group", RANGE_BUCKET, (running_count - col("count")).alias("_offset"))
    )
    bucket_rank = row_number().over(
        Window.partitionBy("_group", RANGE_BUCKET).orderBy(*order)
    )
    return bucketed_df.join(offsets_df, ["_group", RANGE_BUCKET]).select(
        *df.columns, (col("_offset") + bucket_rank).alias("position")
    )
