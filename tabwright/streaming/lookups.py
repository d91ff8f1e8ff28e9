"""Partitioning and caching of large lookup tables for stream-static joins."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from threading import Thread

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def partition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition and sort by the join key so that, once cached, joins need no shuffle or sort."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, key).sortWithinPartitions(key)


def start_with_cached_table(
    df: DataFrame, start_query: Callable[[], StreamingQuery]
) -> StreamingQuery:
    """Start a query and keep ``df`` cached until it terminates. Lost partitions are recomputed."""
    df.persist()
    try:
        # The planner only sees a cached table's partitioning once the cache is materialized.
        df.count()
        query = start_query()
    except BaseException:
        df.unpersist()
        raise

    def unpersist_on_termination() -> None:
        # Failures are reported to the caller through the returned query.
        with suppress(StreamingQueryException):
            query.awaitTermination()
        df.unpersist()

    Thread(target=unpersist_on_termination, daemon=True).start()
    return query
