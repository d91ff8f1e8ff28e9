"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from tabwright.functions import sql
from tabwright.llm.support.texts import SLICE_BYTES, release_memory, iter_slice_bounds
from tabwright.runtime import materialize, new_scratch_path
from tabwright.sources.files import Location

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MIN_SHARD_BYTES = 1 << 20
_SHARDS_PER_TASK = 4


def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or spaces."""
    return col(sql.name(name))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one slice of text, unless a limit is already configured.

    Several copies of each batch are held off-heap, and Spark's default limit is eight times larger.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, SLICE_BYTES * 31 // 32)


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(
        column(id_col).cast("long").alias("doc_id"),
        column(text_col).cast("string").alias("text"),
    )


def count_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_shard_count(spark: SparkSession, text_bytes: int, shard_bytes: int) -> int:
    """Return enough shards to keep cores busy and limit each to ``shard_bytes`` of text."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, text_bytes // _MIN_SHARD_BYTES
    )
    return max(1, parallelism, math.ceil(text_bytes / shard_bytes))


def group_by_shard(df: DataFrame, shards: int, *keys: str) -> GroupedData:
    """Group by keys that identify ``shards`` shards, keeping task size bounded as input grows.

    Uses the session's shuffle partition count unless that would give each task too many shards.
    """
    if (num_tasks := shards // _SHARDS_PER_TASK) > get_shuffle_partitions(
        df.sparkSession
    ):
        df = df.repartition(num_tasks, *keys)
    return df.groupBy(*keys)


def create_shared_folder(spark: SparkSession, folder: str | None, purpose: str) -> str:
    """Create the given folder, or a new one in shared scratch space, and return its full URI."""
    location = Location(spark, folder or new_scratch_path(spark, purpose))
    location.make_folder()
    return location.uri


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to shared scratch space, read it back and clean up its shuffle files.

    The written data survives executor loss, so the shuffle files are never needed again.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, purpose)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with a possibly skewed join key to a lookup table with few rows per key.

    Rows are salted by a hash of ``spread_by``. Lookup rows are replicated only for the salts that
    occur with their key, so rare keys add little overhead. ``df`` is read twice.
    """
    salt = pmod(xxhash64(spread_by), lit(get_shuffle_partitions(df.sparkSession)))
    salted = df.withColumn("salt", salt)
    salted_lookup = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "salt"], how).drop("salt")


def exclude_ids(
    docs: DataFrame, id_col: str, ids: DataFrame, match_null: bool = False
) -> DataFrame:
    """Return the rows whose id is not in the single-column DataFrame ``ids``."""
    temp_col = _make_temp_column_name(docs)
    doc_id = column(id_col)
    excluded_id = col(temp_col)
    join_condition = (
        doc_id.eqNullSafe(excluded_id) if match_null else doc_id == excluded_id
    )
    return docs.join(ids.toDF(temp_col), join_condition, "left_anti")


def deduplicate_by_id_and_text(
    docs: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Keep one row per distinct id and text. This needs no extra shuffle after a join on id."""
    temp_col = _make_temp_column_name(docs)
    window = Window.partitionBy(column(id_col), xxhash64(column(text_col))).orderBy(
        column(id_col)
    )
    return (
        docs.withColumn(temp_col, row_number().over(window))
        .filter(col(temp_col) == 1)
        .drop(temp_col)
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a vectorised function to a text column as an Arrow UDF, in size-limited slices."""

    @arrow_udf(return_type)
    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        for texts in batches:
            yield pa.concat_arrays(
                [func(texts[bounds]) for bounds in iter_slice_bounds(texts, max_bytes)]
            )
        release_memory()

    limit_arrow_batch_size(SparkSession.active())
    return apply_in_slices(text.cast("string"))


def _make_temp_column_name(df: DataFrame) -> str:
    return "_" * (1 + max(map(len, df.columns)))
