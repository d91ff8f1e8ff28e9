"""Session-level helpers: shared scratch space, caching and concurrent Spark jobs."""

from __future__ import annotations

import functools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabwright.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A job runs a few dozen short Spark queries with wide plans. These settings reduce Spark's
# per-query overhead.
_NEW_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "50",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_METHOD_SIZE_SETTING = "spark.sql.codegen.hugeMethodLimit"
_LARGEST_COMPILED_METHOD = 8000

# Rows per task: overhead dominates below the minimum, and the full size is the target for large inputs.
_MIN_TASK_ROWS = 4_000
_FULL_TASK_ROWS = 1_000_000


def session_builder() -> SparkSession.Builder:
    """Return a session builder configured for fast job startup. Any other session also works."""
    return SparkSession.builder.config(map=_NEW_SESSION_SETTINGS)


def tune_session(spark: SparkSession) -> None:
    """Limit the codegen method size for wide tables, unless already set. Results are unaffected.

    Whole-stage codegen fuses a projection over dozens of columns into one method that is too large
    for the JVM to JIT-compile, so it runs several times slower than separate small methods. This
    package's readers call this function; call it yourself if you supply your own DataFrames.
    """
    if spark.conf.get(_METHOD_SIZE_SETTING, None) is None:
        spark.conf.set(_METHOD_SIZE_SETTING, _LARGEST_COMPILED_METHOD)


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return the number of tasks to use for the given number of feature rows."""
    cores = spark.sparkContext.defaultParallelism
    return max(1, min(cores, rows // _MIN_TASK_ROWS), rows // _FULL_TASK_ROWS)


def partition_group_key(num_groups: int = 256) -> Column:
    """Return a key for aggregating large partial results per partition group before a global merge."""
    return spark_partition_id() % num_groups


def get_scratch_root(spark: SparkSession) -> str:
    """The folder for scratch space that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session may leave that setting unset; it then gets a temporary folder. Work that
    needs scratch space only for some inputs calls this first, so that it fails early or not at all.
    """
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _local_scratch_root()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under :func:`get_scratch_root`."""
    return f"{get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@functools.cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="tabwright-")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared scratch space and read it back, which truncates its lineage."""
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_table(
    df: DataFrame, purpose: str, options: Mapping[str, Any] | None = None
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the ``with`` block exits."""
    path = new_scratch_path(df.sparkSession, purpose)
    scratch_dir = Location(df.sparkSession, path)
    scratch_dir.make_folder()
    try:
        df.write.options(**options or {}).parquet(f"{path}/table")
        yield df.sparkSession.read.schema(df.schema).parquet(f"{path}/table")
    finally:
        scratch_dir.remove_if_made_here()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    if len(tasks) < 2:
        return [task() for task in tasks]
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows such as fitted statistics. Using Arrow avoids a Spark job."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
