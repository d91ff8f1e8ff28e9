"""Trigger and batch size configuration for streaming queries."""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from tabwright.operators.columns import require_columns
from tabwright.runtime import tune_session
from tabwright.sources.files import Location


@dataclass(frozen=True)
class Schedule:
    """Trigger interval and micro-batch size for a streaming query.

    ``every`` is a processing-time interval such as ``"5 minutes"``. If it is unset, the query
    processes all available data and stops.
    """

    every: str | None = None
    files_per_batch: int = 1000

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader that limits the number of files per micro-batch."""
        tune_session(spark)
        return spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)

    def read_parquet(
        self, spark: SparkSession, path: str, schema: StructType, folder: str
    ) -> DataFrame:
        """Read a Parquet directory or single file at ``path`` as a stream.

        On the first run, when the output ``folder`` has no checkpoint, raise an error if a schema
        column is missing from the existing files.
        """
        if not Location(spark, _checkpoint(folder)).exists():
            _require_declared_columns(spark, path, schema)
        if Location(spark, path).is_file():
            # Streaming sources require a directory or glob, so match the single file with a glob.
            parent, file_name = posixpath.split(path)
            path = posixpath.join(parent, f"{{{file_name}}}")
        return self.reader(spark).schema(schema).parquet(path)

    def start(
        self,
        stream_df: DataFrame,
        folder: str,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Run ``process_batch`` on each micro-batch, resuming from the checkpoint in ``folder``.

        The checkpoint is stored with the output because their batch IDs must stay in sync.
        """
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", _checkpoint(folder))
            .trigger(**trigger)
            .start()
        )


CATCH_UP = Schedule()


def _checkpoint(folder: str) -> str:
    return f"{folder}/checkpoint"


def _require_declared_columns(
    spark: SparkSession, path: str, schema: StructType
) -> None:
    try:
        require_columns(spark.read.parquet(path), schema.names, path)
    except AnalysisException as error:
        is_source_empty = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
        if not is_source_empty:
            raise
