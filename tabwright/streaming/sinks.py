"""Exactly-once Parquet sinks for ``foreachBatch``.

After a restart, Spark replays the unfinished batch with the same batch ID. Each sink writes a batch
to a directory named after its ID and commits it with a completion marker, so a replay either
retries an incomplete write or is a no-op.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tabwright.operators.keyed import get_latest_records
from tabwright.runtime import cached
from tabwright.sources.files import Location

_COMPLETION_MARKER = "_complete.json"
_CURRENT_POINTER = "_current.json"


class BatchFolders:
    """A Parquet table with one ``batch=<batch_id>`` subdirectory per micro-batch."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._written: dict[int, Location] = {}

    def numbers(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = Location(self._spark, self._folder).find(
            f"batch=*/{_COMPLETION_MARKER}"
        )
        return sorted(
            int(marker.split("/")[0].removeprefix("batch=")) for marker in markers
        )

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return Location(
            self._spark, f"{self._path(batch_id)}/{_COMPLETION_MARKER}"
        ).exists()

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write and commit a batch, skipping it if it is already committed."""
        if self.has(batch_id):
            return
        self._written[batch_id] = Location(self._spark, self._path(batch_id))
        self._written[batch_id].make_folder()
        df.write.mode("overwrite").parquet(self._path(batch_id))
        Location(
            self._spark, f"{self._path(batch_id)}/{_COMPLETION_MARKER}"
        ).write_json({"batch": batch_id})

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_ids = self.numbers() if batch_ids is None else batch_ids
        if not batch_ids:
            raise FileNotFoundError(f"no batch has reached {self._folder} yet")
        return self._spark.read.parquet(*map(self._path, batch_ids))

    def current(self) -> list[int]:
        """Return the batch IDs of the previous and current versions, if any, oldest first.

        They are read from a small pointer file, so the cost does not grow with the table's history.
        """
        pointer = Location(self._spark, f"{self._folder}/{_CURRENT_POINTER}")
        return pointer.read_json() if pointer.exists() else self.numbers()[-2:]

    def read_latest(self) -> DataFrame:
        """Read the current version of a table in which each batch is a full snapshot."""
        return self.read(self.current()[-1:])

    def publish(self, df: DataFrame, batch_id: int) -> None:
        """Publish a full snapshot, retaining the previous version for active readers."""
        self.write(df, batch_id)
        self.point_at(batch_id)

    def point_at(self, batch_id: int) -> None:
        """Set a committed batch as the current version. This operation is idempotent."""
        retained_ids = sorted({*self.current(), batch_id})[-2:]
        Location(self._spark, f"{self._folder}/{_CURRENT_POINTER}").write_json(
            retained_ids
        )
        self.discard_before(retained_ids[0])

    def superseded(self, before: int | None = None) -> list[str]:
        """Return the paths of batches older than ``before``, by default the oldest retained one.

        A run only deletes batches that it wrote. This lists those left by earlier runs so that a
        retention job can clean them up.
        """
        before = min(self.current(), default=0) if before is None else before
        return [
            self._path(batch_id) for batch_id in self.numbers() if batch_id < before
        ]

    def discard_before(self, batch_id: int) -> None:
        """Delete batches older than ``batch_id``, but only directories this instance created."""
        for superseded_id in [
            written_id for written_id in self._written if written_id < batch_id
        ]:
            self._written.pop(superseded_id).remove_if_made_here()

    def _path(self, batch_id: int) -> str:
        return f"{self._folder}/batch={batch_id}"


class UpsertTable:
    """A merge-on-read table of the latest record per key by ``version``, in any arrival order.

    Each batch writes only its own changes, so write cost does not grow with the table. Reads merge
    the changes with the latest snapshot, and compaction writes a new snapshot every
    ``compact_every`` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        version: Sequence[str],
        compact_every: int = 32,
    ) -> None:
        self._changes = BatchFolders(spark, f"{folder}/changes")
        self._snapshots = BatchFolders(spark, f"{folder}/snapshots")
        self._key = key
        self._version = version
        self._compact_every = compact_every

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch of records and compact the table when due."""
        self._changes.write(get_latest_records(df, self._key, self._version), batch_id)
        if (batch_id + 1) % self._compact_every == 0:
            self._snapshots.publish(self.read(), batch_id)
            self._changes.discard_before(batch_id + 1 - self._compact_every)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        snapshot_id = max(self._snapshots.current(), default=-1)
        change_ids = list(takewhile(self._changes.has, count(snapshot_id + 1)))
        if not change_ids:
            return self._snapshots.read_latest()
        df = self._changes.read(change_ids)
        if snapshot_id >= 0:
            df = df.unionByName(self._snapshots.read([snapshot_id]))
        elif len(change_ids) == 1:
            return df
        return get_latest_records(df, self._key, self._version)

    def superseded(self) -> list[str]:
        """Return the paths of snapshots and change batches that readers no longer need."""
        *previous_ids, _ = self._snapshots.current() or [None]
        return self._snapshots.superseded() + self._changes.superseded(
            max(previous_ids, default=-1) + 1
        )


class DailyTotals:
    """Daily sums over events that may be duplicated or arrive arbitrarily late.

    Unbounded lateness rules out a watermark, so a state store would have to retain every
    deduplication key (``identity``) indefinitely. The keys are stored in a Parquet table
    partitioned by day instead. Duplicates share the same day, so a batch reads only the partitions
    for the days it contains.

    ``tally`` aggregates events into the ``by`` columns and their sums. ``derive`` adds columns
    computed from those sums before the table is published.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        identity: Sequence[str],
        day: str,
        by: Sequence[str],
        tally: Callable[[DataFrame], DataFrame],
        derive: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._spark = spark
        self._ledger = f"{folder}/seen"
        self._table = self.table(spark, folder)
        self._identity = list(identity)
        self._day = day
        self._by = list(by)
        self._tally, self._derive = tally, derive

    @staticmethod
    def table(spark: SparkSession, folder: str) -> BatchFolders:
        """Return the table of published totals under ``folder``."""
        return BatchFolders(spark, f"{folder}/daily")

    def add(self, events_df: DataFrame, batch_id: int) -> None:
        """Deduplicate events within and across batches, then publish the updated totals."""
        if self._table.has(batch_id):
            self._table.point_at(batch_id)
            return
        with cached(self._unseen(events_df, batch_id)) as new_events_df:
            self._record(new_events_df, batch_id)
            totals_df = self._tally(new_events_df)
            if previous_ids := self._table.current()[-1:]:
                sums = [
                    F.sum(name).alias(name)
                    for name in totals_df.columns
                    if name not in self._by
                ]
                previous_df = self._table.read(previous_ids).select(*totals_df.columns)
                totals_df = (
                    totals_df.unionByName(previous_df).groupBy(*self._by).agg(*sums)
                )
            self._table.publish(self._derive(totals_df), batch_id)

    def _record(self, events_df: DataFrame, batch_id: int) -> None:
        # A replay may append duplicate keys, which does not affect the anti join.
        keys_df = events_df.select(
            self._day, *self._identity, lit(batch_id).alias("batch")
        )
        writer = keys_df.hint("rebalance", self._day).write
        writer.partitionBy(self._day).mode("append").parquet(self._ledger)

    def _unseen(self, events_df: DataFrame, batch_id: int) -> DataFrame:
        deduplicated_df = events_df.dropDuplicates(self._identity)
        partitions = set(Location(self._spark, self._ledger).find(f"{self._day}=*"))
        if partitions:
            days = events_df.select(col(self._day).cast("string")).distinct().collect()
            partitions &= {f"{self._day}={day}" for (day,) in days}
        if not partitions:
            return deduplicated_df
        schema = events_df.select(*self._identity, lit(batch_id).alias("batch")).schema
        seen_df = self._spark.read.schema(schema).parquet(
            *[f"{self._ledger}/{p}" for p in partitions]
        )
        return deduplicated_df.join(
            seen_df.filter(f"batch < {batch_id}"), self._identity, "left_anti"
        )
