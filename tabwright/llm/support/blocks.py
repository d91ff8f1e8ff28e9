"""Block-based shuffle for per-word records, avoiding one Spark row per record.

Each task packs the integer records for a shard into one compressed binary block. Spark shuffles
the blocks, and the task that receives the shard unpacks them.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import spark_partition_id

from tabwright.llm.support.arrays import lengths_to_offsets, runs
from tabwright.llm.support.frames import group_by_shard

BLOCK_SCHEMA = "shard int, block binary"

# Block header: record count, then column count.
_HEADER_FORMAT = "<IB"


def pack_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Compress equal-length integer columns. Compression is best if the first column is sorted.

    Each byte plane of a column is compressed separately, since high bytes vary much less than low
    ones. High-order planes that are all zero are omitted.
    """
    codec = pa.Codec("zstd", 1)
    first, *rest = (column.astype("<u8") for column in columns)
    parts = [struct.pack(_HEADER_FORMAT, len(first), len(columns))]
    for column in (np.diff(first, prepend=np.uint64(0)), *rest):
        byte_width = (int(column.max(initial=0)).bit_length() + 7) // 8
        parts.append(bytes([byte_width]))
        for plane in range(byte_width):
            compressed = codec.compress(
                column.view(np.uint8)[plane::8].copy(), asbytes=True
            )
            parts += [struct.pack("<I", len(compressed)), compressed]
    return b"".join(parts)


def unpack_columns(block: bytes) -> np.ndarray:
    """Decode a ``pack_columns`` block into an int64 matrix with one row per original column."""
    codec = pa.Codec("zstd")
    num_records, num_columns = struct.unpack_from(_HEADER_FORMAT, block)
    columns = np.zeros((num_columns, num_records), "<i8")
    offset = struct.calcsize(_HEADER_FORMAT)
    for column in columns:
        byte_width, offset = block[offset], offset + 1
        for plane in range(byte_width):
            (size,) = struct.unpack_from("<I", block, offset)
            decompressed = codec.decompress(
                block[offset + 4 : offset + 4 + size], num_records
            )
            column.view(np.uint8)[plane::8] = np.frombuffer(decompressed, np.uint8)
            offset += 4 + size
    np.cumsum(columns[0], out=columns[0])
    return columns


@dataclass(frozen=True)
class Router:
    """Routes records to ``shards`` shards, keeping blocks large regardless of the shard count.

    Each task writes to at most ``fan_out`` destinations. With more shards than that, the shuffle
    takes multiple hops: records first go to a shard range, whose tasks buffer ``relay_bytes`` at a
    time and repartition them into narrower ranges.
    """

    shards: int
    fan_out: int = 2048
    relay_bytes: int = 4 << 20

    @property
    def spans(self) -> list[int]:
        """The number of shards that a block covers at each hop. The last value is always 1."""
        num_hops = 1
        while self.fan_out**num_hops < self.shards:
            num_hops += 1
        branching_factor = math.ceil(self.shards ** (1 / num_hops))
        return [branching_factor**power for power in reversed(range(num_hops))]

    def deal(self, shards: np.ndarray, columns: Sequence[np.ndarray]) -> pa.RecordBatch:
        """Partition records by destination shard and pack them into ``BLOCK_SCHEMA`` rows."""
        return _partition_by_shard_range(shards, columns, self.spans[0])

    def deliver(self, df: DataFrame) -> GroupedData:
        """Group the output of ``deal`` by ``shard``. Rows with a null block pass through as is."""
        spans = self.spans
        for span, next_span in zip(spans, spans[1:], strict=False):
            df = self._relay(df, span, next_span)
        return group_by_shard(df, self.shards, "shard")

    def _relay(self, df: DataFrame, span: int, next_span: int) -> DataFrame:
        def repartition_blocks(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            def repack_buffer() -> list[pa.RecordBatch]:
                *columns, shard_offsets = concat_blocks(buffer)
                repacked = _partition_by_shard_range(
                    key[0].as_py() * span + shard_offsets, columns, next_span
                )
                tables = [schema.empty_table(), pa.table(repacked)]
                return pa.concat_tables(tables, promote_options="default").to_batches()

            buffer, buffered_bytes = [], 0
            for batch in batches:
                passthrough_rows = batch.drop_columns(["lot"]).filter(
                    batch["block"].is_null()
                )
                schema = passthrough_rows.schema
                yield passthrough_rows
                for block in batch["block"].drop_null():
                    buffer.append(block)
                    buffered_bytes += block.as_buffer().size
                    if buffered_bytes >= self.relay_bytes:
                        yield from repack_buffer()
                        buffer, buffered_bytes = [], 0
            if buffer:
                yield from repack_buffer()

        # A range holds the data of `span` shards, so salt it to spread it over that many tasks.
        salted = df.withColumn("lot", spark_partition_id() % span)
        return group_by_shard(salted, self.shards, "shard", "lot").applyInArrow(
            repartition_blocks, df.schema
        )


def _partition_by_shard_range(
    shards: np.ndarray, columns: Sequence[np.ndarray], span: int
) -> pa.RecordBatch:
    return (
        _partition_by_shard(shards, columns)
        if span == 1
        else _partition_by_shard(shards // span, [*columns, shards % span])
    )


def _partition_by_shard(
    shards: np.ndarray, columns: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Return one ``BLOCK_SCHEMA`` row per distinct shard, preserving the order of its records."""
    order = argsort_by_shard(shards)
    starts, lengths = runs(shards[order])
    columns = [column[order] for column in columns]
    blocks = [
        pack_columns([column[start : start + length] for column in columns])
        for start, length in zip(starts, lengths, strict=True)
    ]
    shard_ids = shards[order[starts]].astype(np.int32)
    return pa.record_batch({"shard": shard_ids, "block": pa.array(blocks, pa.binary())})


def concat_blocks(blocks: Sequence[pa.BinaryScalar]) -> np.ndarray:
    """Unpack and concatenate a shard's blocks into a matrix with one row per original column."""
    headers = [
        struct.unpack_from(_HEADER_FORMAT, block.as_buffer()) for block in blocks
    ]
    record_counts, column_counts = np.array(headers).T
    records = np.empty((column_counts[0], record_counts.sum()), np.int64)
    for block, (start, stop) in zip(
        blocks, pairwise(lengths_to_offsets(record_counts)), strict=True
    ):
        records[:, start:stop] = unpack_columns(block.as_py())
    return records


def assign_shards(hashes: np.ndarray, shards: int | np.ndarray) -> np.ndarray:
    """Assign shards by the high 32 bits of each hash, so the low bits stay uniform in a shard."""
    return (((hashes >> 32) * np.uint64(shards)) >> 32).astype(np.int64)


def argsort_by_shard(shards: np.ndarray) -> np.ndarray:
    """Return the stable sort order by shard. Ids are downcast so that NumPy can use radix sort."""
    return np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
