"""Splittable parsing of CSV files into lines, records and fields.

Spark's CSV reader assigns a whole file to one task when fields may contain line breaks, and it
treats U+FFFF as a record terminator. This module reads files as plain text, which is splittable. In
a well-formed file, a line break ends a record if and only if an even number of quotes precedes it.
Each task counts the quotes in its chunks of lines, and a cumulative sum determines whether a chunk
starts inside a quoted field. Only records that span chunk boundaries need to be reassembled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    regexp_extract,
    size,
    sort_array,
    struct,
)
from pyspark.sql.streaming import DataStreamReader

from tabwright.functions import sql
from tabwright.runtime import temporary_table, tune_session

# An escaped quote ("") matches as two adjacent quoted segments. These patterns never backtrack, so
# they are safe for records of any length. The lenient pattern allows quotes in unquoted fields.
STRICT_FIELD_PATTERN = r'(?:"[^"]*+")++|[^,"]*+'
LENIENT_FIELD_PATTERN = r'(?:"[^"]*+")++|(?!")[^,\n]*+'
_RECORD_PATTERN = r'(?:[^"\n]++|"[^"]*+")*+'
_LINE_PATTERN = r"[^\n]*+"

# Record layout metadata derived from a file's header. See parse_header_layouts().
LAYOUT_COLUMNS = ("n_fields", "slots", "absent")

_CHUNK_BYTES = 1 << 20
_CHUNK_KEY_COLUMNS = ["file_path", "split_start", "chunk"]
_MAX_BROADCAST_FILES = 50_000
# Rows are about 1 MB each. Small row groups keep readers and writers from buffering thousands.
_CHUNK_TABLE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the files under ``path`` as ``file_path``, ``split_start`` and ``line_text``.

    Supports batch and streaming readers. Lines are split on LF only, so a preceding carriage
    return remains in the text.
    """
    lines_df = reader.options(recursiveFileLookup=True, lineSep="\n").text(path)
    return lines_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def file_name(path: str = "file_path") -> str:
    """Return SQL for a file's base name, or its ``file_name`` partition value if restored."""
    path = _percent_decode(path)
    partition_value = (
        f"substring_index(substring_index({path}, '/file_name=', -1), '/', 1)"
    )
    name = f"if(contains({path}, '/file_name='), {_percent_decode(partition_value)}, {path})"
    return f"substring_index({name}, '/', -1)"


def strip_carriage_return(text: str) -> str:
    """Return SQL that strips the carriage return of a CRLF ending from a line or record."""
    return rf"if(endswith({text}, '\r'), left({text}, length({text}) - 1), {text})"


def split_fields(text: str, field_pattern: str) -> str:
    """Return SQL for a record's unquoted fields, plus a sentinel for :func:`has_field_count`."""
    pattern = sql.literal(rf"(?s)\G((?:{field_pattern})(?=,)|.++),?")
    raw_fields = f"regexp_extract_all(concat({strip_carriage_return(text)}, ',end'), {pattern}, 1)"
    unquoted = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    return f"""transform({raw_fields}, field -> if(startswith(field, '"'), {unquoted}, field))"""


def has_field_count(fields: str, count: str | int) -> str:
    """Return SQL that checks :func:`split_fields` parsed the whole record into ``count`` fields."""
    return f"(size({fields}) = {count} + 1 AND get({fields}, {count}) = 'end')"


def parse_header_layouts(
    headers_df: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Replace each header's ``line_text`` with the positions of the given columns in that file.

    ``n_fields`` is the header's field count, ``slots`` holds each column's index (-1 if missing),
    and ``absent`` lists the missing columns, or is null if there are none.
    """
    expected = f"CAST({sql.array(column_names)} AS ARRAY<STRING>)"
    return _parse_header_names(headers_df).selectExpr(
        "* EXCEPT (header)",
        "size(header) AS n_fields",
        f"transform({expected}, name -> int(array_position(header, name)) - 1) AS slots",
        f"nullif(array_join(array_except({expected}, header), ', '), '') AS absent",
    )


def join_layouts(
    lines_df: DataFrame, layouts_df: DataFrame, layout_count: int
) -> DataFrame:
    """Left join lines to their file's layout, broadcasting if ``layout_count`` is small enough."""
    join_keys = [
        column for column in layouts_df.columns if column not in LAYOUT_COLUMNS
    ]
    return lines_df.join(
        broadcast(layouts_df) if layout_count <= _MAX_BROADCAST_FILES else layouts_df,
        join_keys,
        "left",
    )


@dataclass(frozen=True)
class WellFormedFiles:
    """The headers and data records of well-formed CSV files, as ``file_path`` and ``line_text``."""

    headers: DataFrame
    records: DataFrame

    @classmethod
    @contextmanager
    def open(
        cls, spark: SparkSession, path: str, multi_line: bool
    ) -> Iterator[WellFormedFiles]:
        """Split all files under ``path`` into records, valid only inside the ``with`` block."""
        tune_session(spark)
        chunks_df = _group_lines_into_chunks(read_lines(spark.read, path))
        with temporary_table(
            chunks_df, "csv-chunks", _CHUNK_TABLE_OPTIONS
        ) as chunks_df:
            record_pattern = _RECORD_PATTERN if multi_line else _LINE_PATTERN
            chunks_df = chunks_df.withColumn(
                "is_first", expr("split_start = 0 AND chunk = 0")
            )
            first_record = regexp_extract("text", rf"\A({record_pattern})", 1).alias(
                "line_text"
            )
            headers_df = chunks_df.filter("is_first").select("file_path", first_record)
            with temporary_table(headers_df, "csv-headers") as headers_df:
                quote_counts_df = (
                    chunks_df if multi_line else chunks_df.withColumn("quotes", lit(0))
                )
                yield cls(
                    headers_df,
                    _split_chunks_into_records(quote_counts_df, record_pattern),
                )

    def column_names(self) -> list[str]:
        """Return the distinct header names, ordered by first occurrence (file, then position)."""
        names_df = _parse_header_names(self.headers).selectExpr(
            "file_path", "posexplode(header)"
        )
        first_seen_df = names_df.groupBy("col").agg(F.min(struct("file_path", "pos")))
        return [
            name for name, _ in sorted(first_seen_df.collect(), key=lambda row: row[1])
        ]

    def first_lacking(self, column_names: Sequence[str]) -> Row | None:
        """Return ``file_path`` and ``absent`` for the first file with missing columns, if any."""
        return (
            parse_header_layouts(self.headers, column_names)
            .filter("absent IS NOT NULL")
            .orderBy("file_path")
            .first()
        )

    def laid_out(self, column_names: Sequence[str]) -> DataFrame:
        """Return the records joined to their file's layout from :func:`parse_header_layouts`."""
        return join_layouts(
            self.records,
            parse_header_layouts(self.headers, column_names),
            self.headers.count(),
        )


def _parse_header_names(headers_df: DataFrame) -> DataFrame:
    fields = split_fields(
        r"trim(LEADING '\ufeff' FROM line_text)", LENIENT_FIELD_PATTERN
    )
    parsed_df = headers_df.withColumn("header", expr(fields)).drop("line_text")
    return parsed_df.withColumn("header", expr("slice(header, 1, size(header) - 1)"))


def _group_lines_into_chunks(lines_df: DataFrame) -> DataFrame:
    """Concatenate consecutive LF-terminated lines of a split into chunks and count their quotes."""
    chunk_bytes = _CHUNK_BYTES

    def build_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_split, chunk_index = None, 0
        for batch in filter(len, batches):
            size_buckets = (
                pc.binary_length(batch["line_text"]).to_numpy().cumsum() // chunk_bytes
            )
            file_ids = batch["file_path"].dictionary_encode().indices.to_numpy()
            keys = np.stack([file_ids, batch["split_start"].to_numpy(), size_buckets])
            boundaries = [0, *np.flatnonzero(np.diff(keys).any(axis=0)) + 1, len(batch)]
            for start, stop in zip(boundaries, boundaries[1:], strict=False):
                split = (
                    batch.select(["file_path", "split_start"])
                    .slice(start, 1)
                    .to_pydict()
                )
                previous_split, chunk_index = split, (
                    chunk_index + 1 if split == previous_split else 0
                )
                padded_lines = pa.concat_arrays(
                    [batch["line_text"][start:stop], pa.array([""])]
                )
                text = pc.binary_join(
                    pa.ListArray.from_arrays([0, len(padded_lines)], padded_lines), "\n"
                )
                quote_count = pc.count_substring(text, '"')
                yield pa.record_batch(
                    split
                    | {"chunk": [chunk_index], "quotes": quote_count, "text": text}
                )

    schema = "file_path string, split_start long, chunk long, quotes int, text string"
    return lines_df.mapInArrow(build_chunks, schema)


def _split_chunks_into_records(chunks_df: DataFrame, record_pattern: str) -> DataFrame:
    file_window = Window.partitionBy("file_path").orderBy("split_start", "chunk")
    cumulative_quotes = F.sum("quotes").over(file_window)
    open_quotes_df = chunks_df.select(
        *_CHUNK_KEY_COLUMNS,
        ((cumulative_quotes - col("quotes")) % 2).cast("int").alias("before"),
        (cumulative_quotes % 2).cast("int").alias("after"),
    ).filter("before + after > 0")

    # Temporarily balance the quotes of chunks that start or end inside a field before splitting.
    balanced_text = r"""concat(repeat('"', before), text, repeat('"\n', after))"""
    pattern = sql.literal(rf"\G({record_pattern})\n")
    fragments = expr(f"regexp_extract_all({balanced_text}, {pattern}, 1)").alias(
        "pieces"
    )

    def explode_fragments(join_type: str) -> DataFrame:
        return (
            chunks_df.join(open_quotes_df, _CHUNK_KEY_COLUMNS, join_type)
            .fillna(0, ["before", "after"])
            .select(*_CHUNK_KEY_COLUMNS, "is_first", "before", "after", fragments)
            .withColumn("count", size("pieces"))
            .selectExpr("* EXCEPT (pieces)", "posexplode(pieces) AS (place, line_text)")
            .selectExpr(
                *[*_CHUNK_KEY_COLUMNS, "place", "line_text"],
                "is_first AND place = 0 AS is_header",
                "if(place = 0, before, 0) AS before",
                "if(place = count - 1, after, 0) AS after",
            )
        )

    unpadded_text = expr(
        "substr(line_text, 1 + before, length(line_text) - before - after)"
    )
    record_id = F.sum(1 - col("before")).over(
        file_window.orderBy("split_start", "chunk", "place")
    )
    sorted_fragments = sort_array(
        collect_list(struct("split_start", "chunk", "line_text"))
    )
    reassembled_df = (
        explode_fragments("inner")
        .filter("before + after > 0")
        .withColumns({"line_text": unpadded_text, "record": record_id})
        .groupBy("file_path", "record")
        .agg(
            array_join(sorted_fragments["line_text"], "").alias("line_text"),
            bool_or("is_header").alias("is_header"),
        )
    )
    columns = ["file_path", "line_text", "is_header"]
    complete_df = explode_fragments("left").filter("before + after = 0")
    records_df = complete_df.select(columns).union(reassembled_df.select(columns))
    return records_df.filter(r"NOT is_header AND line_text NOT IN ('', '\r')").drop(
        "is_header"
    )


def _percent_decode(text: str) -> str:
    return f"url_decode(replace({text}, '+', '%2B'))"
