"""Load and validate raw CSV files, quarantining invalid records.

Spark's CSV reader accepts unclosed quotes, trims numbers and cannot report why a record is invalid.
This module reads files as text, which also keeps them splittable, then parses and validates each
record with SQL expressions. Fields are mapped to columns using each file's own header.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, monotonically_increasing_id
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StructField,
    StructType,
)

from tabwright.functions import sql
from tabwright.runtime import run_concurrently, materialize, tune_session
from tabwright.sources.csv import (
    MISSING_TOKENS,
    infer_types,
    is_decimal,
    is_integer,
    nullify_missing_tokens,
)
from tabwright.sources.csv_records import (
    LAYOUT_COLUMNS,
    STRICT_FIELD_PATTERN,
    WellFormedFiles,
    join_layouts,
    file_name,
    has_field_count,
    parse_header_layouts,
    read_lines,
    split_fields,
)
from tabwright.sources.files import require_disjoint_paths
from tabwright.sources.tables import write_table

ACCEPTED = "accepted"
HEADER = "header"
EMPTY = "empty"

# Patterns for numbers with too few digits to overflow their type.
_SAFE_NUMBER_PATTERNS = {
    "int": r"-?[0-9]{1,9}+",
    "bigint": r"-?[0-9]{1,18}+",
    "double": r"-?[0-9]{1,300}+(?:\.[0-9]++)?+",
}


class HeaderError(ValueError):
    """Raised when a file does not start with the expected header."""


@dataclass(frozen=True)
class RecordFormat:
    """A CSV schema and its constraints: ``key`` must be non-null and ``label`` must be 0 or 1."""

    schema: StructType
    key: str | None = None
    label: str | None = None

    def other_layouts(self, headers_df: DataFrame) -> DataFrame | None:
        """Return the layouts of files whose header differs from the schema, or None if all match.

        ``headers_df`` holds each file's first ``line_text`` and a column identifying the file.
        """
        names = self.schema.names
        matches_schema = (
            f"n_fields = {len(names)} AND slots = {sql.array(range(len(names)))}"
        )
        mismatched_df = parse_header_layouts(headers_df, names).filter(
            f"NOT ({matches_schema})"
        )
        return (
            None
            if mismatched_df.isEmpty()
            else materialize(mismatched_df, "csv-layouts")
        )

    def check(self, lines_df: DataFrame, skip_sound: bool = False) -> DataFrame:
        """Validate each ``line_text``, adding a ``verdict`` for :meth:`accepted`/:meth:`rejected`.

        The verdict is ``accepted``, ``empty``, ``header`` (at any position in the file) or a
        rejection reason: ``wrong_header`` if the header lacks the columns in ``column_name``,
        ``shape`` for a malformed record, or ``id``, ``label`` or ``number`` for an invalid value,
        with the first invalid column in ``column_name``. A trailing carriage return is ignored.
        Lines without a layout use the schema's column order. ``skip_sound`` filters out nearly all
        valid lines before parsing.
        """
        names = self.schema.names
        names_array = sql.array(self.schema.names)
        reasons = [
            {self.key: "id", self.label: "label"}.get(name, "number") for name in names
        ]
        first_invalid_index = (
            f"int(array_position({self._fitting_fields()}, false)) - 1"
        )
        error_index = f"if(is_sound OR record IS NULL, -1, {first_invalid_index})"
        status = rf"""CASE
            WHEN absent IS NOT NULL THEN 'wrong_header'
            WHEN line_text IN ('', '\r') THEN '{EMPTY}'
            WHEN record IS NULL THEN 'shape'
            WHEN record = {names_array} THEN '{HEADER}'
            ELSE coalesce(get({sql.array(reasons)}, fault), '{ACCEPTED}') END"""
        column_name = f"coalesce(absent, get({names_array}, fault))"
        return (
            self._split(lines_df, skip_sound)
            .withColumn("fault", expr(error_index))
            .withColumns({"verdict": expr(status), "column_name": expr(column_name)})
            .drop("fault", "is_sound", *LAYOUT_COLUMNS)
        )

    def accepted(self, checked_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the accepted records cast to the schema, along with the ``keep`` columns."""
        cast_exprs = [
            f"{_cast_field(f'record[{index}]', column.dataType)} AS {sql.name(column.name)}"
            for index, column in enumerate(self.schema)
        ]
        return checked_df.filter(f"verdict = '{ACCEPTED}'").selectExpr(
            *keep, *cast_exprs
        )

    @staticmethod
    def rejected(
        checked_df: DataFrame, skipped: Sequence[str] = (HEADER, EMPTY)
    ) -> DataFrame:
        """Return the rejected lines with their source metadata, ``reason`` and ``column_name``."""
        internal_columns = {
            "record",
            "verdict",
            "column_name",
            "line_text",
            "file_path",
            "split_start",
        }
        source_columns = [
            column for column in checked_df.columns if column not in internal_columns
        ]
        return checked_df.filter(~col("verdict").isin(ACCEPTED, *skipped)).selectExpr(
            *source_columns, "verdict AS reason", "column_name", "line_text"
        )

    def infer_types(self, lines_df: DataFrame) -> DataFrame:
        """Run :func:`~tabwright.sources.csv.infer_types` on the well-formed lines."""
        records_df = self._split(lines_df).filter("record IS NOT NULL")
        return infer_types(records_df.selectExpr("record AS fields"), self.schema.names)

    def _split(self, lines_df: DataFrame, skip_sound: bool = False) -> DataFrame:
        """Add ``record``, the schema's fields as strings, or null if the line is malformed.

        Also adds ``is_sound``, a single-regex fast path that validates nearly all lines. Only the
        remaining lines need field-level validation.
        """
        if "slots" not in lines_df.columns:
            lines_df = lines_df.selectExpr(
                "*",
                "NULL::INT AS n_fields",
                "NULL::ARRAY<INT> AS slots",
                "NULL::STRING AS absent",
            )
        matches_fast_path = _line_matches_fields(
            [self._plainly_fitting(field) for field in self.schema]
        )
        lines_df = lines_df.selectExpr(
            "*", f"slots IS NULL AND {matches_fast_path} AS is_sound"
        )
        field_count = len(self.schema)
        reordered_fields = "transform(slots, slot -> get(fields, slot))"
        is_well_formed = has_field_count("fields", f"coalesce(n_fields, {field_count})")
        record = f"if({is_well_formed}, coalesce({reordered_fields}, slice(fields, 1, {field_count})), NULL)"
        # Spark inlines a projected expression into every filter that references it, which would
        # parse each line repeatedly. Wrapping the expression in a generator prevents this.
        return (
            (lines_df.filter("NOT is_sound") if skip_sound else lines_df)
            .selectExpr(
                "*",
                f"explode(array({split_fields('line_text', STRICT_FIELD_PATTERN)})) AS fields",
            )
            .selectExpr("* EXCEPT (fields)", f"explode(array({record})) AS record")
        )

    def _plainly_fitting(self, column: StructField) -> str:
        """Return a conservative regex that matches only values known to be valid for the column."""
        type_name = column.dataType.simpleString()
        if column.name == self.label:
            return "[01]"
        if column.name == self.key:
            return _SAFE_NUMBER_PATTERNS.get(type_name, "(?!)")
        if type_name == "string":
            return STRICT_FIELD_PATTERN
        return "|".join(
            [_SAFE_NUMBER_PATTERNS.get(type_name, ""), *map(re.escape, MISSING_TOKENS)]
        )

    def _fitting_fields(self) -> str:
        """Return SQL for a boolean array indicating whether each field is valid for its column."""
        predicates = [self._test(field) for field in self.schema]
        distinct_predicates = list(dict.fromkeys(predicates))
        branches = " ".join(
            f"WHEN {index} THEN {predicate}"
            for index, predicate in enumerate(distinct_predicates)
        )
        branch_indices = sql.array(map(distinct_predicates.index, predicates))
        fields = f"transform(record, field -> {nullify_missing_tokens('field')})"
        return f"transform({fields}, (field, slot) -> CASE {branch_indices}[slot] {branches} END)"

    def _test(self, column: StructField) -> str:
        type_name = column.dataType.simpleString()
        if column.name == self.label:
            is_valid = "field IN ('0', '1')"
        elif isinstance(column.dataType, IntegralType):
            is_valid = is_integer("field", type_name)
        elif isinstance(column.dataType, FractionalType):
            is_valid = is_decimal("field")
        else:
            is_valid = f"try_cast(field AS {type_name}) IS NOT NULL"
        if column.name in (self.key, self.label):
            return f"field IS NOT NULL AND {is_valid}"
        return f"field IS NULL OR {is_valid}"


def get_header_lines(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``file_path`` and first ``line_text`` from a ``read_lines`` batch."""
    indexed_df = lines_df.filter("split_start = 0").withColumn(
        "place", monotonically_increasing_id()
    )
    return indexed_df.groupBy("file_path").agg(
        min_by("line_text", "place").alias("line_text")
    )


def with_layouts(lines_df: DataFrame, layouts_df: DataFrame | None) -> DataFrame:
    """Add ``file_name`` and join any :meth:`RecordFormat.other_layouts` ahead of validation."""
    if "file_name" not in lines_df.columns:
        lines_df = lines_df.selectExpr(f"{file_name()} AS file_name", "*")
    return (
        lines_df
        if layouts_df is None
        else join_layouts(lines_df, layouts_df, layouts_df.count())
    )


def load_csv(
    spark: SparkSession,
    source: str,
    record_format: RecordFormat,
    table_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Load single-line CSV records into a typed table and a quarantine, and return the table.

    Both outputs are overwritten, so reruns are idempotent. If a header is missing a declared
    column, :class:`HeaderError` is raised before anything is written.
    """
    require_disjoint_paths(spark, [source], [table_path, quarantine_path])
    tune_session(spark)
    lines_df = read_lines(spark.read, source)
    layouts_df = record_format.other_layouts(get_header_lines(lines_df))
    if layouts_df and (
        invalid_header := layouts_df.filter("absent IS NOT NULL")
        .orderBy("file_path")
        .first()
    ):
        raise HeaderError(
            f"the first line of {invalid_header.file_path} does not name {invalid_header.absent}"
        )
    return _write_valid_and_quarantined(
        with_layouts(lines_df, layouts_df), record_format, table_path, quarantine_path
    )


def load_exports(
    spark: SparkSession,
    source: str,
    record_format: RecordFormat,
    table_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Load files like :func:`load_csv`, allowing multi-line records. Quoting must be well-formed.

    The table also includes each record's ``file_name``. If a file is missing a declared column, all
    of its records are quarantined and the other files are still loaded.
    """
    require_disjoint_paths(spark, [source], [table_path, quarantine_path])
    with WellFormedFiles.open(spark, source, multi_line=True) as files:
        records_df = with_layouts(
            files.records, record_format.other_layouts(files.headers)
        )
        return _write_valid_and_quarantined(
            records_df,
            record_format,
            table_path,
            quarantine_path,
            ["file_name"],
            skipped=[],
        )


def restore_files(
    lines_df: DataFrame,
    output_dir: str,
    lines_per_piece: int = 250_000,
    multi_line: bool = False,
) -> None:
    """Rebuild files in a new directory from ``file_name``, ``line_no`` and ``line_text`` rows.

    Output is partitioned by ``file_name``, and the loaders report that value as the file's name.
    Large files are split into chunks that each repeat the header, so no single task writes the
    whole file. With ``multi_line``, chunk boundaries never fall inside a quoted field.
    """
    lines_df = lines_df.select("file_name", "line_no", "line_text")
    chunked_df = lines_df.selectExpr(
        "*", f"greatest(line_no - 2, 0) DIV {lines_per_piece} AS piece"
    )
    if multi_line:
        chunked_df = _align_chunks_to_records(chunked_df)
    later_chunks_df = chunked_df.filter(
        f"line_no > {lines_per_piece + 1} AND piece > 0"
    )
    repeated_headers_df = lines_df.filter("line_no = 1").join(
        later_chunks_df.select("file_name", "piece").distinct(), "file_name"
    )
    (
        chunked_df.unionByName(repeated_headers_df)
        .repartition("file_name", "piece")
        .sortWithinPartitions("file_name", "piece", "line_no")
        .drop("line_no")
        .write.partitionBy("file_name", "piece")
        .text(output_dir)
    )


def _align_chunks_to_records(chunked_df: DataFrame) -> DataFrame:
    """Reassign a record's continuation lines to the chunk in which the record starts."""
    file_window = Window.partitionBy("file_name").orderBy("piece")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    has_odd_quotes = (
        """(octet_length(line_text) - octet_length(replace(line_text, '"'))) % 2 = 1"""
    )
    open_quotes_df = (
        chunked_df.selectExpr(
            "file_name", "piece", f"if({has_odd_quotes}, line_no, NULL) AS odd_line"
        )
        .groupBy("file_name", "piece")
        .agg(count("odd_line").alias("odd_lines"), F.min("odd_line").alias("closed_at"))
        .select(
            *["file_name", "piece", "closed_at"],
            (F.sum("odd_lines").over(preceding_window) % 2 == 1).alias("is_open"),
            expr("max(if(odd_lines > 0, piece, NULL))")
            .over(preceding_window)
            .alias("begun_in"),
        )
        .filter("is_open")
    )
    joined_df = chunked_df.join(
        materialize(open_quotes_df, "csv-pieces"), ["file_name", "piece"], "left"
    )
    aligned_chunk = "if(is_open AND line_no <= coalesce(closed_at, line_no), begun_in, piece) AS piece"
    return joined_df.selectExpr("file_name", "line_no", "line_text", aligned_chunk)


def _write_valid_and_quarantined(
    lines_df: DataFrame,
    record_format: RecordFormat,
    table_path: str,
    quarantine_path: str,
    keep: Sequence[str] = (),
    skipped: Sequence[str] = (HEADER, EMPTY),
) -> DataFrame:
    """Write the valid and quarantined records concurrently, and return the valid table.

    Each write scans the input separately. The quarantine parses only lines that fail the fast path.
    """
    accepted_df = record_format.accepted(record_format.check(lines_df), keep)
    rejected_df = record_format.rejected(
        record_format.check(lines_df, skip_sound=True), skipped
    )
    return run_concurrently(
        lines_df.sparkSession,
        lambda: write_table(accepted_df, table_path),
        lambda: write_table(rejected_df, quarantine_path),
    )[0]


def _line_matches_fields(field_patterns: Sequence[str]) -> str:
    """Return SQL that checks ``line_text`` has exactly one matching field per pattern, in order."""
    *leading, last = field_patterns
    pattern = (
        r"\A" + "".join(f"(?>(?:{field}),)" for field in leading) + rf"(?:{last})\r?\z"
    )
    return f"line_text RLIKE {sql.literal(pattern)}"


def _cast_field(field: str, data_type: DataType) -> str:
    """Return SQL that casts a field known to be valid for its type or a missing-value token."""
    type_name = data_type.simpleString()
    if type_name == "double":
        return f"nanvl(try_cast({field} AS DOUBLE), NULL)"
    return f"try_cast({nullify_missing_tokens(field)} AS {type_name})"
