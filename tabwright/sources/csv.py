"""Read and write well-formed CSV files: a header row, comma delimiters and quotes escaped by doubling.

For files that may contain malformed records, see :mod:`tabwright.sources.raw_csv`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tabwright import settings
from tabwright.functions import sql
from tabwright.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN
from tabwright.operators.columns import (
    MissingColumnError,
    columns_of_type,
    missing_to_null_exprs,
    with_expressions,
)
from tabwright.runtime import materialize, create_small_dataframe
from tabwright.sources.csv_records import (
    LENIENT_FIELD_PATTERN,
    WellFormedFiles,
    has_field_count,
    split_fields,
)
from tabwright.sources.files import require_safe_to_overwrite

# Field values treated as null: the empty string and the default pandas NA values.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Spark's defaults would treat a backslash as an escape, drop NUL characters and trim on write.
_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
_READ_OPTIONS = {
    **_QUOTE_OPTIONS,
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}
_WRITE_OPTIONS = {
    "escape": '"',
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Files with multiline fields are not splittable by most readers, so limit the rows per file.
_ROWS_PER_FILE = 250_000


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read the columns in ``schema``, or infer a schema from all headers and records if it is omitted.

    ``path`` is a file or a directory, and even a single file is read in parallel. Fields are mapped
    to columns using each file's own header. Missing-value tokens become null, as does an inferred
    column in a file that lacks it. A missing schema column, a malformed record or a value that
    cannot be cast to its declared type raises an error. ``multi_line`` overrides
    ``settings.CSV_MULTI_LINE``.

    Jobs scan a table several times, reading a few columns each time, so the result is materialized
    as Parquet in scratch space.
    """
    multi_line = settings.CSV_MULTI_LINE.of(spark) if multi_line is None else multi_line
    with WellFormedFiles.open(spark, path, multi_line) as files:
        column_names = files.column_names() if schema is None else schema.names
        if schema is not None and (mismatch := files.first_lacking(column_names)):
            raise MissingColumnError(
                f"{mismatch.file_path} has no column {mismatch.absent}"
            )
        if not column_names:
            raise MissingColumnError(f"{path} has no header")
        records = _align_fields_by_name(files.laid_out(column_names))
        if schema is None:
            inferred_types = dict(
                infer_types(records, column_names)[
                    "column_name", "inferred_type"
                ].collect()
            )
            fields = [
                StructField(name, DataType.fromDDL(inferred_types[name]))
                for name in column_names
            ]
            schema = StructType(fields)
        string_exprs = [
            f"{nullify_missing_tokens(f'fields[{index}]')} AS {sql.name(name)}"
            for index, name in enumerate(column_names)
        ]
        cast_exprs = {
            field.name: _strict_cast(field)
            for field in schema
            if field.dataType != StringType()
        }
        return materialize(
            with_expressions(records.selectExpr(*string_exprs), cast_exprs),
            "parsed-csv",
        )


def _align_fields_by_name(records: DataFrame) -> DataFrame:
    """Split each record into a ``fields`` array, ordered to match the requested column names."""
    error_message = (
        "concat(file_path, ' has a malformed record: ', left(line_text, 200))"
    )
    aligned_expr = "transform(slots, slot -> get(split, slot))"
    fields_expr = f"if({has_field_count('split', 'n_fields')}, {aligned_expr}, raise_error({error_message}))"
    # Use a generator to evaluate the split once: Spark may inline a column expression at each use.
    split_expr = (
        f"explode(array({split_fields('line_text', LENIENT_FIELD_PATTERN)})) AS split"
    )
    return records.selectExpr("*", split_expr).selectExpr(
        f"explode(array({fields_expr})) AS fields"
    )


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write a directory of UTF-8 CSV files, overwriting existing output, and read it back.

    All values round-trip, except that NaN and strings matching a missing-value token become null.
    ``single_file`` sends every row through one task, so use it only for small results.
    """
    require_safe_to_overwrite(df.sparkSession, path)
    string_columns = columns_of_type(df, StringType)
    output_df = with_expressions(df, missing_to_null_exprs(df, df.columns))
    writer = (output_df.repartition(1) if single_file else output_df).write.options(
        **_WRITE_OPTIONS
    )
    if string_columns and not single_file:
        writer = writer.option("maxRecordsPerFile", _ROWS_PER_FILE)
    writer.mode("overwrite").csv(path)

    reader = df.sparkSession.read.options(
        **_READ_OPTIONS, multiLine=bool(string_columns)
    )
    written_df = reader.schema(df.schema).csv(path)
    return with_expressions(
        written_df,
        {name: nullify_missing_tokens(sql.name(name)) for name in string_columns},
    )


def infer_types(records: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Infer each column's type from the raw strings in the ``fields`` array column.

    A column is ``string`` if any non-missing field is not a decimal number, ``bigint`` if every
    field is an integer, and ``double`` otherwise. The result includes the counts of missing and
    non-numeric fields to explain each inferred type.
    """
    counts = (
        records.selectExpr("posexplode(fields) AS (slot, field)")
        .selectExpr(
            "slot",
            f"""CASE WHEN {nullify_missing_tokens("field")} IS NULL THEN 'missing'
                     WHEN {is_integer("field")} THEN 'integer'
                     WHEN {is_decimal("field")} THEN 'decimal' ELSE 'text' END AS kind""",
        )
        .groupBy("slot")
        .agg(
            expr("count_if(kind = 'missing') AS n_missing"),
            expr("count_if(kind = 'text') AS n_text"),
            expr("bool_and(kind = 'integer') AS only_integers"),
        )
    )
    columns_df = create_small_dataframe(
        records.sparkSession, enumerate(column_names), "slot int, column_name string"
    )
    return columns_df.join(broadcast(counts), "slot", "left").selectExpr(
        "column_name",
        "slot + 1 AS position",
        "coalesce(n_missing, 0) AS n_missing",
        "coalesce(n_text, 0) AS n_text",
        """CASE WHEN n_text > 0 THEN 'string' WHEN only_integers THEN 'bigint' ELSE 'double' END
           AS inferred_type""",
    )


def nullify_missing_tokens(field: str) -> str:
    """Return SQL that replaces missing-value tokens in the field with null."""
    tokens = ", ".join(map(sql.literal, MISSING_TOKENS))
    return f"if({field} IN ({tokens}), NULL, {field})"


def is_integer(field: str, type_name: str = "bigint") -> str:
    """Return a SQL predicate for an optionally signed integer within the range of ``type_name``."""
    return f"({_matches(field, INTEGER_PATTERN)} AND try_cast({field} AS {type_name}) IS NOT NULL)"


def is_decimal(field: str) -> str:
    """Return a SQL predicate for a finite decimal number with no surrounding characters."""
    is_finite = f"abs(try_cast({field} AS DOUBLE)) < double('inf')"
    return f"({_matches(field, DECIMAL_PATTERN)} AND {is_finite})"


def _matches(field: str, pattern: str) -> str:
    anchored = rf"\A{pattern}\z"
    return f"{field} RLIKE {sql.literal(anchored)}"


def _strict_cast(field: StructField) -> str:
    """Return SQL for a cast that raises on invalid input even when ANSI mode is disabled."""
    name = sql.name(field.name)
    type_name = field.dataType.simpleString()
    error_prefix = sql.literal(
        f"column {field.name} is declared {type_name} but holds "
    )
    error_expr = (
        f"if({name} IS NULL, NULL, raise_error(concat({error_prefix}, {name})))"
    )
    return f"coalesce(try_cast({name} AS {type_name}), {error_expr})"
