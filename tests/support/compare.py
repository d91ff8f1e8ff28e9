"""Helpers for comparing job output with expected rows, ignoring row order."""

import math
from pathlib import Path

import duckdb


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that a DataFrame matches an iterable of rows. Null and NaN are treated as distinct."""
    actual_rows = sorted(map(tuple, actual.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        cells = zip(actual.columns, actual_row, expected_row, strict=True)
        mismatches = {
            name: (a, b) for name, a, b in cells if not _values_match(a, b, tolerance)
        }
        assert not mismatches, f"in the row that starts {actual_row[:3]}"


def assert_matches_sql(actual, query, data_dir):
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        expected = connection.sql(query)
        assert actual.columns == expected.columns
        assert [_DUCKDB_TYPES[dtype] for _, dtype in actual.dtypes] == list(
            map(str, expected.types)
        )
        assert_same_rows(actual, expected.fetchall())


def pandas_to_rows(pdf):
    """Convert a pandas DataFrame to row tuples, replacing NaN with ``None``."""
    return pdf.astype(object).where(pdf.notna(), None).itertuples(index=False)


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_row_counts(df):
    """Yield the number of rows written by each shuffle. Call this right after collecting ``df``."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        stack += map(node.children().apply, range(node.children().size()))


_DUCKDB_TYPES = {
    "array<double>": "DOUBLE[]",
    "array<int>": "INTEGER[]",
    "array<string>": "VARCHAR[]",
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "double": "DOUBLE",
    "int": "INTEGER",
    "string": "VARCHAR",
}


def _sort_key(row):
    exact_values = [
        str(value) for value in row if not isinstance(value, float | list | None)
    ]
    rounded_floats = [
        f"{value + 0.0:.4e}" if isinstance(value, float) else "" for value in row
    ]
    return exact_values, rounded_floats


def _values_match(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
