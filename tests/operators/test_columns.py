import math

import pytest
from pyspark.sql.types import NumericType, StringType

from tabwright.operators import columns
from tabwright.operators.columns import MissingColumnError
from tabwright.operators.profile import profile_columns, table_shape
from tests.support.compare import assert_same_rows


@pytest.fixture
def rows(table):
    values = [
        (1, 1.5, "a", 0),
        (2, math.nan, " ", 1),
        (3, 2.0, None, 1),
        (4, None, "", 0),
    ]
    return table(values, "id int, `odd.na``me` double, text string, y int")


@pytest.mark.parametrize(
    "operator", [columns.drop_columns, columns.select_columns, columns.drop_null_rows]
)
def test_unknown_column_raises(rows, operator):
    with pytest.raises(MissingColumnError, match="no column absent"):
        operator(rows, ["id", "absent"])


def test_select_and_drop_columns(rows):
    assert columns.drop_columns(rows, ["odd.na`me"]).columns == ["id", "text", "y"]
    assert columns.select_columns(rows, ["y", "odd.na`me"]).columns == [
        "y",
        "odd.na`me",
    ]
    assert columns.select_by_type(rows, NumericType).columns == ["id", "odd.na`me", "y"]
    assert columns.select_by_type(rows, exclude=NumericType).columns == ["text"]


def test_drop_null_rows_drops_nan_but_keeps_blank_strings(rows):
    assert [row.id for row in columns.drop_null_rows(rows).collect()] == [1]
    assert [row.id for row in columns.drop_null_rows(rows, ["text"]).collect()] == [
        1,
        2,
        4,
    ]


def test_assemble_features_stores_names_in_metadata(rows):
    features_df = columns.assemble_features(
        columns.select_by_type(rows, exclude=StringType), "id", "y"
    )
    assert features_df.schema["features"].metadata == {"names": ["odd.na`me"]}
    assert tuple(features_df.first()) == (1, [1.5], 0)


def test_table_shape(rows):
    assert tuple(table_shape(rows).first()) == (4, 4)


def test_profile_columns_handles_empty_table(rows):
    profile_df = profile_columns(rows.select("id", "text").filter("id < 0"))
    assert_same_rows(
        profile_df, [("id", "number", 0, 2, 0, 0), ("text", "text", 0, 2, 0, 0)]
    )
