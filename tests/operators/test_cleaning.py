import math

import pytest

from tabwright.operators.categories import (
    FlagCounts,
    TooManyLevelsError,
    first_k_distinct,
)
from tabwright.operators.encoding import (
    OneHotEncoder,
    encode_flags,
    detect_flag_columns,
)
from tabwright.operators.imputation import Imputer
from tabwright.operators.moments import column_moments
from tabwright.operators.outliers import OutlierReplacer, find_sigma_outliers
from tabwright.operators.scaling import minmax_scale, standard_scale
from tests.support.compare import assert_same_rows

COLUMNS = ["varied", "constant", "single", "empty"]


@pytest.fixture
def degenerate(table):
    rows = [
        (1, 1.0, 0.1, 5.0, None),
        (2, 3.0, 0.1, None, math.nan),
        (3, math.nan, 0.1, None, None),
    ]
    return table(
        rows, "id int, varied double, constant double, single double, empty double", 2
    )


def test_moments_of_degenerate_columns(degenerate):
    expected = [
        ("varied", 2, 2.0, math.sqrt(2), 1.0, 1.0, 3.0),
        ("constant", 3, 0.1, 0.0, 0.0, 0.1, 0.1),
        ("single", 1, 5.0, None, 0.0, 5.0, 5.0),
        ("empty", 0, None, None, None, None, None),
    ]
    assert_same_rows(column_moments(degenerate, COLUMNS), expected, tolerance=0)


def test_scaling_of_degenerate_columns(degenerate):
    def expected_rows(low, high):
        return [
            (1, low, 0.0, 0.0, None),
            (2, high, 0.0, None, None),
            (3, None, 0.0, None, None),
        ]

    assert_same_rows(minmax_scale(degenerate, COLUMNS), expected_rows(0.0, 1.0))
    assert_same_rows(standard_scale(degenerate, COLUMNS), expected_rows(-1.0, 1.0))
    assert_same_rows(
        standard_scale(degenerate, COLUMNS, ddof=1),
        expected_rows(-(0.5**0.5), 0.5**0.5),
    )


def test_median_imputation_with_and_without_fallback(degenerate):
    assert Imputer.by_median(degenerate, ["empty"], fallback=0.0).fills == {
        "empty": 0.0
    }
    imputed_df = Imputer.by_median(degenerate, COLUMNS).transform(degenerate)
    assert_same_rows(
        imputed_df, [(i, x, 0.1, 5.0, None) for i, x in [(1, 1.0), (2, 3.0), (3, 2.0)]]
    )


def test_fractional_fill_value_widens_integer_column(table):
    imputed_df = Imputer({"x": 0.5}).transform(table([(1,), (None,)], "x int"))
    assert_same_rows(imputed_df, [(1.0,), (0.5,)])


def test_mode_imputation_breaks_ties_by_smallest_value(table):
    rows = [
        ("t", "😀", None),
        ("f", "～", None),
        (None, None, None),
        (None, None, None),
    ]
    imputer = Imputer.by_mode(
        table(rows, "a string, b string, c string"), ["a", "b", "c"]
    )
    assert imputer.fills == {"a": "f", "b": "～", "c": None}


def test_flag_detection_requires_exactly_t_and_f(table):
    rows = [("t", "t", "t", "t"), ("f", "t", "f", "f"), ("f", "t", None, "T")]
    df = table(rows, "flag string, one_sided string, gappy string, mixed string")
    assert detect_flag_columns(df) == ["flag"]
    assert [row.flag for row in encode_flags(df).collect()] == [1, 0, 0]
    assert [row.mixed for row in encode_flags(df, ["mixed"]).collect()] == [1, 0, None]


def test_flag_detection_accounts_for_fill_value():
    counts = FlagCounts(n_t=3, n_f=0, n_null=1, n_other=0)
    assert [counts.is_flag(fill_value) for fill_value in ("f", "t", None)] == [
        True,
        False,
        False,
    ]


def test_one_hot_encoding(table):
    schema = "id int, kind string"
    encoder = OneHotEncoder.fit(
        table([(1, "b"), (2, None), (3, "a"), (4, "B")], schema), "kind"
    )
    encoded_df = encoder.transform(table([(1, "b"), (2, None), (3, "new")], schema))
    assert encoded_df.schema["indicators"].metadata == {
        "kind": ["kind_B", "kind_a", "kind_b"]
    }
    assert_same_rows(
        encoded_df, [(1, "kind_b", [0, 0, 1]), (2, None, [0] * 3), (3, None, [0] * 3)]
    )


def test_too_many_levels_raises_instead_of_truncating(spark):
    with pytest.raises(TooManyLevelsError, match="more than 9 levels"):
        OneHotEncoder.fit(spark.range(10), "id", max_levels=9)


def test_first_k_distinct_orders_by_key_not_frequency(table):
    rows = [(9, "['common']")] * 5 + [
        (3, "['b', 'b', 'a']"),
        (1, "[]"),
        (2, "oops"),
        (4, "['c']"),
    ]
    tokens_df = first_k_distinct(
        table(rows, "id int, items string", 3), "items", "id", 3
    )
    assert_same_rows(
        tokens_df.select("position", "token"), [(1, "b"), (2, "a"), (3, "c")]
    )


@pytest.mark.parametrize(("zeros", "is_outlier"), [(10, True), (9, False)])
def test_outlier_detection_at_three_sigma_boundary(table, zeros, is_outlier):
    df = table(enumerate([100.0, math.nan, *[0.0] * zeros]), "id int, x double")
    assert [row.id for row in find_sigma_outliers(df, ["x"], "id").collect()] == [
        0
    ] * is_outlier
    replaced_df = OutlierReplacer.fit(df, ["x"]).transform(df)
    assert [row.x for row in replaced_df.take(2)] == [
        0.0 if is_outlier else 100.0,
        None,
    ]
