import datetime
import math

import pytest
from pyspark.sql.functions import col

from tabwright import functions
from tabwright.functions import sql
from tabwright.plans.recipes import BATHROOMS, RESPONSE_TIME, ROOM_TYPE


@pytest.fixture
def check(table):
    """Return a helper that asserts a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases, data_type="string"):
        input_df = table([(value,) for value in cases], f"x {data_type}")
        actual = [row[0] for row in input_df.select(column_fn(col("x"))).collect()]
        assert dict(zip(cases, actual, strict=True)) == cases

    return assert_cases


def test_is_blank(check):
    blank = dict.fromkeys([None, "", " ", "\t\n", "\u00a0", "\u3000"], True)
    check(
        functions.is_blank, blank | dict.fromkeys(["a", " a ", "\u200b", "a\n"], False)
    )


def test_parse_percent(check):
    valid = {"95%": 95, "95%%": 95, "95": 95, " 90 %": 90, "-.5e1%": -5, "120%": 120}
    invalid = [
        None,
        "",
        "%",
        "x%",
        "66,7%",
        "95% ",
        "1e999",
        "NaN",
        "Infinity",
        "5d",
        "5\n",
        "٩٥%",
    ]
    check(functions.parse_percent, valid | dict.fromkeys(invalid))


def test_quantity_score(check):
    cases = {
        "1 bath": 1.5,
        "2.5 baths": 3.75,
        "1.5 shared baths": 1.5,
        "1 private bath": 2,
        "2 Shared baths": 3,
        "3 private, 1 shared": 3,
        "1,5 baths": 1.5,
        "Half-bath": 0,
        "\u00a0": 1.5,
        None: 1.5,
    }
    check(lambda text: functions.quantity_score(text, **BATHROOMS), cases)


def test_ordinal_score_requires_exact_match(check):
    response_times = {
        "within an hour": 4,
        " within an hour": 2.5,
        "a few days or more": 1,
        None: 2.5,
    }
    check(lambda text: functions.ordinal_score(text, **RESPONSE_TIME), response_times)
    room_types = {
        "Entire home/apt": 3,
        "Shared room": 1,
        "Tent": 2,
        "\t": 0.5,
        None: 0.5,
    }
    check(lambda text: functions.ordinal_score(text, **ROOM_TYPE), room_types)


def test_days_since_with_strict_date_parsing(check):
    invalid = [
        None,
        "2023-02-30",
        "2023-6-30",
        "2023-06-30 ",
        "2023-06-30T00:00",
        "2023",
        "0000-01-01",
    ]
    cases = {"2023-06-30": 1, "2023-07-03": -2, "2020-02-29": 1218} | dict.fromkeys(
        invalid
    )
    check(
        lambda text: functions.days_since(functions.parse_date(text), "2023-07-01"),
        cases,
    )


def test_parse_date_with_custom_format(check):
    cases = {"31/12/2018": datetime.date(2018, 12, 31), "2018-12-31": None}
    check(lambda text: functions.parse_date(text, "dd/MM/yyyy"), cases)


def test_lists_are_parsed_without_evaluating_code(check):
    # The malformed lists and the code snippet are synthetic test inputs.
    malformed = [
        '["Wifi", "Kit',
        '["a"',
        "{a,b}",
        "{}",
        "[a]",
        "['a',]",
        '"a"',
        "",
        "exit(1)",
    ]
    cases = {
        None: [],
        " [ ] ": [],
        '["TV, cable", "caf\\u00e9", "55\\""]': ["TV, cable", "café", '55"'],
        "['a', 'a', \"it's\", '', ' b\t']": ["a", "a", "it's", "", " b\t"],
    } | dict.fromkeys(malformed)
    check(functions.parse_list, cases)
    check(
        functions.list_length, {text: len(items or []) for text, items in cases.items()}
    )


def test_has_token_matches_by_element_or_substring(check):
    texts = ["['email']", "['work_email']", "email;phone", "['Email']", None]
    for match, expected in [
        ("element", [1, 0, 0, 0, 0]),
        ("substring", [1, 1, 1, 0, 0]),
    ]:
        cases = dict(zip(texts, expected, strict=True))
        check(
            lambda text, match=match: functions.has_token(text, "email", match), cases
        )
    with pytest.raises(ValueError, match="match must be"):
        functions.has_token(col("x"), "email", "fuzzy")


def test_numeric_functions_propagate_nulls(check):
    check(functions.nan_to_null, {1.0: 1.0, math.nan: None, None: None}, "double")
    check(
        functions.finite,
        {1.0: 1.0, math.nan: None, -math.inf: None, None: None},
        "double",
    )
    check(
        lambda x: functions.clip(x, -1, 1),
        {-7.0: -1, 0.5: 0.5, 7.0: 1, None: None},
        "double",
    )
    check(functions.sigmoid, {0.0: 0.5, -1e6: 0, 1e6: 1, None: None}, "double")
    check(functions.safe_log, {0.0: 0, 1.0: 0, math.e: 1, None: None}, "double")
    check(functions.predict_class, {0.5: 0, 0.500001: 1, None: None}, "double")


def test_linear_score(table):
    df = table([(1.0, 2.0), (None, 2.0)], "a double, `b.c` double")
    scores_df = df.select(functions.linear_score({"a": 2, "b.c": -1}, bias=0.5))
    assert [row[0] for row in scores_df.collect()] == [0.5, None]


def test_sql_literals_round_trip(spark):
    # The strings that resemble a config variable or SQL injection are synthetic test inputs.
    values = [
        "it's",
        "\\",
        "\\u0041\n\0",
        "${spark.master}",
        "'); --",
        -1e-320,
        2**40,
        math.inf,
    ]
    assert list(spark.range(1).selectExpr(*map(sql.literal, values)).first()) == values


def test_sql_total_handles_thousands_of_terms(spark):
    assert spark.range(2, 3).selectExpr(sql.total(["id"] * 3000)).first()[0] == 6000
