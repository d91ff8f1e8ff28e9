"""Test jobs on a three-listing dataset against hand-calculated expected values."""

import math

import pytest

from tabwright.plans import cleaning, evaluation, parsing, profiling, training
from tabwright.sources.listings import NUMBER_COLUMNS, TABLE_SCHEMAS
from tests.support import made_up, plain
from tests.support.compare import assert_same_rows


def write(folder, **tables):
    for name, (columns, *rows) in tables.items():
        defaults = dict.fromkeys(NUMBER_COLUMNS, 1.0)
        records = [
            defaults | dict(zip(columns.split(), row, strict=True)) for row in rows
        ]
        made_up.write_rows(records, TABLE_SCHEMAS[name], folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write(
        tmp_path_factory.mktemp("by-hand"),
        train_listings=[
            "id beds bedrooms room_type amenities expensive",
            (30, 3, 2, "Loft", '["TV", "TV"]', 1),
            (10, 1, 1, "Hut", "['Wifi']", 0),
            (20, 2, 3, "Loft", "[]", 1),
        ],
        score_listings=["id beds", (1, 2), (2, 6), (3, None), (4, math.nan)],
        run_predictions=[
            "run_name id expensive",
            ("run_a", 20, 0.5),
            ("run_a", 10, 0.25),
            ("run_a", 10, 0.25),
            ("run_a", 99, 0.75),
            ("run_b", 30, math.nan),
        ],
        model_terms=[
            "model_name kind term weight fill_value",
            ("line", "linear", "beds", 1, 0),
            ("line", "linear", "intercept", -1, 0),
            ("flat", "logistic", "beds", 0, 0),
        ],
    )


def test_loss_gradient(spark, folder):
    # The residuals of "line" are 0, 0 and 1, and those of "flat" are 0.5, -0.5 and -0.5.
    expected = [
        ("line", "beds", 1.0),
        ("line", "intercept", 1 / 3),
        ("flat", "beds", -2 / 3),
    ]
    actual = training.loss_gradient(spark, folder)
    assert_same_rows(actual["model_name", "term", "gradient"], expected)


def test_mean_squared_error(spark, folder):
    actual = evaluation.mean_squared_error(spark, folder)[
        "run_name", "mse", "n_unknown", "n_missing"
    ]
    assert_same_rows(
        actual, [("run_a", (0.25 + 0.0625) / 2, 1, 0), ("run_b", None, 0, 1)]
    )


def test_head_rows(spark, folder):
    expected = [("run_a", 1, 10, 0.25), ("run_a", 2, 20, 0.5), ("run_a", 3, 99, 0.75)]
    assert_same_rows(
        evaluation.head_rows(spark, folder), [*expected, ("run_b", 1, 30, None)]
    )


def test_attach_columns(spark, folder):
    actual = evaluation.attach_columns(spark, folder)["id", "prediction", "room_type"]
    expected = [
        (10, 0.25, "Hut"),
        (20, 0.5, "Loft"),
        (30, None, "Loft"),
        (99, 0.75, None),
    ]
    assert_same_rows(actual, expected)


def test_distinct_values(spark, folder):
    actual = profiling.distinct_values(spark, folder).filter(
        "column_name = 'room_type'"
    )
    expected = [("Hut", 10, 1, 1), ("Loft", 20, 2, 2)]
    assert_same_rows(actual["value", "first_id", "n_rows", "position"], expected)


def test_explode_list(spark, folder):
    expected = [(10, 1, "Wifi"), (20, 0, None), (30, 1, "TV"), (30, 2, "TV")]
    assert_same_rows(parsing.explode_list(spark, folder), expected)


def test_correlation_matrix(spark, folder):
    actual = (
        profiling.correlation_matrix(spark, folder).dropna().filter("column_a = 'beds'")
    )
    assert_same_rows(actual, [("beds", "beds", 1.0), ("beds", "bedrooms", 0.5)])


def test_train_score_drift(spark, folder):
    stddev = math.sqrt(2 / 3)
    actual = profiling.train_score_drift(spark, folder).filter("column_name = 'beds'")
    assert_same_rows(actual, [("beds", 0.0, 0.5, 2.0, 4.0, 2 / stddev, 2 / stddev)])


def test_impute_constant(spark, tmp_path):
    rows = ["id beds license", (1, math.nan, None), (2, 4, " ")]
    actual = cleaning.impute_constant(
        spark, write(tmp_path, train_listings=rows, score_listings=rows)
    )
    assert_same_rows(
        actual["id", "beds", "license"], [(1, 0.0, "No License"), (2, 4.0, " ")]
    )


def test_score_summary(spark, tmp_path):
    # Each fold has one listing per class. The run ranks eight of the ten pairs correctly.
    positions = list(plain.get_shuffled_positions(range(20), 2023).items())
    labels = [(key, pos // 10) for key, pos in positions]
    scores = [
        ("run", key, 0.5 if pos < 10 else float(pos < 18)) for key, pos in positions
    ]
    data_dir = write(
        tmp_path,
        train_listings=["id expensive", *labels],
        run_predictions=["run_name id expensive", *scores],
    )
    assert_same_rows(
        evaluation.score_summary(spark, data_dir), [("run", 10, 0.8, 0.4, 0.0, 1.0)]
    )
