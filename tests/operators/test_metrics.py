import math

import numpy as np
import pandas as pd
import pytest

from tabwright.operators import metrics
from tests.support import plain
from tests.support.compare import assert_same_rows

PAIRS_SCHEMA = "y int, p double"


@pytest.fixture(scope="module")
def many_pairs():
    """Return skewed label/score pairs: a third of the scores tie and one group has most rows."""
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 6000)
    scores = np.where(rng.random(6000) < 1 / 3, 0.5, rng.normal(labels, 2) ** 3)
    groups = rng.choice(["hot", "a", "b"], 6000, p=[0.9, 0.05, 0.05])
    return pd.DataFrame({"name": groups, "y": labels, "p": scores})


def test_roc_auc_of_scores_and_thresholded_predictions(table):
    df = table(
        [(0, 0.1), (0, 0.2), (1, 0.3), (1, 0.8), (1, math.nan), (None, 0.9)],
        PAIRS_SCHEMA,
    )
    assert_same_rows(metrics.roc_auc(df, "y", "p"), [(2, 2, 1.0, 0.75)])


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(0, 0.0), (1, -0.0)], (1, 1, 0.5, 0.5)),
        ([(1, 0.2), (1, 0.9)], (2, 0, None, None)),
        ([], (0, 0, None, None)),
    ],
)
def test_roc_auc_with_ties_or_missing_class(table, rows, expected):
    assert_same_rows(metrics.roc_auc(table(rows, PAIRS_SCHEMA), "y", "p"), [expected])


def test_grouped_roc_auc_across_range_partitions(spark, setting, many_pairs):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    setting("spark.sql.shuffle.partitions", 23)
    df = spark.createDataFrame(many_pairs)
    expected = {
        name: plain.roc_area(group.p, group.y)
        for name, group in many_pairs.groupby("name")
    }
    exact_df = metrics.roc_auc(df, "y", "p", ["name"]).select("name", "auc")
    assert_same_rows(exact_df, expected.items(), tolerance=1e-12)
    approx_df = metrics.approx_roc_auc(df, "y", "p", ["name"]).select(
        "name", "approx_auc"
    )
    assert_same_rows(approx_df, expected.items(), tolerance=0.004)


def test_log_loss_clips_fully_confident_wrong_prediction(table):
    df = table([(1, 0.5), (1, 0.0), (0, 1.5)], PAIRS_SCHEMA)
    expected = (2, 1, (math.log(2) - math.log(1e-15)) / 2, math.log(2) / 2)
    assert_same_rows(metrics.log_loss(df, "y", "p"), [expected])


def test_classification_report_includes_predicted_class_with_zero_support(table):
    report_df = metrics.classification_report(
        table([(0, 0.5), (0, 0.9)], PAIRS_SCHEMA), "y", "p"
    )
    expected = [
        ("0", 1.0, 0.5, 2 / 3, 2, 0.5),
        ("1", 0.0, 0.0, 0.0, 0, 0.5),
        ("macro", 0.5, 0.25, 1 / 3, 2, 0.5),
        ("weighted", 1.0, 0.5, 2 / 3, 2, 0.5),
    ]
    assert_same_rows(report_df, expected)


def test_threshold_sweep_with_boundary_scores(table):
    scores = [
        math.nextafter(k / 100, toward)
        for k in range(101)
        for toward in (-1, k / 100, 2)
    ]
    sweep_df = metrics.threshold_sweep(
        table([(1, p) for p in scores], PAIRS_SCHEMA), "y", "p"
    )
    expected = [(k, sum(p > k / 100 for p in scores)) for k in range(101)]
    assert_same_rows(sweep_df.select("step", "tp"), expected)
