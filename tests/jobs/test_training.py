import numpy as np
import pandas as pd

from tabwright.plans import training
from tabwright.streaming.training import stream_ols_refresh
from tests.support import plain
from tests.support.compare import assert_same_rows

BASELINE_FEATURES = [
    "host_listings_count",
    "host_total_listings_count",
    "beds",
    "review_scores_rating",
]


def test_logistic_gradient_descent(spark, data_dir, train):
    expected = plain.fit_gradient_descent(
        plain.prepare_features("scored", train), train.expensive
    )
    assert_same_rows(training.logistic_gd_fit(spark, data_dir), expected.terms(), 1e-10)


def test_l2_penalised_logistic_regression(spark, data_dir, train):
    expected = plain.fit_penalised(
        plain.prepare_features("scored", train), train.expensive
    )
    assert_same_rows(training.logistic_l2_fit(spark, data_dir), expected.terms())


def test_fast_fit_loss_is_within_half_a_percent_of_optimum(spark, data_dir, train):
    features = plain.prepare_features("scored", train)
    terms = dict(training.logistic_fast_fit(spark, data_dir).collect())
    fast_model = plain.Model(pd.Series(terms).drop("intercept"), terms["intercept"])
    optimal_model = plain.fit_penalised(features, train.expensive)
    fast_loss, optimal_loss = (
        plain.compute_penalised_loss(m, features, train.expensive)
        for m in (fast_model, optimal_model)
    )
    assert set(fast_model.weights.index) == set(features.columns)
    assert fast_loss <= 1.005 * optimal_loss


def test_loss_curve(spark, data_dir, train):
    x, y = plain.build_design_matrix(
        plain.prepare_features("compact", train), train.expensive
    )
    theta, expected = np.zeros(x.shape[1]), []
    for step in range(1001):
        p = plain.sigmoid(x @ theta)
        gradient = (p - y) @ x / len(y)
        if step % 100 == 0:
            likelihoods = np.where(y == 1, p, 1 - p)
            loss = -np.log(likelihoods[likelihoods > 0]).sum() / len(y)
            expected.append((step, loss, np.linalg.norm(gradient)))
        theta -= 0.1 * gradient
    assert_same_rows(training.logistic_loss_curve(spark, data_dir), expected, 1e-10)


def test_linear_gradient_descent(spark, data_dir, train):
    expected = plain.fit_linear_gradient_descent(
        plain.prepare_features("compact", train), train.expensive, 0.01, 5000
    )
    assert_same_rows(training.linear_gd_fit(spark, data_dir), expected.terms())


def test_least_squares_with_collinear_indicators(spark, data_dir, train):
    numeric_columns = [
        "accommodates",
        "bedrooms",
        "beds",
        "minimum_nights",
        "availability_30",
    ]
    complete_cases = train[
        [*numeric_columns, "review_scores_rating", "room_type"]
    ].dropna()
    expected = plain.fit_least_squares(
        pd.get_dummies(complete_cases, dtype=float), train.expensive
    )
    assert_same_rows(training.ols_fit(spark, data_dir), expected.terms())


def test_complete_case_regression(spark, data_dir, train):
    complete_cases = train.dropna()[BASELINE_FEATURES]
    gd_terms, ols_terms = {}, {}
    if len(complete_cases):
        ols_terms = dict(
            plain.fit_least_squares(complete_cases, train.expensive).terms()
        )
        gd_terms = dict(
            plain.fit_linear_gradient_descent(
                complete_cases, train.expensive, 0.005, 6000
            ).terms()
        )
    expected = [
        (term, gd_terms.get(term), ols_terms.get(term), len(complete_cases))
        for term in [*BASELINE_FEATURES, "intercept"]
    ]
    assert_same_rows(training.complete_case_regression(spark, data_dir), expected)


def test_streaming_least_squares(spark, data_dir, train):
    complete_cases = train[BASELINE_FEATURES].dropna()
    terms = plain.fit_least_squares(complete_cases, train.expensive).terms()
    assert_same_rows(
        stream_ols_refresh(spark, data_dir), [(*t, len(complete_cases)) for t in terms]
    )
