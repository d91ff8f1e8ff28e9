import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from tabwright.models.classifier import Classifier, SingleClassError, TrainingSet
from tabwright.models.linear import (
    DivergenceError,
    NoTrainingRowsError,
    least_squares,
    linear_descent,
)
from tabwright.models.logistic import ConvergenceError, GradientDescent, Newton
from tabwright.models.matrix import summarize
from tabwright.models.pca import PrincipalComponents
from tabwright.models.recipe import Recipe
from tabwright.models.rules import Number
from tabwright.models.selection import (
    select_top_tokens,
    f_scores,
    select_k_best,
    token_f_scores,
)
from tabwright.models.stored import loss_gradient, compute_margins, read_models
from tabwright.operators.columns import MissingColumnError
from tabwright.operators.imputation import Imputer
from tabwright.operators.scaling import Scaler
from tabwright.sources.saved import load_components, save_components
from tests.support.compare import assert_same_rows

FEATURES = ["x1", "x2", "x3"]
RECIPE = Recipe("id", [Number(column) for column in [*FEATURES, "constant"]])
TERMS_SCHEMA = (
    "model_name string, kind string, term string, weight double, fill_value double"
)


def close_to(*values):
    return pytest.approx(list(values), abs=1e-6)


@pytest.fixture(scope="module")
def six_rows(table):
    rows = [
        (1, 2, 5, 0),
        (2, 1, 3, 0),
        (3, 4, 4, 1),
        (4, 3, 1, 0),
        (5, 7, 2, 1),
        (6, 5, 6, 0),
    ]
    df = table(rows, "x1 double, x2 double, x3 double, y int", 2)
    return df.selectExpr("*", "int(x1) AS id", "0.1D AS constant")


@pytest.fixture(scope="module")
def comoments(six_rows):
    return summarize(six_rows, FEATURES, "y").complete


def test_pca_on_correlation_and_covariance_matrices(six_rows):
    correlation_pca = PrincipalComponents.fit(six_rows, FEATURES, k=5)
    assert list(correlation_pca.eigenvalues) == close_to(1.795624, 0.996447, 0.207929)
    assert list(correlation_pca.loadings[:, 0]) == close_to(
        0.704955, 0.705867, -0.069220
    )
    np.testing.assert_allclose(
        correlation_pca.loadings.T @ correlation_pca.loadings, np.eye(3), atol=1e-12
    )
    covariance_pca = PrincipalComponents.fit(six_rows, FEATURES, standardize=False)
    assert list(covariance_pca.eigenvalues) == close_to(7.348377, 3.488680, 0.829610)
    assert list(covariance_pca.loadings[:, 0]) == close_to(
        0.639208, 0.766958, -0.056469
    )


def test_first_tied_loading_determines_component_sign(six_rows):
    pair_comoments = summarize(six_rows, ["x1", "x2"]).complete
    by_position = PrincipalComponents.of_correlation(pair_comoments).loadings[:, 1]
    by_name = PrincipalComponents.of_correlation(
        pair_comoments, tie_order=["b", "a"]
    ).loadings[:, 1]
    assert [*by_position, *by_name] == close_to(
        0.707107, -0.707107, -0.707107, 0.707107
    )


def test_pca_save_load_round_trip_preserves_projection(
    spark, six_rows, comoments, tmp_path
):
    components = PrincipalComponents.of_correlation(comoments, 2)
    save_components(spark, Imputer({"x1": 3.5}), components, str(tmp_path))
    imputer, restored = load_components(spark, str(tmp_path))
    assert imputer.fills == {"x1": 3.5}
    assert_same_rows(
        restored.transform(six_rows), components.transform(six_rows).collect(), 0
    )


def test_f_scores_for_constant_and_perfectly_correlated_features(six_rows):
    df = six_rows.selectExpr("*", "7 - 0.3D * y AS echo")
    scores_df = f_scores(df, ["x2", "constant", "echo"], "y").drop("correlation")
    assert_same_rows(
        scores_df, [("x2", 3.044025), ("constant", 0.0), ("echo", np.inf)], 1e-6
    )


def test_select_k_best_prefers_later_column_on_tie(six_rows):
    assert select_k_best(six_rows, FEATURES, "y", 2) == ["x2", "x3"]


def test_token_f_scores_for_constant_and_perfectly_correlated_tokens(table):
    rows = [
        ("['all', 'yes', 'yes']", 1),
        ("['all', 'no', 'a', 'b']", 0),
        ("['all', 'no']", 0),
    ]
    df = table(rows, "tags string, y int")
    expected = [("all", 3, 1, 0.0), ("yes", 1, 1, np.inf), ("no", 2, 0, np.inf)]
    expected += [("a", 1, 0, 1 / 3), ("b", 1, 0, 1 / 3)]
    assert_same_rows(token_f_scores(df, "tags", "y"), expected)
    assert select_top_tokens(df, "tags", "y", 3) == ["b", "no", "yes"]


def test_linear_regression_coefficients(comoments):
    scaled = comoments.scaled(Scaler.standard(comoments.moments()))
    descent_terms = linear_descent(scaled).terms()
    ols_terms = least_squares(scaled).terms()
    assert list(descent_terms.values()) == close_to(
        -0.393884, 0.617889, -0.078266, 0.333333
    )
    assert list(ols_terms.values()) == close_to(
        -0.393899, 0.617904, -0.078266, 0.333333
    )


def test_least_squares_distinguishes_collinearity_from_scale(six_rows, comoments):
    w1, w2, w3 = least_squares(comoments).weights.values()
    df = six_rows.selectExpr(
        "*", "2 * x1 AS twice", "x2 * 1e-7 AS tiny", "x3 * 1e7 AS huge"
    )
    model = least_squares(
        summarize(df, ["x1", "twice", "tiny", "huge", "constant"], "y").complete
    )
    expected = [w1 / 5, 2 * w1 / 5, w2 * 1e7, w3 / 1e7, 0]
    assert list(model.weights.values()) == pytest.approx(expected, rel=1e-6, abs=1e-15)


def test_linear_descent_raises_on_divergence(comoments):
    with pytest.raises(DivergenceError, match="smaller steps"):
        linear_descent(comoments, rate=0.1)


def test_logistic_regression_coefficients_and_convergence(six_rows):
    expected = {
        GradientDescent(steps=1): close_to(0.009759, 0.030989, -0.009759, 0, -0.016667),
        GradientDescent(): close_to(-2.546875, 4.966933, -0.690076, 0, -0.769004),
        Newton(): close_to(-0.114768, 0.866043, -0.223893, 0, -0.774669),
    }
    with TrainingSet.prepare(six_rows, RECIPE, "y") as training_set:
        for solver, weights in expected.items():
            model = training_set.fit(solver)[0].model
            assert list(model.terms().values()) == weights
            assert model.weights["constant"] == 0
        with pytest.raises(ConvergenceError, match="separate the classes"):
            training_set.fit(Newton(penalty=0, max_passes=8))


def test_regularized_logistic_regression_matches_spark_ml(six_rows):
    classifier = Classifier.fit(six_rows, RECIPE, "y", Newton(penalty=3))
    features_df = classifier.preparation.transform(six_rows, keep=["y"])
    estimator = LogisticRegression(
        labelCol="y", regParam=3 / 6, standardization=False, tol=1e-12
    )
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    spark_model = estimator.fit(assembler.transform(features_df))
    expected = close_to(*spark_model.coefficients, 0, spark_model.intercept)
    assert list(classifier.model.terms().values()) == expected


@pytest.mark.parametrize(
    ("change", "error", "complaint"),
    [
        ("1 AS y", SingleClassError, "only class 1"),
        ("y * 0.5 AS y", ValueError, "0 or 1"),
        ("double(NULL) AS x2", NoTrainingRowsError, "'x2': 6"),
    ],
)
def test_invalid_training_data_raises_descriptive_error(
    six_rows, change, error, complaint
):
    df = six_rows.selectExpr(f"* EXCEPT ({change.split()[-1]})", change)
    with pytest.raises(error, match=complaint):
        Classifier.fit(df, RECIPE, "y", Newton())


def test_stored_models_raise_on_missing_column_or_too_many_terms(table, six_rows):
    terms_df = table(
        [("m", "linear", "x1", 1.0, 0.0), ("m", "linear", "x9", 1.0, 0.0)], TERMS_SCHEMA
    )
    with pytest.raises(MissingColumnError, match="model m has no column x9"):
        compute_margins(six_rows, read_models(terms_df), "id")
    with pytest.raises(ValueError, match="more than 1 terms"):
        read_models(terms_df, max_terms=1)


def test_no_stored_models_returns_empty_output(six_rows):
    assert compute_margins(six_rows, {}, "id").isEmpty()
    assert loss_gradient(six_rows, {}, "y").isEmpty()
