import pandas as pd
import pytest

from tabwright import cli
from tabwright.operators.columns import MissingColumnError
from tabwright.plans import saved_models
from tests.jobs.test_scoring import standardise_with_training_statistics
from tests.support import plain
from tests.support.compare import assert_same_rows, pandas_to_rows


def test_linear_predictions(spark, data_dir, train, score):
    train_features = plain.prepare_features("compact", train)
    score_features = standardise_with_training_statistics("compact", score, train)
    gd_model = plain.fit_linear_gradient_descent(
        train_features, train.expensive, 0.01, 5000
    )
    ols_model = plain.fit_least_squares(train_features, train.expensive)
    expected = pd.concat(
        [gd_model.margins(score_features), ols_model.margins(score_features)], axis=1
    )
    actual = saved_models.saved_linear_scoring(spark, data_dir)
    assert actual.columns == ["id", "gd_prediction", "ols_prediction"]
    assert_same_rows(actual, pandas_to_rows(expected.reset_index()), 1e-8)


def test_class_predictions(spark, data_dir, train, score):
    model = plain.fit_gradient_descent(
        plain.prepare_features("scored", train), train.expensive
    )
    probabilities = model.probabilities(
        standardise_with_training_statistics("scored", score, train)
    )
    expected = [
        (key, p, p and int(p > 0.5))
        for key, p in pandas_to_rows(probabilities.reset_index())
    ]
    actual = saved_models.saved_model_classes(spark, data_dir)
    assert actual.dtypes == [
        ("id", "bigint"),
        ("probability", "double"),
        ("predicted", "int"),
    ]
    assert_same_rows(actual, expected)


def test_pca_projections(spark, data_dir, train, score):
    train_features = plain.features("onehot", train).dropna()
    eigenvalues, eigenvectors = plain.compute_eigenpairs(
        plain.standardise(train_features, ddof=1), 42, sorted(train_features)
    )
    refit_features = plain.features("onehot", score, list_from=train)
    variants = [
        (plain.features("onehot", score, train), train_features),
        (refit_features, refit_features.dropna()),
    ]
    scores = [
        plain.standardise(features, fit_pdf, ddof=1) @ eigenvectors
        for features, fit_pdf in variants
    ]
    # Zero-variance components have equal eigenvalues, so their eigenvectors are not unique.
    rank = int((eigenvalues > 1e-9).sum())
    expected = [
        (key, component + 1, *pair)
        for component in range(rank)
        for key, *pair in pandas_to_rows(
            pd.concat([s[component] for s in scores], axis=1).reset_index()
        )
    ]
    actual = saved_models.saved_pca_projection(spark, data_dir)
    assert actual.columns == ["id", "component", "score", "refit_score"]
    assert actual.count() == 42 * len(score)
    assert_same_rows(actual.where(f"component <= {rank}"), expected, 1e-6)


@pytest.mark.parametrize(
    ("fit", "apply"),
    [
        ("fit", "classify"),
        ("fit-linear", "apply-linear"),
        ("fit-components", "project"),
    ],
)
def test_fit_and_apply_run_as_separate_cli_commands(
    spark, made_up_dir, tmp_path, fit, apply
):
    model_path = f"{tmp_path}/model"
    score_path = f"{made_up_dir}/score_listings.parquet"
    (tmp_path / "recipe.json").write_text(
        '{"key": "id", "rules": [{"rule": "number", "column": "beds"}]}'
    )
    cli.main(
        [
            fit,
            f"{made_up_dir}/train_listings.parquet",
            model_path,
            f"--recipe={tmp_path}/recipe.json",
        ]
    )
    cli.main([apply, model_path, score_path, f"--save={tmp_path}/out"])
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert output_df.count() == 120
    if apply == "classify":
        max_probability = output_df.groupBy().max("probability").first()[0]
        max_threshold_df = saved_models.run_classification(
            spark, model_path, score_path, threshold=max_probability
        )
        assert_same_rows(
            max_threshold_df, [(key, p, p and 0) for key, p, _ in output_df.collect()]
        )
    with pytest.raises(MissingColumnError, match="no column beds"):
        cli.main([apply, model_path, f"{made_up_dir}/run_predictions.parquet"])
