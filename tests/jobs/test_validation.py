import itertools

import numpy as np
import pandas as pd
import pytest

from tabwright.plans import comparison, validation
from tests.support import plain
from tests.support.compare import assert_same_rows, pandas_to_rows


def compute_fold_aucs(train, recipe, n_components, keep):
    labels = train.expensive
    z = plain.standardise(plain.prepare_features(recipe, train).dropna(), ddof=1)
    scores = z @ plain.compute_eigenpairs(z, n_components)[1]
    scores = scores[plain.most_related(scores, labels, keep)]
    folds = plain.folds(train.index)[scores.index]
    aucs = {}
    for fold in range(10):
        p = plain.fit_gradient_descent(scores[folds != fold], labels).probabilities(
            scores[folds == fold]
        )
        aucs[str(fold)] = plain.roc_area(p, labels), plain.roc_area(
            (p > 0.5) * 1.0, labels
        )
    return pd.DataFrame(aucs, index=["auc", "auc_hard"]).T


def split_train_test(features):
    is_test = plain.is_test(features.index)
    return features[~is_test].dropna(), features[is_test].dropna()


@pytest.mark.parametrize(
    ("job", "setting"),
    [
        (validation.cross_validate, ("scored", 42, 20)),
        (validation.cross_validate_compact, ("compact", 20, 10)),
    ],
)
def test_cross_validation(spark, data_dir, train, job, setting):
    aucs = compute_fold_aucs(train, *setting)
    summary = pd.DataFrame({"mean": aucs.mean(), "std": aucs.std(ddof=0)}).T
    expected = pd.concat([aucs, summary]).reset_index()
    assert_same_rows(job(spark, data_dir), pandas_to_rows(expected))


def test_pca_selection_grid_search(spark, data_dir, train):
    expected = []
    for params in itertools.product([20, 30, 42], [5, 10, 20]):
        aucs = compute_fold_aucs(train, "scored", *params)
        expected.append(
            (*params, aucs.auc.mean(), aucs.auc.std(ddof=0), aucs.auc_hard.mean())
        )
    assert_same_rows(validation.pca_selection_grid(spark, data_dir), expected)


def test_leak_free_cross_validation(spark, data_dir, train):
    expected = plain.out_of_fold(train, "compact", components=20, keep=10)
    assert_same_rows(
        validation.cross_validate_leak_free(spark, data_dir), pandas_to_rows(expected)
    )


def test_recipe_comparison(spark, data_dir, train):
    labels, expected = train.expensive, []
    for recipe in ("onehot", "scored", "compact"):
        x_train, x_test = split_train_test(plain.prepare_features(recipe, train))
        p = plain.fit_gradient_descent(x_train, labels).probabilities(x_test)
        metrics = plain.roc_area(p, labels), plain.log_loss(p, labels)
        expected.append((recipe, x_train.shape[1], len(x_train), len(x_test), *metrics))
    assert_same_rows(validation.compare_recipes(spark, data_dir), expected, 1e-10)


def test_outlier_replacement_effect(spark, data_dir, train):
    labels = train.expensive
    imputed = plain.features("scored", train)
    is_outlier = plain.standardise(imputed, ddof=1).abs() > 3
    variants = [
        ("plain", 0, imputed),
        (
            "replaced",
            is_outlier.sum().sum(),
            imputed.mask(is_outlier, imputed.median(), axis=1),
        ),
    ]
    expected = []
    for name, n_replaced, features in variants:
        x_train, x_test = split_train_test(plain.standardise(features))
        p = plain.fit_penalised(x_train, labels).probabilities(x_test)
        expected.append(
            (name, n_replaced, plain.roc_area(p, labels), plain.log_loss(p, labels))
        )
    assert_same_rows(validation.outlier_replacement_effect(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("job", "recipe"),
    [
        (comparison.compare_models, "compact"),
        (comparison.compare_models_onehot, "onehot"),
    ],
)
def test_model_comparison(spark, data_dir, train, job, recipe):
    x_train, x_test = split_train_test(plain.prepare_features(recipe, train))
    labels = train.expensive
    y_true = train.expensive[x_test.index]
    linear_models = {
        "linear_gd": plain.fit_linear_gradient_descent(x_train, labels, 0.01, 3000),
        "ols": plain.fit_least_squares(x_train, labels),
    }
    logistic_models = {
        "logistic_gd": plain.fit_gradient_descent(x_train, labels, steps=3000),
        "logistic_l2": plain.fit_penalised(x_train, labels),
    }
    expected = [
        (n, "mse", ((m.margins(x_test) - y_true) ** 2).mean())
        for n, m in linear_models.items()
    ]
    for name, model in logistic_models.items():
        y_pred = (model.probabilities(x_test) > 0.5) * 1
        expected.append((name, "accuracy", (y_pred == y_true).mean()))
        for label in (0, 1):
            precision = (y_true[y_pred == label] == label).mean()
            recall = (y_pred[y_true == label] == label).mean()
            expected += [
                (name, f"precision_{label}", precision),
                (name, f"recall_{label}", recall),
                (name, f"f1_{label}", 2 / (1 / precision + 1 / recall)),
            ]
    projections = [
        x @ plain.compute_eigenpairs(x, 2)[1]
        for x in (plain.standardise(x_train, ddof=1), x_train - x_train.mean())
    ]
    expected.append(("pca", "close", float(np.allclose(*projections))))
    assert_same_rows(job(spark, data_dir), expected)


def test_feature_ablation(spark, data_dir, train):
    labels, expected = train.expensive, []
    x_train, x_test = split_train_test(plain.prepare_features("scored", train))
    for dropped_feature in [*x_train.columns, "none"]:
        p = plain.fit_gradient_descent(
            x_train.drop(columns=dropped_feature, errors="ignore"), labels
        ).probabilities(x_test)
        expected.append(
            (dropped_feature, plain.roc_area(p, labels), plain.log_loss(p, labels))
        )
    assert_same_rows(validation.feature_ablation(spark, data_dir), expected)
