"""Jobs that compare gradient descent with exact solvers, and correlation with covariance PCA."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr

from tabwright.functions import sql
from tabwright.models.classifier import TrainingSet, require_trainable
from tabwright.models.kernels import ModelView
from tabwright.models.linear import least_squares, linear_descent, probability
from tabwright.models.logistic import GradientDescent, Newton
from tabwright.models.matrix import summarize_views
from tabwright.models.pca import PrincipalComponents
from tabwright.models.recipe import EncodingResult, Recipe
from tabwright.models.summary import Comoments
from tabwright.models.validation import TRAIN_SPLIT_VIEW
from tabwright.operators import metrics
from tabwright.operators.columns import drop_null_rows
from tabwright.operators.ranking import head_rows
from tabwright.operators.splits import Holdout
from tabwright.plans.recipes import COMPACT, ONEHOT, SCORED
from tabwright.plans.reporting import JobResult, finalize_job
from tabwright.runtime import (
    cached,
    run_concurrently,
    new_scratch_path,
    create_small_dataframe,
)
from tabwright.sources.listings import KEY, LABEL, read_listings, table_path

_LINEAR_FITS = {
    "linear_gd": partial(linear_descent, rate=0.01, steps=3000),
    "ols": least_squares,
}
_LOGISTIC_SOLVERS = {
    "logistic_gd": GradientDescent(steps=3000),
    "logistic_l2": Newton(),
}


def run_model_comparison(
    spark: SparkSession,
    train_path: str,
    report_dir: str | None = None,
    recipe: Recipe = COMPACT,
) -> JobResult:
    """Fit two linear and two logistic models on 80% of the listings and evaluate on the rest.

    The table has a ``value`` per ``model`` and ``metric``, including whether the correlation and
    covariance PCA projections are ``close``. The report has both logistic models' full
    classification reports and their predicted probabilities for the five lowest test ids.
    """
    listings_df = read_listings(spark, train_path, [*recipe.inputs, LABEL])
    with TrainingSet.prepare(listings_df, recipe, LABEL, Holdout.exact) as training_set:
        (summary,) = training_set.matrix.summarize([TRAIN_SPLIT_VIEW])
        require_trainable(
            EncodingResult(training_set.encoder, summary),
            _LOGISTIC_SOLVERS["logistic_l2"],
        )
        train_moments = summary.complete
        pca_views = [
            pca.view(TRAIN_SPLIT_VIEW)
            for pca in _fit_corr_and_cov_pca(training_set, train_moments)
        ]
        with cached(_compute_test_margins(training_set, train_moments)) as margins_df:
            linear_df = margins_df.filter(col("model").isin(*_LINEAR_FITS))
            logistic_df = margins_df.filter(
                col("model").isin(*_LOGISTIC_SOLVERS)
            ).withColumn("probability", probability(col("margin")))
            mse_rows, class_rows, preview_rows, is_pca_close = run_concurrently(
                spark,
                metrics.mean_squared_error(
                    linear_df, "label", "margin", ["model"]
                ).collect,
                metrics.classification_report(
                    logistic_df, "label", "probability", ["model"]
                ).collect,
                head_rows(logistic_df, "key", by=["model"]).collect,
                partial(training_set.matrix.inputs_close, *pca_views),
            )

    mse_by_model = {row.model: row.mse for row in mse_rows}
    metric_rows = [(model, "mse", mse_by_model.get(model)) for model in _LINEAR_FITS]
    report = {}
    for model in _LOGISTIC_SOLVERS:
        by_class = {
            row.class_name: _extract_metrics(row)
            for row in class_rows
            if row.model == model
        }
        metric_rows += [
            (model, *metric) for metric in _summary_metrics(by_class).items()
        ]
        preview = sorted(
            [row.key, row.probability] for row in preview_rows if row.model == model
        )
        report[model] = {"classes": by_class, "first_probabilities": preview}
    metric_rows.append(("pca", "close", float(is_pca_close)))
    metrics_df = create_small_dataframe(
        spark, metric_rows, "model string, metric string, value double"
    )
    return finalize_job("model comparison", metrics_df, report, report_dir)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gradient descent with the exact solvers on the compact features."""
    train_path = table_path(data_dir, "train_listings")
    return run_model_comparison(
        spark, train_path, new_scratch_path(spark, "report")
    ).table


def compare_models_onehot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models on the one-hot features, which are collinear and have missing values."""
    train_path = table_path(data_dir, "train_listings")
    return run_model_comparison(
        spark, train_path, new_scratch_path(spark, "report"), ONEHOT
    ).table


def run_projection_comparison(
    spark: SparkSession, train_path: str, recipe: Recipe = SCORED
) -> DataFrame:
    """Project the training split onto two components each of correlation and covariance PCA."""
    listings_df = read_listings(spark, train_path, recipe.inputs)
    encoder, holdout = run_concurrently(
        spark,
        lambda: recipe.learn(listings_df),
        lambda: Holdout.exact(listings_df, KEY),
    )
    features_df = holdout.assign(encoder.transform(listings_df))
    views = [ModelView(), TRAIN_SPLIT_VIEW]
    full_summary, train_summary = summarize_views(
        features_df, encoder.columns, views, part="is_test"
    )
    return _project_corr_and_cov_pca(
        listings_df,
        EncodingResult(encoder, full_summary),
        holdout,
        train_summary.complete,
    )


def compare_pca_projections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the correlation and covariance PCA projections of the ``SCORED`` features."""
    return run_projection_comparison(spark, table_path(data_dir, "train_listings"))


def _compute_test_margins(
    training_set: TrainingSet, train_moments: Comoments
) -> DataFrame:
    """Fit all four models and return their margins for each test row without missing values."""
    projection = training_set.projection()
    view = projection.view(TRAIN_SPLIT_VIEW)
    linear_models = [
        fit(train_moments.scaled(projection.scaler)) for fit in _LINEAR_FITS.values()
    ]
    logistic_solutions = run_concurrently(
        training_set.matrix.blocks.sparkSession,
        *[
            partial(solver.solve, training_set.matrix, [view])
            for solver in _LOGISTIC_SOLVERS.values()
        ],
    )
    weights = [
        np.array([model.intercept, *model.weights.values()]) for model in linear_models
    ]
    weights += [solution.weights for (solution,) in logistic_solutions]
    model_names = sql.array([*_LINEAR_FITS, *_LOGISTIC_SOLVERS])
    margins_df = training_set.matrix.held_out_margins([view] * len(weights), weights)
    return margins_df.filter("margin IS NOT NULL").withColumn(
        "model", expr(f"{model_names}[model]")
    )


def _extract_metrics(row: Row) -> dict[str, float]:
    return {
        name: row[name] for name in ("precision", "recall", "f1", "support", "accuracy")
    }


def _summary_metrics(by_class: dict[str, dict[str, float]]) -> dict[str, float]:
    return {"accuracy": by_class.get("macro", {}).get("accuracy", 0.0)} | {
        f"{metric}_{class_name}": by_class.get(class_name, {}).get(metric, 0.0)
        for class_name in "01"
        for metric in ("precision", "recall", "f1")
    }


def _fit_corr_and_cov_pca(
    encoding: EncodingResult, train_moments: Comoments
) -> list[PrincipalComponents]:
    """Fit two-component PCA on the correlation matrix and on the scaled features' covariance."""
    feature_names = list(encoding.encoder.names.values())
    return [
        PrincipalComponents.of_correlation(train_moments, 2, tie_order=feature_names),
        PrincipalComponents.of_covariance(
            train_moments, 2, encoding.scaler(), feature_names
        ),
    ]


def _project_corr_and_cov_pca(
    listings_df: DataFrame,
    encoding: EncodingResult,
    holdout: Holdout,
    train_moments: Comoments,
) -> DataFrame:
    corr_pca, cov_pca = _fit_corr_and_cov_pca(encoding, train_moments)
    features_df = encoding.encoder.transform(listings_df.filter(~holdout.is_test()))
    complete_df = drop_null_rows(features_df, list(encoding.summary.gaps))
    projected_df = cov_pca.transform(
        corr_pca.transform(complete_df, "corr_pc"), "cov_pc"
    )
    return projected_df.select(KEY, "corr_pc1", "corr_pc2", "cov_pc1", "cov_pc2")
