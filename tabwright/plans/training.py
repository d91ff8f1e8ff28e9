"""Jobs that fit linear and logistic models to the labelled listings and inspect their weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.models import stored
from tabwright.models.classifier import TrainingSet
from tabwright.models.linear import (
    INTERCEPT,
    DivergenceError,
    LinearModel,
    NoTrainingRowsError,
    least_squares,
    linear_descent,
)
from tabwright.models.logistic import GradientDescent, Newton, Solver
from tabwright.models.matrix import summarize
from tabwright.models.pca import Reduction
from tabwright.models.recipe import Recipe
from tabwright.models.rules import Number, OneHot
from tabwright.models.tracing import trace_descent
from tabwright.operators.columns import drop_null_rows
from tabwright.plans.recipes import COMPACT, SCORED
from tabwright.plans.reporting import JobResult, finalize_job, logger
from tabwright.runtime import new_scratch_path, create_small_dataframe
from tabwright.sources.files import require_disjoint_paths
from tabwright.sources.listings import (
    KEY,
    LABEL,
    LABELLED_LISTING_SCHEMA,
    load_table,
    read_listings,
    table_path,
)
from tabwright.sources.saved import save_classifier, save_terms

# Unscaled feature columns for the small baseline regression.
BASELINE_COLUMNS = (
    "host_listings_count",
    "host_total_listings_count",
    "beds",
    "review_scores_rating",
)

_SIZE_AND_ROOM_TYPE = Recipe(
    KEY,
    [
        Number("accommodates"),
        Number("bedrooms"),
        Number("beds"),
        Number("minimum_nights"),
        Number("availability_30"),
        Number("review_scores_rating"),
        OneHot("room_type"),
    ],
)


def run_fit(
    spark: SparkSession,
    train_path: str,
    model_folder: str,
    recipe: Recipe = SCORED,
    solver: Solver = Newton(),
    reduction: Reduction | None = None,
) -> JobResult:
    """Fit and save the preprocessing and the logistic model, and return the terms and weights.

    The report includes the solver's number of passes and its final objective value, if available.
    """
    require_disjoint_paths(spark, [train_path], [model_folder])
    listings = read_listings(spark, train_path, [*recipe.inputs, LABEL])
    with TrainingSet.prepare(listings, recipe, LABEL) as training:
        classifier, solution = training.fit(solver, reduction)
    terms = save_classifier(spark, classifier, model_folder)
    report = training.report() | {
        "passes": solution.passes,
        "objective": solution.objective,
    }
    return finalize_job("fit", terms, report, model_folder)


def logistic_gd_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``SCORED`` feature weights after 1000 gradient descent steps."""
    return _fit_scored(spark, data_dir, GradientDescent())


def logistic_l2_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``SCORED`` feature weights that minimise the L2-regularised log loss."""
    return _fit_scored(spark, data_dir, Newton())


def logistic_fast_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit to well within 0.5% of the :func:`logistic_l2_fit` optimum, in about half the passes."""
    return _fit_scored(spark, data_dir, Newton(gap=5e-4))


def run_loss_curve(
    spark: SparkSession,
    train_path: str,
    checkpoint_dir: str,
    recipe: Recipe = COMPACT,
    solver: GradientDescent = GradientDescent(),
    trace_interval: int = 100,
) -> DataFrame:
    """Record loss and gradient norm during gradient descent. Reruns resume from the last checkpoint."""
    listings = read_listings(spark, train_path, [*recipe.inputs, LABEL])
    with TrainingSet.prepare(listings, recipe, LABEL) as training:
        trace = trace_descent(training, solver, checkpoint_dir, trace_interval)
    rows = [(point.step, point.log_loss, point.gradient_norm) for point in trace]
    return create_small_dataframe(
        spark, rows, "step int, log_loss double, gradient_norm double"
    )


def logistic_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss at 100-step intervals over 1000 steps, to check convergence."""
    train_path = table_path(data_dir, "train_listings")
    return run_loss_curve(spark, train_path, new_scratch_path(spark, "descent"))


def linear_gd_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and return a linear model on ``COMPACT``, using 5000 gradient descent steps."""
    listings = load_table(spark, data_dir, "train_listings")
    encoded = COMPACT.learn(listings).summarize(listings, LABEL)
    model = linear_descent(
        encoded.summary.complete.scaled(encoded.scaler()), 0.01, 5000
    )
    return save_terms(spark, model, new_scratch_path(spark, "model"))


def ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and return an OLS model on six numeric features and collinear one-hot room types."""
    recipe = _SIZE_AND_ROOM_TYPE
    listings = drop_null_rows(
        load_table(spark, data_dir, "train_listings"), recipe.inputs
    )
    encoded = recipe.learn(listings).summarize(listings, LABEL)
    stats = encoded.summary.complete
    model = least_squares(stats) if stats.count else LinearModel({})
    return save_terms(
        spark, model, new_scratch_path(spark, "model"), encoded.encoder.names
    )


def run_complete_case_regression(
    spark: SparkSession,
    train_path: str,
    report_folder: str | None = None,
    rate: float = 0.005,
    steps: int = 6000,
) -> JobResult:
    """Regress the label on ``BASELINE_COLUMNS`` with both gradient descent and OLS, for comparison.

    Only listings with no missing value in any column are used. If a fit fails, for example because
    gradient descent would diverge, its weights are null and the report's ``problem`` gives the reason.
    """
    listings = drop_null_rows(
        read_listings(spark, train_path, LABELLED_LISTING_SCHEMA.names)
    )
    stats = summarize(listings, BASELINE_COLUMNS, LABEL).complete
    gd_weights, ols_weights, error_message = {}, {}, None
    try:
        ols_weights = least_squares(stats).terms()
        gd_weights = linear_descent(stats, rate, steps).terms()
    except (NoTrainingRowsError, DivergenceError) as error:
        error_message = str(error)
        logger.warning("complete-case regression: %s", error_message)
    weights_df = create_small_dataframe(
        spark,
        [
            (term, gd_weights.get(term), ols_weights.get(term), stats.count)
            for term in [*BASELINE_COLUMNS, INTERCEPT]
        ],
        "term string, gd_weight double, ols_weight double, n_rows bigint",
    )
    report = {"rows": stats.count, "problem": error_message}
    return finalize_job("complete-case regression", weights_df, report, report_folder)


def complete_case_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline weights after 6000 gradient descent steps with the exact OLS solution."""
    train_path = table_path(data_dir, "train_listings")
    return run_complete_case_regression(
        spark, train_path, new_scratch_path(spark, "report")
    ).table


def loss_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss gradient on the labelled listings for each weight of each stored model."""
    models = stored.read_models(load_table(spark, data_dir, "model_terms"))
    return stored.loss_gradient(
        load_table(spark, data_dir, "train_listings"), models, LABEL
    )


def _fit_scored(spark: SparkSession, data_dir: str, solver: Solver) -> DataFrame:
    train_path = table_path(data_dir, "train_listings")
    return run_fit(
        spark, train_path, new_scratch_path(spark, "model"), SCORED, solver
    ).table
