"""Fit and save models, then load them for batch inference on new listings.

The ``run_*`` functions that apply a model read only the model folder and the new listings.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tabwright.models.fitted import Reducer, Regressor
from tabwright.models.linear import least_squares, linear_descent
from tabwright.models.logistic import GradientDescent
from tabwright.models.recipe import Recipe
from tabwright.plans.recipes import COMPACT, ONEHOT, SCORED
from tabwright.plans.training import run_fit
from tabwright.runtime import new_scratch_path, create_small_dataframe
from tabwright.sources import saved
from tabwright.sources.files import require_disjoint_paths
from tabwright.sources.listings import KEY, LABEL, read_listings, table_path


def run_linear_fit(
    spark: SparkSession,
    train_path: str,
    model_folder: str,
    recipe: Recipe = COMPACT,
    rate: float = 0.01,
    steps: int = 5000,
) -> DataFrame:
    """Fit and save two linear models and return their weights.

    The models are fitted by gradient descent (``gd``) and ordinary least squares (``ols``).
    """
    require_disjoint_paths(spark, [train_path], [model_folder])
    listings = read_listings(spark, train_path, [*recipe.inputs, LABEL])
    solvers = {
        "gd": partial(linear_descent, rate=rate, steps=steps),
        "ols": least_squares,
    }
    regressor = Regressor.fit(listings, recipe, LABEL, solvers)
    saved.save_regressor(spark, regressor, model_folder)
    rows = [
        (name, term, weight)
        for name, model in regressor.models.items()
        for term, weight in model.terms(regressor.preparation.encoder.names).items()
    ]
    return create_small_dataframe(
        spark, rows, "model string, term string, weight double"
    )


def run_linear_prediction(
    spark: SparkSession, model_folder: str, score_path: str
) -> DataFrame:
    """Score each listing with every model saved by :func:`run_linear_fit`."""
    regressor = saved.load_regressor(spark, model_folder)
    input_columns = regressor.preparation.encoder.recipe.inputs
    return regressor.predict(read_listings(spark, score_path, input_columns))


def saved_linear_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save two linear models on the compact features, then reload them and predict."""
    model_folder = new_scratch_path(spark, "linear-models")
    run_linear_fit(spark, table_path(data_dir, "train_listings"), model_folder)
    return run_linear_prediction(
        spark, model_folder, table_path(data_dir, "score_listings")
    )


def run_classification(
    spark: SparkSession, model_folder: str, score_path: str, threshold: float = 0.5
) -> DataFrame:
    """Predict each listing's probability and class with a classifier saved by ``run_fit``."""
    classifier = saved.load_classifier(spark, model_folder)
    input_columns = classifier.preparation.encoder.recipe.inputs
    return classifier.predict(
        read_listings(spark, score_path, input_columns), threshold
    )


def saved_model_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the gradient-descent classifier, then reload it and classify new listings."""
    model_folder = new_scratch_path(spark, "classifier")
    run_fit(
        spark,
        table_path(data_dir, "train_listings"),
        model_folder,
        SCORED,
        GradientDescent(),
    )
    return run_classification(
        spark, model_folder, table_path(data_dir, "score_listings")
    )


def run_component_fit(
    spark: SparkSession,
    train_path: str,
    model_folder: str,
    recipe: Recipe = ONEHOT,
    n_components: int = 42,
) -> DataFrame:
    """Fit and save a recipe and its leading principal components; return their eigenvalues."""
    require_disjoint_paths(spark, [train_path], [model_folder])
    reducer = Reducer.fit(
        read_listings(spark, train_path, recipe.inputs), recipe, n_components
    )
    saved.save_reducer(spark, reducer, model_folder)
    rows = enumerate(reducer.components.eigenvalues, start=1)
    return create_small_dataframe(spark, rows, "component int, eigenvalue double")


def run_projection(
    spark: SparkSession, model_folder: str, score_path: str
) -> DataFrame:
    """Project each listing onto the components saved by :func:`run_component_fit`.

    ``score`` uses the fill values, means and standard deviations from training; ``refit_score``
    recomputes them from the input listings.
    """
    reducer = saved.load_reducer(spark, model_folder)
    listings = read_listings(spark, score_path, reducer.encoder.recipe.inputs)
    projected_df = reducer.transform(
        listings.withColumn("raw", struct("*")), "score", ["raw"]
    )
    with_refit_df = reducer.adapted_to(listings).transform(
        projected_df.select("raw.*", "score"), "refit_score", ["score"]
    )
    exploded_df = with_refit_df.selectExpr(
        KEY, "posexplode(arrays_zip(score, refit_score)) AS (place, scores)"
    )
    return exploded_df.selectExpr(KEY, "place + 1 AS component", "scores.*")


def saved_pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a 42-component PCA of the one-hot features, then use it on new listings."""
    model_folder = new_scratch_path(spark, "components")
    run_component_fit(spark, table_path(data_dir, "train_listings"), model_folder)
    return run_projection(spark, model_folder, table_path(data_dir, "score_listings"))
