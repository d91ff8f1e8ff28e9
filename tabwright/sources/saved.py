"""Save and load fitted models. All artifacts are plain JSON or Parquet; nothing is pickled."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tabwright.models.classifier import Classifier
from tabwright.models.fitted import Reducer, Regressor
from tabwright.models.linear import LinearModel
from tabwright.models.pca import PrincipalComponents
from tabwright.models.recipe import Recipe
from tabwright.operators.imputation import Imputer
from tabwright.sources.files import Location
from tabwright.sources.tables import write_table


def save_terms(
    spark: SparkSession,
    model: LinearModel,
    model_dir: str,
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Save a model's terms and weights to the ``terms`` table, and return that table."""
    return write_table(
        model.coefficients(spark, names).coalesce(1), f"{model_dir}/terms"
    )


def save_classifier(
    spark: SparkSession, classifier: Classifier, model_dir: str
) -> DataFrame:
    """Save the statistics, feature list and weights. Also save and return the ``terms`` table."""
    terms_df = save_terms(
        spark, classifier.model, model_dir, classifier.preparation.encoder.names
    )
    Location(spark, f"{model_dir}/classifier.json").write_json(classifier.to_dict())
    return terms_df


def load_classifier(spark: SparkSession, model_dir: str) -> Classifier:
    """Load a classifier saved by :func:`save_classifier`."""
    return Classifier.from_dict(
        Location(spark, f"{model_dir}/classifier.json").read_json()
    )


def save_regressor(spark: SparkSession, regressor: Regressor, model_dir: str) -> None:
    """Save the statistics, feature list and each model's weights."""
    Location(spark, f"{model_dir}/regressor.json").write_json(regressor.to_dict())


def load_regressor(spark: SparkSession, model_dir: str) -> Regressor:
    """Load a regressor saved by :func:`save_regressor`."""
    return Regressor.from_dict(
        Location(spark, f"{model_dir}/regressor.json").read_json()
    )


def save_reducer(spark: SparkSession, reducer: Reducer, model_dir: str) -> None:
    """Save the statistics, feature list, eigenvalues and components."""
    Location(spark, f"{model_dir}/reducer.json").write_json(reducer.to_dict())


def load_reducer(spark: SparkSession, model_dir: str) -> Reducer:
    """Load a reducer saved by :func:`save_reducer`."""
    return Reducer.from_dict(Location(spark, f"{model_dir}/reducer.json").read_json())


def save_components(
    spark: SparkSession,
    imputer: Imputer,
    components: PrincipalComponents,
    model_dir: str,
) -> None:
    """Save principal components with their means, standard deviations and imputation values."""
    document = {"fills": dict(imputer.fills), "components": components.to_dict()}
    Location(spark, f"{model_dir}/components.json").write_json(document)


def load_components(
    spark: SparkSession, model_dir: str
) -> tuple[Imputer, PrincipalComponents]:
    """Load the imputer and principal components saved by :func:`save_components`."""
    document = Location(spark, f"{model_dir}/components.json").read_json()
    return Imputer(document["fills"]), PrincipalComponents.from_dict(
        document["components"]
    )


def load_recipe(spark: SparkSession, path: str) -> Recipe:
    """Load a recipe from a JSON file in the ``Recipe.to_dict`` format."""
    return Recipe.from_dict(Location(spark, path).read_json())
