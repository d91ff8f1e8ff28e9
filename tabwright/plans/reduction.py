"""Dimensionality reduction for the listings: PCA and feature selection by F score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions import sql
from tabwright.models import selection
from tabwright.models.pca import PrincipalComponents, Projection
from tabwright.operators.columns import drop_null_rows, select_columns, stack
from tabwright.operators.imputation import Imputer
from tabwright.operators.moments import collect_moments
from tabwright.operators.scaling import Scaler
from tabwright.plans.recipes import SCORED
from tabwright.runtime import new_scratch_path, create_small_dataframe
from tabwright.sources.listings import (
    KEY,
    LABEL,
    NUMBER_COLUMNS,
    REVIEW_SCORES,
    load_table,
)
from tabwright.sources.saved import load_components, save_components


def pca_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-component PCA to the imputed, standardised numeric columns and return its loadings.

    The components are saved together with the column medians, means and standard deviations.
    """
    _, components = _fit_and_reload_components(spark, data_dir)
    rows = [
        (index + 1, column, loading, eigenvalue)
        for index, eigenvalue in enumerate(components.eigenvalues)
        for column, loading in zip(
            NUMBER_COLUMNS, components.loadings[:, index], strict=True
        )
    ]
    schema = "component int, column_name string, loading double, eigenvalue double"
    return create_small_dataframe(spark, rows, schema)


def pca_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project new listings onto the components from :func:`pca_fit`.

    ``pc1`` and ``pc2`` use the training means and standard deviations; the ``refit_`` columns use
    those of the new listings.
    """
    imputer, components = _fit_and_reload_components(spark, data_dir)
    new_listings = select_columns(
        load_table(spark, data_dir, "score_listings"), [KEY, *NUMBER_COLUMNS]
    )
    score_df = imputer.transform(new_listings)
    score_moments = collect_moments(score_df, NUMBER_COLUMNS)
    refit_projection = Projection(
        Scaler.standard(score_moments, ddof=1), components.loadings
    )
    projected_df = refit_projection.transform(
        components.transform(score_df), prefix="refit_pc"
    )
    return projected_df.select(KEY, "pc1", "pc2", "refit_pc1", "refit_pc2")


def pca_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the seven review scores to two components, unscaled because they share a unit."""
    listings = select_columns(
        load_table(spark, data_dir, "train_listings"), [KEY, *REVIEW_SCORES]
    )
    reviewed_df = drop_null_rows(listings)
    components = PrincipalComponents.fit(
        reviewed_df, REVIEW_SCORES, k=2, standardize=False
    )
    return components.transform(reviewed_df).select(KEY, "pc1", "pc2")


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance per component of the scored features, to help choose ``k``."""
    listings = load_table(spark, data_dir, "train_listings")
    encoded = SCORED.learn(listings).summarize(listings)
    variances = PrincipalComponents.of_correlation(encoded.summary.complete).variances
    cumulative = variances.cumsum()
    total = cumulative[-1]
    rows = [
        (
            index + 1,
            variance,
            variance / total if total else None,
            cumulative[index] / total if total else None,
        )
        for index, variance in enumerate(variances)
    ]
    schema = "component int, eigenvalue double, share double, cumulative_share double"
    return create_small_dataframe(spark, rows, schema)


def f_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate F score of each median-imputed numeric column against the label."""
    return selection.f_scores(
        _load_median_imputed(spark, data_dir)[1], NUMBER_COLUMNS, LABEL
    )


def select_k_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce new listings to the ten numeric columns with the highest training F scores."""
    imputer, train_df = _load_median_imputed(spark, data_dir)
    selected_columns = selection.select_k_best(train_df, NUMBER_COLUMNS, LABEL, k=10)
    score_df = imputer.transform(load_table(spark, data_dir, "score_listings"))
    return stack(score_df, selected_columns, keep=[KEY]).selectExpr(
        KEY,
        "slot + 1 AS position",
        f"{sql.array(selected_columns)}[slot] AS column_name",
        "value",
    )


def amenity_f_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each amenity's F score against the label, to find those worth encoding."""
    scores = selection.token_f_scores(
        load_table(spark, data_dir, "train_listings"), "amenities", LABEL
    )
    return scores.toDF("amenity", "n_listings", "n_expensive", "f_score")


def _fit_and_reload_components(
    spark: SparkSession, data_dir: str
) -> tuple[Imputer, PrincipalComponents]:
    """Fit two components, save them with the imputer, then reload both."""
    imputer, imputed_df = _load_median_imputed(spark, data_dir)
    model_folder = new_scratch_path(spark, "components")
    save_components(
        spark,
        imputer,
        PrincipalComponents.fit(imputed_df, NUMBER_COLUMNS, k=2),
        model_folder,
    )
    return load_components(spark, model_folder)


def _load_median_imputed(
    spark: SparkSession, data_dir: str
) -> tuple[Imputer, DataFrame]:
    listings = load_table(spark, data_dir, "train_listings")
    imputer = Imputer.by_median(listings, NUMBER_COLUMNS, fallback=0.0)
    return imputer, imputer.transform(listings)
