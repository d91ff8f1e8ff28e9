"""Exploratory profiling of the listings, to guide feature preparation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabwright.models import matrix
from tabwright.operators import categories, medians, moments, outliers, profile
from tabwright.operators.imputation import Imputer
from tabwright.plans.recipes import VERIFICATIONS
from tabwright.runtime import create_small_dataframe
from tabwright.sources.listings import (
    KEY,
    LABEL,
    NUMBER_COLUMNS,
    TEXT_COLUMNS,
    load_table,
)

CATEGORY_COLUMNS = [
    "host_response_time",
    "property_type",
    "room_type",
    "bathrooms_text",
]


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape of both listing tables and each column's missing and blank counts."""
    return _union_train_and_score(spark, data_dir, profile.profile_columns)


def column_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistics used to scale each numeric column.

    These are the mean, sample and population standard deviations, minimum and maximum.
    """
    return moments.column_moments(
        load_table(spark, data_dir, "train_listings"), NUMBER_COLUMNS
    )


def column_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median of each numeric column, which the recipes use for imputation."""
    column_medians = medians.exact_medians(
        load_table(spark, data_dir, "train_listings"), NUMBER_COLUMNS
    )
    rows = [(column, *median) for column, median in column_medians.items()]
    return create_small_dataframe(
        spark, rows, "column_name string, n_values bigint, median double"
    )


def approx_column_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each numeric column's median to within 0.1% rank error, using fewer scans."""
    column_medians = medians.approx_medians(
        load_table(spark, data_dir, "train_listings"), NUMBER_COLUMNS
    )
    rows = [(column, *median) for column, median in column_medians.items()]
    return create_small_dataframe(
        spark, rows, "column_name string, n_values bigint, approx_median double"
    )


def column_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode of each text column, used to impute flags and categories."""
    return categories.column_modes(
        load_table(spark, data_dir, "train_listings"), TEXT_COLUMNS
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to identify candidates for one-hot encoding."""
    return profile.approx_distinct_counts(load_table(spark, data_dir, "train_listings"))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each categorical column's distinct values in order of appearance, to guide encoding."""
    listings = load_table(spark, data_dir, "train_listings")
    return categories.distinct_values(listings, CATEGORY_COLUMNS, KEY).selectExpr(
        "column_name", "int(position) AS position", "value", "first_id", "n_rows"
    )


def first_k_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's first three verification tokens, which the recipes multi-hot encode."""
    column = VERIFICATIONS.column
    combined_df = _union_train_and_score(
        spark, data_dir, lambda listings: listings.select(KEY, column)
    )
    first_tokens = categories.first_k_distinct(
        combined_df, column, KEY, VERIFICATIONS.first, by=["table_name"]
    )
    return first_tokens.select("table_name", "position", "token", "first_id")


def detect_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which text columns are boolean flags without cleaning, and why the others are not."""
    return categories.detect_flags(
        load_table(spark, data_dir, "train_listings"), TEXT_COLUMNS
    )


def sigma_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all values more than three standard deviations from their column's mean."""
    listings = load_table(spark, data_dir, "train_listings")
    return outliers.find_sigma_outliers(listings, [*NUMBER_COLUMNS, LABEL], KEY)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the median-imputed numeric columns to find redundancy."""
    listings = load_table(spark, data_dir, "train_listings")
    imputed_df = Imputer.by_median(listings, NUMBER_COLUMNS, fallback=0.0).transform(
        listings
    )
    return matrix.correlation_matrix(imputed_df, NUMBER_COLUMNS)


def train_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in column statistics between the labelled and unlabelled listings."""
    train_df = load_table(spark, data_dir, "train_listings")
    score_df = load_table(spark, data_dir, "score_listings")
    return profile.column_drift(train_df, score_df, NUMBER_COLUMNS)


def _union_train_and_score(
    spark: SparkSession, data_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    train_df, score_df = (
        transform(load_table(spark, data_dir, table_name)).select(
            lit(table_name).alias("table_name"), "*"
        )
        for table_name in ("train_listings", "score_listings")
    )
    return train_df.unionByName(score_df)
