"""Individual preprocessing steps, mostly fitted on training listings and applied to new ones."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, lit
from pyspark.sql.types import StringType

from tabwright.functions import has_token, sql
from tabwright.operators import columns, encoding
from tabwright.operators.categories import collect_first_tokens
from tabwright.operators.imputation import Imputer
from tabwright.operators.moments import collect_moments
from tabwright.operators.outliers import OutlierReplacer
from tabwright.operators.scaling import Scaler
from tabwright.plans.recipes import VERIFICATIONS
from tabwright.runtime import run_concurrently
from tabwright.sources.listings import KEY, LABEL, NUMBER_COLUMNS, load_table

# Fill values for the columns where a missing value has a known meaning.
CONSTANT_FILLS = {
    "host_response_time": "No Response",
    "host_response_rate": "0%",
    "host_acceptance_rate": "0%",
    "host_verifications": "[]",
    "host_identity_verified": "f",
    "license": "No License",
    "bedrooms": 0.0,
    "beds": 0.0,
}


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the numeric columns into features and a label, dropping rows with missing values."""
    train_df = columns.drop_columns(
        load_table(spark, data_dir, "train_listings"), ["host_id"]
    )
    numeric_df = columns.select_by_type(train_df, exclude=StringType)
    return columns.assemble_features(columns.drop_null_rows(numeric_df), KEY, LABEL)


def impute_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with constants, chosen per column or, for review columns, by type."""
    train_df = load_table(spark, data_dir, "train_listings")
    review_columns = [
        "first_review",
        "last_review",
        "review_scores_rating",
        "reviews_per_month",
    ]
    imputer = Imputer(CONSTANT_FILLS) | Imputer.by_type(
        train_df, review_columns, "No Review", 0.0
    )
    return imputer.transform(columns.select_columns(train_df, [KEY, *imputer.fills]))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the numeric columns of new listings with the training medians."""
    imputer = Imputer.by_median(
        load_table(spark, data_dir, "train_listings"), NUMBER_COLUMNS
    )
    return imputer.transform(_load_score_listings(spark, data_dir, NUMBER_COLUMNS))


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the flags and bathroom text of new listings with the training modes."""
    text_columns = [
        "host_is_superhost",
        "host_has_profile_pic",
        "instant_bookable",
        "bathrooms_text",
    ]
    imputer = Imputer.by_mode(
        load_table(spark, data_dir, "train_listings"), text_columns
    )
    return imputer.transform(_load_score_listings(spark, data_dir, text_columns))


def encode_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the flag columns of new listings as 1 and 0, in long format.

    Flag columns are detected on the training data, after imputing two of them.
    """
    train_df = load_table(spark, data_dir, "train_listings")
    score_df = load_table(spark, data_dir, "score_listings")
    imputer = Imputer.by_mode(train_df, ["host_is_superhost"])
    imputer |= Imputer({"host_identity_verified": "f"})
    flag_columns = encoding.detect_flag_columns(imputer.transform(train_df))
    encoded_df = encoding.encode_flags(imputer.transform(score_df), flag_columns)
    long_df = columns.melt(
        encoded_df, {flag: sql.name(flag) for flag in flag_columns}, keep=[KEY]
    )
    return long_df.selectExpr(KEY, "column_name", "int(value) AS flag")


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the room and property type of new listings using the training categories.

    The metadata of ``indicators`` holds the feature names for each of the two columns.
    """
    train_df = load_table(spark, data_dir, "train_listings")
    score_df = load_table(spark, data_dir, "score_listings")
    fit = partial(encoding.OneHotEncoder.fit, train_df)
    encoders = run_concurrently(
        spark, partial(fit, "room_type"), partial(fit, "property_type")
    )
    room_type_df, property_type_df = (
        encoder.transform(
            score_df.select(
                KEY, lit(encoder.column).alias("column_name"), encoder.column
            )
        )
        for encoder in encoders
    )
    feature_names = {encoder.column: encoder.names for encoder in encoders}
    return room_type_df.unionByName(property_type_df).withMetadata(
        "indicators", feature_names
    )


def multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the training verification tokens in new listings, by list element and by substring."""
    rule = VERIFICATIONS
    train_df = load_table(spark, data_dir, "train_listings")
    tokens = collect_first_tokens(train_df, rule.column, KEY, rule.first)
    text, token = col(rule.column), col("token")
    return (
        _load_score_listings(spark, data_dir, [rule.column])
        .withColumn("token", explode(lit(tokens).cast("array<string>")))
        .select(
            KEY,
            concat(lit(rule.name), token).alias("feature"),
            has_token(text, token, "element").alias("as_element"),
            has_token(text, token, "substring").alias("as_substring"),
        )
    )


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the numeric columns of new listings using the training ranges."""
    moments = collect_moments(
        load_table(spark, data_dir, "train_listings"), NUMBER_COLUMNS
    )
    return Scaler.minmax(moments).transform(
        _load_score_listings(spark, data_dir, NUMBER_COLUMNS)
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute population and sample z-scores for new listings using the training statistics."""
    moments = collect_moments(
        load_table(spark, data_dir, "train_listings"), NUMBER_COLUMNS
    )
    population_scaler = Scaler.standard(moments)
    sample_scaler = Scaler.standard(moments, ddof=1)
    score_df = load_table(spark, data_dir, "score_listings")
    return columns.stack(
        score_df, columns.numbers(score_df, NUMBER_COLUMNS).values(), [KEY]
    ).selectExpr(
        KEY,
        f"{sql.array(NUMBER_COLUMNS)}[slot] AS column_name",
        f"{population_scaler.stacked_expression()} AS z_population",
        f"{sample_scaler.stacked_expression()} AS z_sample",
    )


def replace_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace numeric values more than three standard deviations from the mean with the median."""
    train_df = load_table(spark, data_dir, "train_listings")
    numeric_df = columns.select_columns(train_df, [KEY, *NUMBER_COLUMNS])
    replacer = OutlierReplacer.fit(numeric_df, NUMBER_COLUMNS)
    return replacer.transform(
        numeric_df.withColumn("n_replaced", replacer.outliers_per_row())
    )


def _load_score_listings(
    spark: SparkSession, data_dir: str, column_names: list[str]
) -> DataFrame:
    return columns.select_columns(
        load_table(spark, data_dir, "score_listings"), [KEY, *column_names]
    )
