"""Standalone plans that parse numbers, dates and lists from the listings' text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tabwright import functions
from tabwright.operators import columns
from tabwright.operators.scaling import minmax_scale
from tabwright.plans.recipes import AS_OF, BATHROOMS, RESPONSE_TIME, ROOM_TYPE
from tabwright.sources.listings import KEY, load_table


def parse_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the host response and acceptance rates into numbers."""
    rate_columns = ["host_response_rate", "host_acceptance_rate"]
    return load_table(spark, data_dir, "train_listings").select(
        KEY,
        *[
            functions.parse_percent(col(column)).alias(column)
            for column in rate_columns
        ],
    )


def quantity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bathroom score and its factors: the bath count and a shared/private weight."""
    text = col("bathrooms_text")
    return load_table(spark, data_dir, "train_listings").select(
        KEY,
        functions.is_blank(text).alias("is_blank"),
        functions.first_number(text).alias("quantity"),
        functions.keyword_weight(
            text, BATHROOMS["weights"], BATHROOMS["default"]
        ).alias("weight"),
        functions.quantity_score(text, **BATHROOMS).alias("bathrooms_text_score"),
    )


def ordinal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode response time and room type as ordinal scores."""
    scales = {"host_response_time": RESPONSE_TIME, "room_type": ROOM_TYPE}
    scores = [
        functions.ordinal_score(col(column), **scale).alias(f"{column}_score")
        for column, scale in scales.items()
    ]
    return load_table(spark, data_dir, "train_listings").select(KEY, *scores)


def host_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return host tenure in days, plus a min-max scaled copy with nulls imputed as 0.5 days."""
    tenure = (
        load_table(spark, data_dir, "train_listings")
        .select(KEY, functions.parse_date(col("host_since")).alias("since_date"))
        .withColumn("tenure_days", functions.days_since(col("since_date"), AS_OF))
        .withColumn("tenure_scaled", coalesce("tenure_days", lit(0.5)))
    )
    return minmax_scale(tenure, ["tenure_scaled"])


def parse_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse amenities and verifications into arrays and count their elements."""
    parsed_df = load_table(spark, data_dir, "train_listings").select(
        KEY,
        functions.parse_list(col("amenities")).alias("amenity_list"),
        functions.parse_list(col("host_verifications")).alias("verification_list"),
    )
    return parsed_df.selectExpr(
        KEY,
        "amenity_list",
        "coalesce(array_size(amenity_list), 0) AS amenity_count",
        "verification_list",
        "coalesce(array_size(verification_list), 0) AS verification_count",
    )


def explode_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the amenities into one row per listing and amenity."""
    listings = load_table(spark, data_dir, "train_listings")
    return columns.explode_list(listings, "amenities", keep=[KEY], item="amenity")
