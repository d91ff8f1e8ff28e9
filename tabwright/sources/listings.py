"""Schemas, paths and readers for the rental listing tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tabwright.sources.raw_csv import RecordFormat
from tabwright.sources.tables import read_table

KEY = "id"
LABEL = "expensive"

_ID = LongType()
_NUMBER = DoubleType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


LISTING_SCHEMA = _build_schema(
    id=_ID,
    host_id=_ID,
    host_since=_TEXT,
    host_response_time=_TEXT,
    host_response_rate=_TEXT,
    host_acceptance_rate=_TEXT,
    host_is_superhost=_TEXT,
    host_listings_count=_NUMBER,
    host_total_listings_count=_NUMBER,
    host_verifications=_TEXT,
    host_has_profile_pic=_TEXT,
    host_identity_verified=_TEXT,
    latitude=_NUMBER,
    longitude=_NUMBER,
    property_type=_TEXT,
    room_type=_TEXT,
    accommodates=_NUMBER,
    bathrooms_text=_TEXT,
    bedrooms=_NUMBER,
    beds=_NUMBER,
    amenities=_TEXT,
    minimum_nights=_NUMBER,
    maximum_nights=_NUMBER,
    minimum_minimum_nights=_NUMBER,
    maximum_minimum_nights=_NUMBER,
    minimum_maximum_nights=_NUMBER,
    maximum_maximum_nights=_NUMBER,
    minimum_nights_avg_ntm=_NUMBER,
    maximum_nights_avg_ntm=_NUMBER,
    has_availability=_TEXT,
    availability_30=_NUMBER,
    availability_60=_NUMBER,
    availability_90=_NUMBER,
    availability_365=_NUMBER,
    number_of_reviews=_NUMBER,
    number_of_reviews_ltm=_NUMBER,
    number_of_reviews_l30d=_NUMBER,
    first_review=_TEXT,
    last_review=_TEXT,
    review_scores_rating=_NUMBER,
    review_scores_accuracy=_NUMBER,
    review_scores_cleanliness=_NUMBER,
    review_scores_checkin=_NUMBER,
    review_scores_communication=_NUMBER,
    review_scores_location=_NUMBER,
    review_scores_value=_NUMBER,
    license=_TEXT,
    instant_bookable=_TEXT,
    calculated_host_listings_count=_NUMBER,
    calculated_host_listings_count_entire_homes=_NUMBER,
    calculated_host_listings_count_private_rooms=_NUMBER,
    calculated_host_listings_count_shared_rooms=_NUMBER,
    reviews_per_month=_NUMBER,
)
LABELLED_LISTING_SCHEMA = StructType(
    [*LISTING_SCHEMA, StructField(LABEL, IntegerType())]
)
FEED_EVENT_SCHEMA = StructType(
    [*_build_schema(event_id=_ID, scraped_at=_TIME, received_at=_TIME), *LISTING_SCHEMA]
)
RUN_PREDICTION_SCHEMA = _build_schema(
    id=_ID, expensive=_NUMBER, run_name=_TEXT, scored_at=_TIME
)
MODEL_TERM_SCHEMA = _build_schema(
    model_name=_TEXT, kind=_TEXT, term=_TEXT, weight=_NUMBER, fill_value=_NUMBER
)
CSV_LINE_SCHEMA = _build_schema(
    line_id=_ID, file_name=_TEXT, line_no=IntegerType(), line_text=_TEXT
)

# Sort key for a listing's feed events. The event with the greatest key is the latest version.
FEED_VERSION_COLUMNS = ["scraped_at", "event_id"]

NUMBER_COLUMNS = [field.name for field in LISTING_SCHEMA if field.dataType == _NUMBER]
TEXT_COLUMNS = [field.name for field in LISTING_SCHEMA if field.dataType == _TEXT]
REVIEW_SCORES = [
    column for column in NUMBER_COLUMNS if column.startswith("review_scores_")
]

# Columns that some exporters add to their files.
EXTRA_EXPORT_COLUMNS = ["description", "postcode", "floor", "district_group"]

TRAINING_CSV = RecordFormat(LABELLED_LISTING_SCHEMA, KEY, LABEL)
SCORING_CSV = RecordFormat(LISTING_SCHEMA, KEY)

TABLE_SCHEMAS = {
    "train_listings": LABELLED_LISTING_SCHEMA,
    "score_listings": LISTING_SCHEMA,
    "listing_feed": FEED_EVENT_SCHEMA,
    "run_predictions": RUN_PREDICTION_SCHEMA,
    "model_terms": MODEL_TERM_SCHEMA,
    "train_csv_lines": CSV_LINE_SCHEMA,
    "score_csv_lines": CSV_LINE_SCHEMA,
    "train_export_lines": CSV_LINE_SCHEMA,
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the data directory using its schema in ``TABLE_SCHEMAS``."""
    return read_table(spark, table_path(data_dir, table), TABLE_SCHEMAS[table])


def listing_schema(columns: Iterable[str]) -> StructType:
    """Return the declared schema for the given listing columns."""
    return StructType([LABELLED_LISTING_SCHEMA[column] for column in columns])


def read_listings(spark: SparkSession, path: str, columns: Iterable[str]) -> DataFrame:
    """Read the given listing columns with their declared types. Other columns are not required."""
    return read_table(spark, path, listing_schema(columns))
