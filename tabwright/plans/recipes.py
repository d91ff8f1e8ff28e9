"""The three feature preparation recipes for listings, ordered from most to fewest features."""

from __future__ import annotations

from tabwright.models.recipe import Recipe
from tabwright.models.rules import MEDIAN, MODE, Flag, MultiHot, Number, OneHot, Rule
from tabwright.sources.listings import (
    KEY,
    LISTING_SCHEMA,
    NUMBER_COLUMNS,
    REVIEW_SCORES,
)

# Snapshot date of the listings. Host tenure is calculated as of this date.
AS_OF = "2023-07-01"

# Scores for the ordinal categories, and weights for the bathroom types.
RESPONSE_TIME = {
    "scores": {
        "within an hour": 4,
        "within a few hours": 3,
        "within a day": 2,
        "a few days or more": 1,
    },
    "unknown": 2.5,
}
ROOM_TYPE = {
    "scores": {
        "Entire home/apt": 3,
        "Private room": 2,
        "Hotel room": 2,
        "Shared room": 1,
    },
    "unknown": 2,
    "blank": 0.5,
}
BATHROOMS = {"weights": {"shared": 1, "private": 2}, "default": 1.5, "blank": 1.5}

VERIFICATIONS = MultiHot(
    "host_verifications", "host_verification", first=3, match="substring"
)

_AMENITY_COUNT = Number("amenities", parse="list_length")

# Aggregates of the length-of-stay limits over the next twelve months.
_CALENDAR_LIMITS = [
    "minimum_minimum_nights",
    "maximum_minimum_nights",
    "minimum_maximum_nights",
    "maximum_maximum_nights",
    "minimum_nights_avg_ntm",
    "maximum_nights_avg_ntm",
]

# Columns where the scored recipe treats a missing value as "none" and imputes zero.
_ZERO_FILL_COLUMNS = [
    "bedrooms",
    "beds",
    *(column for column in NUMBER_COLUMNS if column.startswith("minimum_")),
    "calculated_host_listings_count",
    "reviews_per_month",
]

# Columns of the scored recipe that the compact recipe excludes.
_COMPACT_EXCLUDED_COLUMNS = [
    "host_since",
    "host_is_superhost",
    "host_verifications",
    "host_has_profile_pic",
    "host_identity_verified",
    "latitude",
    "longitude",
    "maximum_nights",
    *_CALENDAR_LIMITS,
    "availability_60",
    "availability_90",
]


def onehot(as_of: str = AS_OF) -> Recipe:
    """Build the recipe with indicator features for room types and verifications.

    Only some columns are imputed, so the output can contain nulls.
    """
    fills = dict.fromkeys(["bedrooms", "beds", *_CALENDAR_LIMITS], MEDIAN)
    fills |= dict.fromkeys([*REVIEW_SCORES, "reviews_per_month"], 0.0)
    return _build_listing_recipe(
        *(Number(column, fills.get(column)) for column in NUMBER_COLUMNS),
        Number("host_since", parse="days_since_text", options={"as_of": as_of}),
        _AMENITY_COUNT,
        Flag("host_is_superhost", MODE),
        Flag("host_has_profile_pic"),
        Flag("host_identity_verified"),
        Flag("instant_bookable"),
        OneHot("room_type"),
        VERIFICATIONS,
    )


def scored(as_of: str = AS_OF) -> Recipe:
    """Build the recipe with response time and bathroom scores, plus the host rates.

    All missing values are imputed.
    """
    return _build_listing_recipe(
        *(
            Number(
                column,
                fill=0.0 if column in _ZERO_FILL_COLUMNS else MEDIAN,
                fallback=0.0 if column in REVIEW_SCORES else None,
            )
            for column in NUMBER_COLUMNS
        ),
        Number("host_since", 0.5, parse="days_since_text", options={"as_of": as_of}),
        Number("host_response_rate", MEDIAN, parse="percent"),
        Number("host_acceptance_rate", MEDIAN, parse="percent"),
        _score("host_response_time", "ordinal_score", RESPONSE_TIME),
        _score("bathrooms_text", "quantity_score", BATHROOMS),
        _AMENITY_COUNT,
        Flag("host_is_superhost", MODE),
        Flag("host_has_profile_pic", MODE),
        Flag("host_identity_verified", "f"),
        Flag("instant_bookable", MODE),
        VERIFICATIONS,
    )


def compact(as_of: str = AS_OF) -> Recipe:
    """Build a subset of the scored recipe with a fixed 29 features, independent of the data."""
    excluded_columns = [*_COMPACT_EXCLUDED_COLUMNS, "instant_bookable"]
    return _build_listing_recipe(
        *(rule for rule in scored(as_of).rules if rule.column not in excluded_columns),
        Flag("instant_bookable", MODE, otherwise="zero"),
    )


def _score(column: str, parser: str, options: dict) -> Number:
    return Number(column, parse=parser, options=options, rename=f"{column}_score")


def _build_listing_recipe(*rules: Rule) -> Recipe:
    """Build a recipe with the rules sorted in schema order and the score features last."""

    def sort_key(rule: Rule) -> tuple[bool, int]:
        return rule.name.endswith("_score"), LISTING_SCHEMA.names.index(rule.column)

    return Recipe(KEY, sorted(rules, key=sort_key))


BUILDERS = {"onehot": onehot, "scored": scored, "compact": compact}
ONEHOT = onehot()
SCORED = scored()
COMPACT = compact()
