"""Stateless column expressions. All of them run in the JVM and none raises on dirty input."""

from tabwright.functions.dates import days_since, parse_date
from tabwright.functions.lists import has_token, list_length, parse_list
from tabwright.functions.numeric import (
    clip,
    finite,
    linear_score,
    nan_to_null,
    predict_class,
    safe_log,
    sigmoid,
)
from tabwright.functions.text import (
    first_number,
    is_blank,
    keyword_weight,
    ordinal_score,
    parse_percent,
    quantity_score,
)

__all__ = [
    "clip",
    "days_since",
    "finite",
    "first_number",
    "has_token",
    "is_blank",
    "keyword_weight",
    "linear_score",
    "list_length",
    "nan_to_null",
    "ordinal_score",
    "parse_date",
    "parse_list",
    "parse_percent",
    "predict_class",
    "quantity_score",
    "safe_log",
    "sigmoid",
]
