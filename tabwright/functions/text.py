"""Expressions that extract numeric features from free text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, when

from tabwright.functions.numeric import finite

BLANK_PATTERN = r"(?U)\A\s*+\z"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
INTEGER_PATTERN = r"[+-]?[0-9]++"


def is_blank(text: Column) -> Column:
    """Return true if the text is null, empty or only Unicode whitespace."""
    return text.isNull() | text.rlike(BLANK_PATTERN)


def parse_percent(text: Column) -> Column:
    """Parse a percentage such as ``95%`` without dividing by 100, returning null if invalid."""
    return finite(regexp_extract(text, rf"\A *+({DECIMAL_PATTERN}) *+%*+\z", 1))


def first_number(text: Column, default: float = 0.0) -> Column:
    """Extract the first unsigned number in the text, or return ``default`` if there is none."""
    digits = regexp_extract(text, r"[0-9]+(?:\.[0-9]+)?", 0)
    return when(text.rlike("[0-9]"), digits.cast("double")).otherwise(float(default))


def keyword_weight(
    text: Column, weights: Mapping[str, float], default: float
) -> Column:
    """Return the weight of the first keyword in ``weights`` found in the text (case-sensitive)."""
    cases = [
        when(text.contains(keyword), float(weight))
        for keyword, weight in weights.items()
    ]
    return coalesce(*cases, lit(float(default)))


def quantity_score(
    text: Column, weights: Mapping[str, float], default: float, blank: float
) -> Column:
    """Score text such as ``2 shared baths`` as its first number times its keyword weight."""
    score = first_number(text) * keyword_weight(text, weights, default)
    return when(is_blank(text), float(blank)).otherwise(score)


def ordinal_score(
    text: Column,
    scores: Mapping[str, float],
    unknown: float,
    blank: float | None = None,
) -> Column:
    """Look up a category's score, without trimming or case folding.

    Blank text maps to ``blank`` if provided, and to ``unknown`` otherwise.
    """
    cases = [when(text == level, float(score)) for level, score in scores.items()]
    if blank is not None:
        cases.append(when(is_blank(text), float(blank)))
    return coalesce(*cases, lit(float(unknown)))
