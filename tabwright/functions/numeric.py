"""Numeric column expressions. All of them propagate nulls."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import exp, expr, lit, log, nanvl, when

from tabwright.functions import sql


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any other number."""
    return nanvl(value, lit(None))


def finite(value: Column) -> Column:
    """Cast to double, returning null for NaN, infinite or non-numeric values."""
    number = value.try_cast("double")
    # Infinity minus itself is NaN. Unlike a conditional, this lets Spark evaluate the value once.
    return nan_to_null(number + (number - number))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip the value to the range ``[low, high]``."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def sigmoid(margin: Column) -> Column:
    """Apply the logistic function. Extreme margins saturate to 0 or 1."""
    return 1.0 / (1.0 + exp(-margin))


def safe_log(value: Column) -> Column:
    """Return the natural logarithm, or 0 when the value is 0."""
    return when(value == 0, 0.0).otherwise(log(value))


def predict_class(probability: Column, threshold: float = 0.5) -> Column:
    """Return 1 if the probability is strictly above the threshold, otherwise 0."""
    return (probability > threshold).cast("int")


def linear_score(weights: Mapping[str, float], bias: float = 0.0) -> Column:
    """Return the weighted sum of the named columns, plus the bias."""
    columns = [sql.name(column) for column in weights]
    return expr(sql.weighted_sum(columns, list(weights.values()), bias))
