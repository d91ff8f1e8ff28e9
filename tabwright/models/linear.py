"""Linear model prediction and least-squares fitting from single-scan statistics."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tabwright.functions import clip, sigmoid, sql
from tabwright.models.summary import Comoments
from tabwright.operators.columns import require_columns
from tabwright.runtime import create_small_dataframe

INTERCEPT = "intercept"
TERMS_SCHEMA = "term string, weight double"

# Margins are clipped to this magnitude so that the sigmoid's exponential does not overflow.
MARGIN_LIMIT = 500.0

# A linear combination of z-scores with variance below this is treated as exact collinearity.
_COLLINEARITY_TOLERANCE = 1e-11


class DivergenceError(ArithmeticError):
    """Raised when gradient descent would diverge at the chosen learning rate."""


class NoTrainingRowsError(ValueError):
    """Raised when no row has both a complete set of features and a label."""


@dataclass(frozen=True)
class LinearModel:
    """A linear or logistic model with one weight per column and an optional intercept.

    Missing values are imputed from ``fills``. If there is no fill value, the prediction is null.
    """

    weights: Mapping[str, float]
    intercept: float | None = None
    kind: Literal["linear", "logistic"] = "linear"
    fills: Mapping[str, float] = field(default_factory=dict)

    def inputs(self) -> dict[str, str]:
        """Return the SQL expression for each column's imputed numeric value."""
        return {
            name: sql.fill_null(sql.number(name), self.fills.get(name))
            for name in self.weights
        }

    def margin(self) -> Column:
        """Return the weighted sum of a row's values plus the intercept."""
        values = list(self.inputs().values())
        weights = list(self.weights.values())
        return expr(sql.weighted_sum(values, weights, self.intercept or 0.0))

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column. For a logistic model, this is the probability of class 1."""
        require_columns(df, self.weights)
        margins_df = df.withColumn(output_col, self.margin())
        if self.kind == "linear":
            return margins_df
        return margins_df.withColumn(output_col, probability(col(sql.name(output_col))))

    def terms(self, aliases: Mapping[str, str] | None = None) -> dict[str, float]:
        """Return the weights and intercept keyed by term, renaming columns in ``aliases``."""
        term_weights = {
            (aliases or {}).get(column, column): w for column, w in self.weights.items()
        }
        return (
            term_weights
            if self.intercept is None
            else term_weights | {INTERCEPT: self.intercept}
        )

    def coefficients(
        self, spark: SparkSession, aliases: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Return the coefficients as a DataFrame with ``term`` and ``weight`` columns."""
        return create_small_dataframe(spark, self.terms(aliases).items(), TERMS_SCHEMA)


def probability(margin: Column) -> Column:
    """Convert a logistic model's margin to the probability of class 1."""
    return sigmoid(clip(margin, -MARGIN_LIMIT, MARGIN_LIMIT))


def least_squares(comoments: Comoments) -> LinearModel:
    """Fit least squares with an intercept, choosing the minimum-norm weights if not unique."""
    _require_rows(comoments)
    # Use the correlation matrix so that differences in scale are not mistaken for collinearity.
    stddevs = np.sqrt(comoments.covariance.diagonal())
    scales = np.where(stddevs > 0, stddevs, 1.0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        comoments.covariance / np.outer(scales, scales)
    )
    is_nonzero = eigenvalues > _COLLINEARITY_TOLERANCE
    basis = eigenvectors[:, is_nonzero] / scales[:, None]
    weights = basis @ (comoments.label_covariance @ basis / eigenvalues[is_nonzero])

    # Project out the null-space component, which does not affect predictions. Exclude columns that
    # are not collinear, because their scales could amplify numerical noise in the null vectors.
    null_vectors = eigenvectors[:, ~is_nonzero]
    is_collinear = np.square(null_vectors).sum(axis=1) > _COLLINEARITY_TOLERANCE**2
    null_basis, _ = np.linalg.qr(
        null_vectors[is_collinear] / scales[is_collinear, None]
    )
    weights[is_collinear] -= null_basis @ (weights[is_collinear] @ null_basis)
    return _build_linear_model(
        comoments, weights, comoments.label_mean - comoments.means @ weights
    )


def linear_descent(
    comoments: Comoments, rate: float = 0.01, steps: int = 5000
) -> LinearModel:
    """Fit by full-batch gradient descent on half the mean squared error, starting from zero.

    The gradient depends on the data only through its second moments, so no step rescans the rows.
    """
    _require_rows(comoments)
    means = np.append(comoments.means, 1.0)
    gram = np.pad(comoments.covariance, (0, 1)) + np.outer(means, means)
    cross_moments = (
        np.append(comoments.label_covariance, 0.0) + means * comoments.label_mean
    )
    max_eigenvalue = np.linalg.eigvalsh(gram)[-1]
    if max_eigenvalue > 2 / rate:
        raise DivergenceError(
            f"gradient descent diverges: the features' largest second moment is {max_eigenvalue:.6g}, "
            f"and a step of {rate} allows {2 / rate:.6g}; scale them or take smaller steps"
        )
    weights = np.zeros(len(means))
    for _ in range(steps):
        weights -= rate * (gram @ weights - cross_moments)
    return _build_linear_model(comoments, weights[:-1], weights[-1])


def _require_rows(comoments: Comoments) -> None:
    if not comoments.count:
        raise NoTrainingRowsError("there is no complete row to fit")


def _build_linear_model(
    comoments: Comoments, weights: np.ndarray, intercept: float
) -> LinearModel:
    weights_by_column = dict(zip(comoments.columns, weights.tolist(), strict=True))
    return LinearModel(weights_by_column, float(intercept))
