"""First and second moments of a feature table: sufficient statistics for PCA and least squares."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np

from tabwright.operators.moments import Moments
from tabwright.operators.scaling import Scaler


@dataclass(frozen=True, eq=False)
class Comoments:
    """Means and population covariances over the ``count`` rows with no missing values.

    Variances and covariances involving a constant variable are exactly 0.
    """

    columns: Sequence[str]
    count: int
    means: np.ndarray
    covariance: np.ndarray
    label_mean: float
    label_variance: float
    label_covariance: np.ndarray

    @classmethod
    def of_joint(
        cls,
        columns: Sequence[str],
        count: int,
        means: np.ndarray,
        covariance: np.ndarray,
        non_constant: np.ndarray,
    ) -> Comoments:
        """Build from joint feature and label statistics, where the label is the last variable."""
        covariance = np.where(np.outer(non_constant, non_constant), covariance, 0.0)
        return cls(
            columns=columns,
            count=int(count),
            means=means[:-1],
            covariance=covariance[:-1, :-1],
            label_mean=float(means[-1]),
            label_variance=float(covariance[-1, -1]),
            label_covariance=covariance[-1, :-1],
        )

    def moments(self) -> dict[str, Moments]:
        """Return each column's count, mean and variance over the complete rows."""
        if not self.count:
            return dict.fromkeys(self.columns, Moments(0))
        column_stats = zip(
            self.means.tolist(), self.covariance.diagonal().tolist(), strict=True
        )
        return {
            column: Moments(self.count, mean, variance)
            for column, (mean, variance) in zip(self.columns, column_stats, strict=True)
        }

    def scaled(self, scaler: Scaler) -> Comoments:
        """Return the statistics of the columns after applying ``scaler``."""
        centers, factors = scaler.vectors()
        return replace(
            self,
            means=(self.means - centers) * factors,
            covariance=self.covariance * np.outer(factors, factors),
            label_covariance=self.label_covariance * factors,
        )

    def correlation(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN where either column is constant."""
        variances = self.covariance.diagonal()
        return covariance_to_correlation(
            self.covariance, np.outer(variances, variances)
        )

    def label_correlation(self) -> np.ndarray:
        """Return each column's Pearson correlation with the label, or NaN if either is constant."""
        return covariance_to_correlation(
            self.label_covariance, self.covariance.diagonal() * self.label_variance
        )


@dataclass(frozen=True)
class Summary:
    """A table's row count, per-column moments of non-missing values and complete-row comoments."""

    rows: int
    available: Mapping[str, Moments]
    label: Moments
    complete: Comoments

    @classmethod
    def of_description(cls, columns: Sequence[str], description: tuple) -> Summary:
        """Build a summary from the output of :func:`tabwright.models.kernels.describe`."""
        n_rows, column_stats, (count, means, scatter, mins, maxs) = description
        *features, label = map(
            _build_moments, *(stat.tolist() for stat in column_stats)
        )
        means = np.where(mins == maxs, mins, means)
        complete = Comoments.of_joint(
            columns, count, means, scatter / max(count, 1), mins < maxs
        )
        return cls(n_rows, dict(zip(columns, features, strict=True)), label, complete)

    @property
    def gaps(self) -> dict[str, int]:
        """Missing-value counts by column, omitting columns with none."""
        missing = {
            column: self.rows - moments.count
            for column, moments in self.available.items()
        }
        return {column: count for column, count in missing.items() if count}


def covariance_to_correlation(
    covariance: np.ndarray, variance_product: np.ndarray
) -> np.ndarray:
    """Convert covariances to correlations, given the product of each pair's variances."""
    scale = np.sqrt(np.where(variance_product > 0, variance_product, np.nan))
    return np.clip(covariance / scale, -1, 1)


def _build_moments(
    count: int, mean: float, scatter: float, low: float, high: float
) -> Moments:
    if not count:
        return Moments(0)
    if low == high:
        return Moments(count, low, 0.0, low, high)
    return Moments(count, mean, scatter / count, low, high)
