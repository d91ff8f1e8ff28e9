"""Principal component analysis (PCA) from a covariance matrix computed in one scan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tabwright.functions import sql
from tabwright.models.kernels import ModelView
from tabwright.models.matrix import summarize
from tabwright.models.selection import top_k_indices, f_statistic
from tabwright.models.summary import Comoments, covariance_to_correlation
from tabwright.operators.columns import require_columns, with_expressions
from tabwright.operators.scaling import Scaler

# A component of standardised features with variance below this is constant up to numerical noise.
NEGLIGIBLE_VARIANCE = 1e-9

# Loadings whose magnitudes are within this tolerance are tied when choosing a component's sign.
_LOADING_TIE_TOLERANCE = 1e-10


@dataclass(frozen=True, eq=False)
class Projection:
    """A linear projection of scaled columns. ``loadings`` has one column per output."""

    scaler: Scaler
    loadings: np.ndarray

    @classmethod
    def only_scaling(cls, scaler: Scaler) -> Projection:
        """Create a projection that only scales the columns, using identity loadings."""
        return Projection(scaler, np.eye(len(scaler.columns)))

    def view(self, base_view: ModelView) -> ModelView:
        """Return a copy of ``base_view`` that uses this projection to compute the model inputs."""
        centers, scale_factors = self.scaler.vectors()
        return base_view._replace(
            center=centers, basis=scale_factors[:, None] * self.loadings
        )

    def scores(self, inputs: Column) -> Column:
        """Project an array of unscaled inputs to an output array, all null if any input is null.

        This runs one matrix product per batch, so prefer it to :meth:`transform` for many outputs.
        """
        _, _, _, centers, basis, _ = self.view(ModelView())
        if None in self.scaler.spreads.values():
            centers = centers * np.nan

        @arrow_udf("array<double>")
        def project(rows: pa.Array) -> pa.Array:
            values = (
                rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(centers))
            )
            # Unlike BLAS, einsum uses the same summation order regardless of a row's batch position.
            outputs = np.einsum("ri,io->ro", values - centers, basis).ravel()
            offsets = np.arange(len(rows) + 1) * basis.shape[1]
            return pa.ListArray.from_arrays(
                offsets, pa.array(outputs, from_pandas=True)
            )

        return project(inputs)

    def transform(self, df: DataFrame, prefix: str = "pc") -> DataFrame:
        """Add output columns ``<prefix>1``, ``<prefix>2``, etc., all null if any input is null."""
        require_columns(df, self.scaler.columns)
        scaled_exprs = {
            f"_scaled{index}": self.scaler.expression(column)
            for index, column in enumerate(self.scaler.columns)
        }
        output_exprs = {
            f"{prefix}{index}": sql.weighted_sum(list(scaled_exprs), loading)
            for index, loading in enumerate(self.loadings.T, start=1)
        }
        return with_expressions(df, scaled_exprs).selectExpr(
            *map(sql.name, df.columns),
            *[f"{expr} AS {sql.name(name)}" for name, expr in output_exprs.items()],
        )


@dataclass(frozen=True, eq=False)
class PrincipalComponents(Projection):
    """Unit eigenvectors by descending eigenvalue, each with its largest-magnitude entry positive.

    The eigenvalues are the components' sample variances.
    """

    eigenvalues: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        k: int | None = None,
        standardize: bool = True,
    ) -> PrincipalComponents:
        """Fit the top ``k`` components on the complete rows, or all components if there are fewer.

        Columns are converted to sample z-scores first, or only centred if ``standardize=False``.
        """
        comoments = summarize(df, columns).complete
        if standardize:
            return cls.of_correlation(comoments, k)
        return cls.of_covariance(comoments, k, Scaler({}, {}).leaving(columns))

    @classmethod
    def of_correlation(
        cls,
        comoments: Comoments,
        k: int | None = None,
        tie_order: Sequence[Any] | None = None,
    ) -> PrincipalComponents:
        """Compute the components of the sample z-scores. Constant columns have a z-score of 0."""
        return cls.of_covariance(
            comoments, k, Scaler.standard(comoments.moments(), 1), tie_order
        )

    @classmethod
    def of_covariance(
        cls,
        comoments: Comoments,
        k: int | None,
        base_scaler: Scaler,
        tie_order: Sequence[Any] | None = None,
    ) -> PrincipalComponents:
        """Compute the components of the centred columns, scaled by ``base_scaler.spreads``.

        If several loadings tie for the largest magnitude, the one with the lowest ``tie_order``
        value (by default, the first) determines the sign.
        """
        if k is not None and k < 1:
            raise ValueError("there must be at least one component")
        means = dict(zip(comoments.columns, comoments.means.tolist(), strict=True))
        scaler = Scaler(means, base_scaler.spreads)
        bessel_correction = comoments.count / max(comoments.count - 1, 1)
        eigenvalues, eigenvectors = np.linalg.eigh(
            comoments.scaled(scaler).covariance * bessel_correction
        )
        eigenvalues, eigenvectors = eigenvalues[::-1][:k], eigenvectors[:, ::-1][:, :k]
        tie_order = range(len(eigenvectors)) if tie_order is None else tie_order
        signs = [_get_dominant_sign(vector, tie_order) for vector in eigenvectors.T]
        return cls(scaler, eigenvectors * signs + 0.0, np.maximum(eigenvalues, 0))

    @property
    def variances(self) -> np.ndarray:
        """The eigenvalues, with negligible values set to 0."""
        return np.where(self.eigenvalues < NEGLIGIBLE_VARIANCE, 0.0, self.eigenvalues)

    def most_related(self, comoments: Comoments, k: int) -> PrincipalComponents:
        """Select the ``k`` components with the highest F-statistics on the training rows."""
        correlation = covariance_to_correlation(
            comoments.scaled(self.scaler).label_covariance @ self.loadings,
            self.variances * comoments.label_variance,
        )
        top_indices = top_k_indices(f_statistic(correlation, comoments.count), k)
        return replace(
            self,
            loadings=self.loadings[:, top_indices],
            eigenvalues=self.eigenvalues[top_indices],
        )

    def to_dict(self) -> dict[str, Any]:
        """Return the scaler, loadings and eigenvalues as a JSON-serialisable dict."""
        return {
            "scaler": asdict(self.scaler),
            "loadings": self.loadings.tolist(),
            "eigenvalues": self.eigenvalues.tolist(),
        }

    @classmethod
    def from_dict(cls, data: dict[str, Any]) -> PrincipalComponents:
        """Restore the components from the output of :meth:`to_dict`."""
        arrays = np.array(data["loadings"]), np.array(data["eigenvalues"])
        return cls(Scaler(**data["scaler"]), *arrays)


@dataclass(frozen=True)
class Reduction:
    """PCA to ``components`` dimensions, optionally selecting the top ``keep`` by F-statistic."""

    components: int
    keep: int | None = None

    def fit(self, comoments: Comoments) -> PrincipalComponents:
        """Fit the components from precomputed statistics."""
        pca = PrincipalComponents.of_correlation(comoments, self.components)
        return pca if self.keep is None else pca.most_related(comoments, self.keep)


def _get_dominant_sign(vector: np.ndarray, tie_order: Sequence[Any]) -> float:
    max_indices = np.flatnonzero(
        np.abs(vector) >= np.abs(vector).max() - _LOADING_TIE_TOLERANCE
    )
    return np.sign(vector[min(max_indices, key=lambda index: tie_order[index])])
