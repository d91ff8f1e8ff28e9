"""Classifier training on raw labelled rows: preprocessing, optional PCA and logistic regression."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict, dataclass, replace
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabwright.functions import predict_class
from tabwright.models.kernels import ModelView
from tabwright.models.linear import LinearModel, NoTrainingRowsError
from tabwright.models.logistic import Newton, Solution, Solver
from tabwright.models.matrix import FeatureMatrix
from tabwright.models.pca import Reduction
from tabwright.models.recipe import EncodingResult, Encoder, Preparation, Recipe
from tabwright.operators.columns import require_columns
from tabwright.operators.scaling import Scaler
from tabwright.operators.splits import Holdout, KFold
from tabwright.runtime import run_concurrently, get_scratch_root

SPLIT_COL = "_part"


class SingleClassError(ValueError):
    """The training rows are all of one class, so the objective has no minimum."""


def require_trainable(encoded: EncodingResult, solver: Solver) -> None:
    """Raise an error if the solver cannot fit a logistic model to the encoded rows."""
    complete = encoded.summary.complete
    label = encoded.summary.label
    if not complete.count:
        raise NoTrainingRowsError(
            f"there is no complete row to fit: {encoded.report()}"
        )
    # For labels in [0, 1], the variance equals mean * (1 - mean) only if every label is 0 or 1.
    is_binary = np.isclose(
        label.variance, label.mean * (1 - label.mean), rtol=1e-9, atol=1e-14
    )
    if not (is_binary and label.minimum >= 0 and label.maximum <= 1):
        raise ValueError("every label must be 0 or 1")
    if isinstance(solver, Newton) and not complete.label_variance:
        raise SingleClassError(f"only class {complete.label_mean:.0f} is present")


@dataclass(frozen=True)
class Classifier:
    """Fitted preprocessing and a logistic model that score raw rows in a single projection.

    Dimensionality reduction needs no separate step, because its loadings are multiplied into the
    weights. Only the scaling differs: a ``reduced`` model uses sample z-scores computed over the
    complete rows.
    """

    preparation: Preparation
    model: LinearModel
    reduced: bool = False

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        recipe: Recipe,
        label: str,
        solver: Solver,
        reduction: Reduction | None = None,
    ) -> Classifier:
        """Fit the recipe and model on ``df``. The model skips rows with a null encoded feature."""
        with TrainingSet.prepare(df, recipe, label) as training_set:
            return training_set.fit(solver, reduction)[0]

    def predict_proba(
        self, df: DataFrame, name: str = "probability", keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return the key, ``keep`` columns and class 1 probability (null if a feature is null)."""
        return self.preparation.predict(df, {name: self.model}, keep)

    def predict(
        self, df: DataFrame, threshold: float = 0.5, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return :meth:`predict_proba` plus ``predicted``: 1 if strictly above the threshold."""
        scored = self.predict_proba(df, keep=keep)
        return scored.withColumn(
            "predicted", predict_class(col("probability"), threshold)
        )

    def adapted_to(self, encoded: EncodingResult) -> Classifier:
        """Return a copy with the same weights that imputes and scales by ``encoded`` statistics."""
        if self.reduced:
            scaler = Scaler.standard(encoded.summary.complete.moments(), ddof=1)
        else:
            scaler = encoded.scaler()
        return replace(self, preparation=Preparation(encoded.encoder, scaler))

    def to_dict(self) -> dict[str, Any]:
        """Serialise everything needed for scoring to a JSON-compatible dict."""
        return {
            "preparation": self.preparation.to_dict(),
            "model": asdict(self.model),
            "reduced": self.reduced,
        }

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> Classifier:
        """Deserialise the output of :meth:`to_dict`."""
        preparation = Preparation.from_dict(data["preparation"])
        return cls(preparation, LinearModel(**data["model"]), data["reduced"])


@dataclass(frozen=True)
class TrainingSet(EncodingResult):
    """Encoded labelled rows, cached so that any number of models can be fitted to them.

    The cache holds unscaled features. Scaling and reduction happen inside each pass, so the raw
    text is parsed just once.
    """

    matrix: FeatureMatrix
    parts: Holdout | KFold | None

    @classmethod
    @contextmanager
    def prepare(
        cls,
        df: DataFrame,
        recipe: Recipe,
        label: str,
        split: Callable[[DataFrame, str], Holdout | KFold] | None = None,
    ) -> Iterator[TrainingSet]:
        """Fit the recipe on ``df`` and cache the encoded rows, split by ``split(df, key)``."""
        require_columns(df, [*recipe.inputs, label])
        get_scratch_root(df.sparkSession)
        encoder, splits = run_concurrently(
            df.sparkSession,
            lambda: recipe.learn(df),
            lambda: split and split(df, recipe.key),
        )
        with cls.encode(df, encoder, label, splits) as training_set:
            yield training_set

    @classmethod
    def encode(
        cls,
        df: DataFrame,
        encoder: Encoder,
        label: str,
        splits: Holdout | KFold | None = None,
    ) -> AbstractContextManager[TrainingSet]:
        """Encode ``df`` with an already fitted encoder and cache the result."""
        return cls.hold(encoder.compact(df, keep=[label]), encoder, label, splits)

    @classmethod
    @contextmanager
    def hold(
        cls,
        encoded_df: DataFrame,
        encoder: Encoder,
        label: str,
        splits: Holdout | KFold | None = None,
    ) -> Iterator[TrainingSet]:
        """Cache rows that the encoder has already transformed."""
        columns = encoder.columns
        if splits is None:
            cache_context = FeatureMatrix.cache(encoded_df, columns, label)
        else:
            cache_context = FeatureMatrix.cache(
                splits.assign(encoded_df, SPLIT_COL),
                columns,
                label,
                SPLIT_COL,
                splits.key,
            )
        with cache_context as matrix:
            yield cls(encoder, matrix.summarize([ModelView()])[0], matrix, splits)

    def fit(
        self, solver: Solver, reduction: Reduction | None = None
    ) -> tuple[Classifier, Solution]:
        """Fit a classifier on all complete rows and return it with the solver's diagnostics."""
        require_trainable(self, solver)
        projection = self.projection(reduction)
        (solution,) = solver.solve(self.matrix, [projection.view(ModelView())])
        weights = (projection.loadings @ solution.weights[1:]).tolist()
        model = LinearModel(
            dict(zip(self.encoder.columns, weights, strict=True)),
            float(solution.weights[0]),
            "logistic",
        )
        preparation = Preparation(self.encoder, projection.scaler)
        return Classifier(preparation, model, reduction is not None), solution
