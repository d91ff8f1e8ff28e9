"""Linear models and principal components, each bundled with its fitted preprocessing."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabwright.functions import sql
from tabwright.models.compact import build_feature_array_sql
from tabwright.models.linear import LinearModel, NoTrainingRowsError
from tabwright.models.pca import PrincipalComponents
from tabwright.models.recipe import Encoder, Preparation, Recipe
from tabwright.models.summary import Comoments
from tabwright.operators.columns import require_columns
from tabwright.operators.scaling import Scaler

LinearFit = Callable[[Comoments], LinearModel]


@dataclass(frozen=True)
class Regressor:
    """Named linear models that share standardised features and predict from raw rows."""

    preparation: Preparation
    models: Mapping[str, LinearModel]

    @classmethod
    def fit(
        cls, df: DataFrame, recipe: Recipe, label: str, fit_fns: Mapping[str, LinearFit]
    ) -> Regressor:
        """Fit all models from a single summary of the rows with no null encoded features."""
        require_columns(df, [*recipe.inputs, label])
        encoded = recipe.learn(df).summarize(df, label)
        preparation = Preparation(encoded.encoder, encoded.scaler())
        comoments = encoded.summary.complete.scaled(preparation.scaler)
        return cls(
            preparation, {name: fit_fn(comoments) for name, fit_fn in fit_fns.items()}
        )

    def predict(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the key, the ``keep`` columns and one ``<name>_prediction`` column per model.

        Predictions are null if any feature is null.
        """
        models_by_column = {
            f"{name}_prediction": model for name, model in self.models.items()
        }
        return self.preparation.predict(df, models_by_column, keep)

    def to_dict(self) -> dict[str, Any]:
        """Serialise everything needed for prediction to a JSON-compatible dict."""
        models = {name: asdict(model) for name, model in self.models.items()}
        return {"preparation": self.preparation.to_dict(), "models": models}

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> Regressor:
        """Deserialise the output of :meth:`to_dict`."""
        models = {name: LinearModel(**model) for name, model in data["models"].items()}
        return cls(Preparation.from_dict(data["preparation"]), models)


@dataclass(frozen=True)
class Reducer:
    """Projects raw rows onto the principal components of a recipe's features."""

    encoder: Encoder
    components: PrincipalComponents

    @classmethod
    def fit(cls, df: DataFrame, recipe: Recipe, k: int) -> Reducer:
        """Fit the top ``k`` principal components on the rows with no null encoded features."""
        encoded = recipe.learn(df).summarize(df)
        if not encoded.summary.complete.count:
            raise NoTrainingRowsError(
                f"there is no complete row to fit: {encoded.report()}"
            )
        names = list(encoded.encoder.names.values())
        components = PrincipalComponents.of_correlation(
            encoded.summary.complete, k, names
        )
        return cls(encoded.encoder, components)

    def adapted_to(self, df: DataFrame) -> Reducer:
        """Return a copy with the same components that imputes and scales by ``df`` statistics."""
        encoded = self.encoder.relearn(df).summarize(df)
        scaler = Scaler.standard(encoded.summary.complete.moments(), ddof=1)
        return Reducer(encoded.encoder, replace(self.components, scaler=scaler))

    def transform(
        self, df: DataFrame, name: str = "scores", keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return the key, the ``keep`` columns and an array of component scores.

        Scores are null if any feature is null.
        """
        features = self.encoder.compact(df, keep)
        scores = self.components.scores(
            expr(build_feature_array_sql(features, self.encoder.columns))
        )
        return features.select(
            *map(sql.name, [self.encoder.recipe.key, *keep]), scores.alias(name)
        )

    def to_dict(self) -> dict[str, Any]:
        """Serialise everything needed by :meth:`transform` to a JSON-compatible dict."""
        preparation = Preparation(self.encoder, self.components.scaler)
        return {
            "preparation": preparation.to_dict(),
            "components": self.components.to_dict(),
        }

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> Reducer:
        """Deserialise the output of :meth:`to_dict`."""
        encoder = Preparation.from_dict(data["preparation"]).encoder
        return cls(encoder, PrincipalComponents.from_dict(data["components"]))
