"""``pyspark.ml`` pipeline stages that wrap a recipe for use with any Spark ML estimator."""

from __future__ import annotations

import json

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from tabwright.functions import sql
from tabwright.models.recipe import Preparation, Recipe
from tabwright.runtime import tune_session


class RecipeEstimator(
    Estimator, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits a recipe. The resulting model adds its standardised features as one vector column."""

    recipeJson = Param(
        Params._dummy(), "recipeJson", "the recipe", TypeConverters.toString
    )

    def __init__(
        self, recipe: Recipe | None = None, outputCol: str = "features"
    ) -> None:
        super().__init__()
        self._set(outputCol=outputCol)
        if recipe is not None:
            self._set(recipeJson=json.dumps(recipe.to_dict()))

    def _fit(self, dataset: DataFrame) -> RecipeModel:
        tune_session(dataset.sparkSession)
        recipe = Recipe.from_dict(json.loads(self.getOrDefault(self.recipeJson)))
        return RecipeModel(recipe.fit(dataset), self.getOutputCol())


class RecipeModel(Model, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds a fitted recipe's features as a vector column. Null features become NaN."""

    preparationJson = Param(
        Params._dummy(), "preparationJson", "the fitted recipe", TypeConverters.toString
    )

    def __init__(
        self, preparation: Preparation | None = None, outputCol: str = "features"
    ) -> None:
        super().__init__()
        self._set(outputCol=outputCol)
        if preparation is not None:
            self._set(preparationJson=json.dumps(preparation.to_dict()))

    @property
    def preparation(self) -> Preparation:
        """The fitted recipe. Its encoder lists the feature names in vector order."""
        return Preparation.from_dict(
            json.loads(self.getOrDefault(self.preparationJson))
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        tune_session(dataset.sparkSession)
        preparation = self.preparation
        feature_exprs = [
            sql.fill_null(sql.name(name), float("nan"))
            for name in preparation.encoder.columns
        ]
        vector = array_to_vector(expr(f"array({', '.join(feature_exprs)})"))
        features = preparation.transform(
            dataset.withColumn("_row", struct("*")), keep=["_row"]
        )
        return features.select("_row.*", vector.alias(self.getOutputCol()))
