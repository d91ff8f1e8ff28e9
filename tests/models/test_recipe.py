import json
from dataclasses import replace

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression

from tabwright.ml import RecipeEstimator
from tabwright.models.recipe import Preparation, Recipe
from tabwright.models.rules import MEDIAN, MODE, Flag, MultiHot, Number, OneHot
from tabwright.operators.columns import MissingColumnError
from tests.support.compare import assert_same_rows, get_physical_plan

SCHEMA = "id int, size double, open string, kind string, tags string"
RECIPE = Recipe(
    "id",
    [
        Number("size", MEDIAN),
        Number(
            "size",
            0,
            parse="sql",
            options={"expression": "size * id"},
            rename="product",
        ),
        Flag("open", MODE),
        OneHot("kind"),
        MultiHot("tags", "tag", first=2),
    ],
)


@pytest.fixture(scope="module")
def shops(table):
    rows = [
        (1, 1.0, "t", "a b", "['x']"),
        (2, None, None, "A B", "['xy', 'z']"),
        (3, 5.0, "f", "a.b", None),
        (4, 2.0, "t", None, "['z', 'x']"),
    ]
    return table(rows, SCHEMA)


@pytest.fixture(scope="module")
def preparation(shops):
    return RECIPE.fit(shops)


def test_encoder_imputes_and_encodes_features(shops, preparation):
    expected = [
        (1, 1.0, 1.0, 1.0, 0.0, 1.0, 0.0, 1.0, 0.0),
        (2, 2.0, 0.0, 1.0, 1.0, 0.0, 0.0, 0.0, 1.0),
        (3, 5.0, 15.0, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0),
        (4, 2.0, 8.0, 1.0, 0.0, 0.0, 0.0, 1.0, 0.0),
    ]
    assert_same_rows(preparation.encoder.transform(shops), expected)


def test_colliding_level_names_get_unique_columns(preparation):
    kind_names = {
        column: name
        for column, name in preparation.encoder.names.items()
        if "kind" in name
    }
    assert kind_names == {
        "kind_A_B": "kind_A B",
        "kind_a_b_2": "kind_a b",
        "kind_a_b_3": "kind_a.b",
    }


def test_preparation_json_round_trip(shops, preparation):
    restored = Preparation.from_dict(json.loads(json.dumps(preparation.to_dict())))
    assert restored == preparation
    assert restored.transform(shops).collect() == preparation.transform(shops).collect()


def test_transform_has_no_shuffle_or_python_udf(spark, shops, preparation, tmp_path):
    shops.write.parquet(f"{tmp_path}/shops")
    plan = get_physical_plan(
        preparation.transform(spark.read.parquet(f"{tmp_path}/shops"))
    )
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))


def test_refit_keeps_features_and_updates_fill_values(table, preparation):
    rows = [
        (7, 10.0, "?", "new", "['q']"),
        (8, None, None, "a b", "['x']"),
        (9, 20.0, "?", None, ""),
    ]
    new_df = table(rows, SCHEMA)
    encoder = preparation.encoder.relearn(new_df)
    assert encoder.names == preparation.encoder.names
    actual = encoder.transform(new_df).filter("id = 8").select("size", "open", "tag_x")
    assert_same_rows(actual, [(15.0, None, 1.0)])


def test_out_of_fold_encoders_match_fit_on_training_folds(shops):
    recipe = replace(
        RECIPE, rules=[rule for rule in RECIPE.rules if rule.column != "kind"]
    )
    folds_df = shops.selectExpr("*", "id % 3 AS fold")
    for fold, encoder in enumerate(recipe.learn_outside_folds(folds_df, "fold", 3)):
        assert encoder == recipe.learn(folds_df.filter(f"fold != {fold}"))


def test_outliers_are_replaced_before_scaling(table):
    df = table(enumerate([1000.0, *[0.0, 2.0] * 10]), "id int, x double")
    preparation = Recipe("id", [Number("x")], outlier_sigmas=3).fit(df)
    restored = Preparation.from_dict(json.loads(json.dumps(preparation.to_dict())))
    assert restored.encoder.transform(df).first().x == 2
    assert restored.scaler.centers == {"x": pytest.approx(22 / 21)}


def test_fit_and_transform_raise_on_missing_column(shops, preparation):
    for method in (RECIPE.fit, preparation.transform):
        with pytest.raises(MissingColumnError, match="tags"):
            method(shops.drop("tags"))


@pytest.mark.parametrize(
    ("rules", "complaint"),
    [
        ([{"rule": "guess", "column": "x"}], "unknown rule"),
        ([{"rule": "number", "column": "x", "parse": "guess"}], "unknown parser"),
        ([{"rule": "number", "column": "x", "fill": "mean"}], "fill must be"),
        ([{"rule": "flag", "column": "x", "fill": "yes"}], "fill must be"),
        (
            [{"rule": "number", "column": "x"}, {"rule": "flag", "column": "x"}],
            "more than once",
        ),
    ],
)
def test_invalid_recipe_is_rejected(rules, complaint):
    with pytest.raises(ValueError, match=complaint):
        Recipe.from_dict({"key": "id", "rules": rules})


def test_recipe_estimator_saves_and_loads_in_ml_pipeline(shops, preparation, tmp_path):
    stages = [RecipeEstimator(RECIPE), LinearRegression(labelCol="id", regParam=0.1)]
    Pipeline(stages=stages).fit(shops).save(f"{tmp_path}/model")
    scored_df = PipelineModel.load(f"{tmp_path}/model").transform(shops)
    assert scored_df.columns == [*shops.columns, "features", "prediction"]
    vectors = [(row.id, *row.features.tolist()) for row in scored_df.collect()]
    assert_same_rows(preparation.transform(shops), vectors)
