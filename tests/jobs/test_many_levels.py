"""Test one-hot jobs at a cardinality far beyond what fits in a single codegen method."""

import random

import numpy as np
import pandas as pd
import pytest

from tabwright import settings
from tabwright.operators.categories import TooManyLevelsError
from tabwright.plans import cleaning, preparation, saved_models, scoring, training
from tabwright.plans.recipes import ONEHOT
from tabwright.sources.listings import LABELLED_LISTING_SCHEMA
from tests.support import made_up, plain
from tests.support.compare import assert_same_rows, pandas_to_rows

NUM_LEVELS = 1500

pytestmark = pytest.mark.filterwarnings("ignore::pandas.errors.PerformanceWarning")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("levels")
    rng = random.Random(0)
    rows = [
        made_up.generate_listing(rng, n) | {"room_type": f"kind {n % NUM_LEVELS}"}
        for n in range(3000)
    ]
    made_up.write_rows(rows, LABELLED_LISTING_SCHEMA, path / "train_listings.parquet")
    return str(path)


@pytest.fixture(autouse=True)
def no_fallback(setting):
    setting("spark.sql.codegen.fallback", False)
    setting("spark.sql.codegen.factoryMode", "CODEGEN_ONLY")


def test_prepare_onehot(spark, folder):
    expected = plain.prepare_features(
        "onehot", plain.table(folder, "train_listings")
    ).sort_index()
    long_pdf = (
        preparation.prepare_onehot(spark, folder)
        .where("id % 20 = 0")
        .toArrow()
        .to_pandas()
    )
    actual = long_pdf.pivot(index="id", columns="feature", values="value")
    assert (
        sorted(actual) == sorted(expected)
        and len(actual.filter(like="room_type").T) == NUM_LEVELS
    )
    np.testing.assert_allclose(
        actual, expected.loc[actual.index, actual.columns], atol=1e-9
    )


def test_least_squares(spark, folder):
    numeric_columns = training._SIZE_AND_ROOM_TYPE.inputs[1:-1]
    train_pdf = plain.table(folder, "train_listings").dropna(subset=numeric_columns)
    features = pd.get_dummies(train_pdf[[*numeric_columns, "room_type"]], dtype=float)
    assert len(features.columns) > 1400
    expected = plain.fit_least_squares(features, train_pdf.expensive).terms()
    assert_same_rows(training.ols_fit(spark, folder), expected, 1e-7)


def test_predictions(spark, folder, tmp_path):
    path = f"{folder}/train_listings.parquet"
    terms = saved_models.run_linear_fit(
        spark, path, str(tmp_path), ONEHOT, steps=20
    ).toPandas()
    weights = terms[terms.model == "gd"].set_index("term").weight
    features = plain.prepare_features("onehot", plain.table(folder, "train_listings"))
    expected = features @ weights[features.columns] + weights["intercept"]
    actual = saved_models.run_linear_prediction(spark, str(tmp_path), path)
    assert_same_rows(
        actual["id", "gd_prediction"], pandas_to_rows(expected.reset_index())
    )


@pytest.mark.parametrize(
    ("limit", "job", "error"),
    [
        (settings.MAX_LEVELS, training.ols_fit, TooManyLevelsError),
        (settings.MAX_LEVELS, cleaning.one_hot, TooManyLevelsError),
        (settings.MAX_TERMS, scoring.predict_proba, ValueError),
    ],
)
def test_configured_limits_raise_instead_of_truncating(
    spark, made_up_dir, setting, limit, job, error
):
    setting(limit.name, 2)
    with pytest.raises(error, match=f"raise {limit.name}"):
        job(spark, made_up_dir)
