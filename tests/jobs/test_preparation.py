import numpy as np
import pandas as pd
import pytest

from tabwright.plans import preparation
from tests.support import plain
from tests.support.compare import assert_same_rows, pandas_to_rows


def melt_to_rows(wide_pdf):
    return pandas_to_rows(wide_pdf.melt(ignore_index=False).reset_index())


@pytest.mark.parametrize("recipe", ["onehot", "scored"])
def test_long_format_features(spark, data_dir, train, recipe):
    job = getattr(preparation, f"prepare_{recipe}")
    assert_same_rows(
        job(spark, data_dir), melt_to_rows(plain.prepare_features(recipe, train))
    )


def test_compact_features(spark, data_dir, train):
    expected = (
        plain.prepare_features("compact", train).join(train.expensive).reset_index()
    )
    actual = preparation.prepare_compact(spark, data_dir)
    assert actual.columns == list(expected.columns)
    assert_same_rows(actual, pandas_to_rows(expected))


def test_custom_recipe_on_orders_table(spark, data_dir):
    orders = plain.table(data_dir, "orders").set_index("o_orderkey")
    numeric_features = pd.DataFrame(
        {
            "o_totalprice": orders.o_totalprice.where(np.isfinite(orders.o_totalprice)),
            "o_orderdate": (
                pd.Timestamp(plain.AS_OF) - orders.o_orderdate.dt.normalize()
            ).dt.days,
            "o_orderpriority": orders.o_orderpriority.map(plain.quantity),
        }
    )
    dummies = pd.get_dummies(orders[["o_orderstatus"]], dtype=float)
    expected = plain.standardise(
        numeric_features.fillna(numeric_features.median()).join(dummies)
    )
    assert_same_rows(
        preparation.prepare_custom_recipe(spark, data_dir), melt_to_rows(expected)
    )


def test_feature_outliers(spark, data_dir, train):
    expected = []
    for name, values in (
        plain.features("onehot", train).join(train.expensive * 1.0).items()
    ):
        if values.nunique() > 1:
            lower, upper = (
                values.mean() - 3 * values.std(),
                values.mean() + 3 * values.std(),
            )
            outliers = values[(values < lower) | (values > upper)]
            expected += [
                (key, name, value, lower, upper) for key, value in outliers.items()
            ]
    assert_same_rows(preparation.prepared_outliers(spark, data_dir), expected)


def test_feature_alignment(spark, data_dir, train, score):
    train_nulls, score_nulls = (
        plain.features("onehot", pdf).isna().sum().to_dict() for pdf in (train, score)
    )
    moved_features = {
        f"host_verification_{token}"
        for position, token in enumerate(plain.get_first_tokens(train))
        if plain.get_first_tokens(score)[position : position + 1] != [token]
    }
    expected = []
    for name in train_nulls | score_nulls:
        status_flags = {
            "train_only": name not in score_nulls,
            "score_only": name not in train_nulls,
            "moved": name in moved_features,
            "has_nulls": train_nulls.get(name) or score_nulls.get(name),
            "ok": True,
        }
        expected.append(
            (
                name,
                train_nulls.get(name),
                score_nulls.get(name),
                next(filter(status_flags.get, status_flags)),
            )
        )
    assert_same_rows(preparation.feature_alignment_check(spark, data_dir), expected)
