"""End-to-end feature preparation: apply a recipe to a raw table and write standardised features."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions import sql
from tabwright.models.recipe import Preparation, Recipe
from tabwright.models.rules import MEDIAN, Number, OneHot
from tabwright.operators.columns import aggregate_columns
from tabwright.operators.outliers import find_sigma_outliers
from tabwright.plans.recipes import AS_OF, COMPACT, ONEHOT, SCORED, VERIFICATIONS
from tabwright.runtime import run_concurrently, new_scratch_path, create_small_dataframe
from tabwright.sources.files import PREPARATION_FILE, Location, require_disjoint_paths
from tabwright.sources.listings import KEY, LABEL, load_table, read_listings, table_path
from tabwright.sources.tables import read_table, write_table

ORDERS_RECIPE = Recipe(
    key="o_orderkey",
    rules=[
        Number("o_totalprice", MEDIAN),
        Number("o_orderdate", MEDIAN, parse="days_since", options={"as_of": AS_OF}),
        Number("o_orderpriority", parse="first_number"),
        OneHot("o_orderstatus"),
    ],
)


def write_features(
    df: DataFrame, recipe: Recipe, output_path: str, keep: Sequence[str] = ()
) -> tuple[DataFrame, Preparation]:
    """Fit a recipe to any table and write its key, features and unscaled ``keep`` columns.

    The fitted recipe and each column's exact feature name are saved to ``PREPARATION_FILE`` in the
    output directory.
    """
    preparation = recipe.fit(df)
    features = write_table(preparation.transform(df, keep), output_path)
    Location(df.sparkSession, f"{output_path}/{PREPARATION_FILE}").write_json(
        preparation.to_dict()
    )
    return features, preparation


def run_preparation(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    recipe: Recipe,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Run :func:`write_features` on a Parquet or CSV table of any schema."""
    require_disjoint_paths(spark, [input_path], [output_path])
    return write_features(read_table(spark, input_path), recipe, output_path, keep)[0]


def prepare_onehot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the one-hot recipe's features and return them in long format."""
    return _to_long_format(*_prepare_listings(spark, data_dir, ONEHOT))


def prepare_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scored recipe's features and return them in long format."""
    return _to_long_format(*_prepare_listings(spark, data_dir, SCORED))


def prepare_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the compact recipe's 29 features, with the label."""
    return _prepare_listings(spark, data_dir, COMPACT)[0]


def prepare_custom_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the orders table with ``ORDERS_RECIPE``, as an example of a non-listing schema."""
    orders = read_table(spark, table_path(data_dir, "orders"))
    return _to_long_format(
        *write_features(orders, ORDERS_RECIPE, new_scratch_path(spark, "features"))
    )


def prepared_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three-sigma outliers in the one-hot recipe's imputed features and the label.

    Unlike a check of the raw columns, this also finds outliers introduced by the recipe: rare
    categories, long amenity lists and zero-imputed review scores.
    """
    listings = load_table(spark, data_dir, "train_listings")
    encoder = ONEHOT.learn(listings)
    names = encoder.names | {LABEL: LABEL}
    outliers_df = find_sigma_outliers(
        encoder.transform(listings, [LABEL]), list(names), KEY, names=names
    )
    return outliers_df.withColumnRenamed("column_name", "feature")


def feature_alignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the one-hot recipe to each listing table separately and report mismatches and nulls.

    A feature's status is ``train_only``, ``score_only``, ``moved`` (a verification token whose
    position differs), ``has_nulls`` (after imputation) or ``ok``.
    """

    def profile_features(table_name: str) -> tuple[dict[str, int], dict[str, int]]:
        listings = read_listings(spark, table_path(data_dir, table_name), ONEHOT.inputs)
        encoder = ONEHOT.learn(listings)
        features = encoder.compact(listings).drop(KEY)
        names = encoder.names
        is_null = {
            names[column]: f"{sql.name(column)} IS NULL" for column in features.columns
        }
        null_counts = aggregate_columns(features, is_null, n_null="count_if(value)")
        tokens = encoder.learned.vocabulary[VERIFICATIONS.name]
        positions = {
            VERIFICATIONS.name + token: position
            for position, token in enumerate(tokens)
        }
        return dict.fromkeys(names.values(), 0) | dict(null_counts.collect()), positions

    (train_nulls, train_positions), (score_nulls, score_positions) = run_concurrently(
        spark,
        partial(profile_features, "train_listings"),
        partial(profile_features, "score_listings"),
    )

    def get_status(feature: str) -> str:
        if feature not in score_nulls:
            return "train_only"
        if feature not in train_nulls:
            return "score_only"
        if train_positions.get(feature) != score_positions.get(feature):
            return "moved"
        return "has_nulls" if train_nulls[feature] or score_nulls[feature] else "ok"

    rows = [
        (name, train_nulls.get(name), score_nulls.get(name), get_status(name))
        for name in train_nulls | score_nulls
    ]
    schema = "feature string, train_nulls bigint, score_nulls bigint, status string"
    return create_small_dataframe(spark, rows, schema)


def _prepare_listings(
    spark: SparkSession, data_dir: str, recipe: Recipe
) -> tuple[DataFrame, Preparation]:
    path = table_path(data_dir, "train_listings")
    listings = read_listings(spark, path, [*recipe.inputs, LABEL])
    return write_features(
        listings, recipe, new_scratch_path(spark, "features"), keep=[LABEL]
    )


def _to_long_format(features: DataFrame, preparation: Preparation) -> DataFrame:
    return preparation.encoder.to_long(features, preparation.encoder.columns)
