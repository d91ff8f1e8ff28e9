"""Jobs that evaluate the listing models with holdout splits and cross-validation."""

from __future__ import annotations

import itertools
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, stddev_pop

from tabwright.functions import sql
from tabwright.models import validation
from tabwright.models.classifier import TrainingSet
from tabwright.models.logistic import GradientDescent, Newton, Solver
from tabwright.models.pca import Reduction
from tabwright.models.recipe import Encoder, Recipe
from tabwright.operators import metrics
from tabwright.operators.outliers import OutlierReplacer
from tabwright.operators.splits import Holdout, KFold
from tabwright.plans.recipes import COMPACT, ONEHOT, SCORED
from tabwright.plans.reporting import JobResult, finalize_job
from tabwright.runtime import (
    cached,
    run_concurrently,
    new_scratch_path,
    create_small_dataframe,
)
from tabwright.sources.listings import KEY, LABEL, load_table, read_listings, table_path


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign exactly 20% of the listings to the test set."""
    keys = load_table(spark, data_dir, "train_listings").select(KEY)
    return Holdout.exact(keys, KEY).assign(keys)


def approx_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign about 20% of the listings to the test set. Assignments are stable as rows are added."""
    return Holdout.approximate(KEY).assign(
        load_table(spark, data_dir, "train_listings").select(KEY)
    )


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the listings to ten shuffled folds of equal size."""
    keys = load_table(spark, data_dir, "train_listings").select(KEY)
    return KFold.exact(keys, KEY).assign(keys)


def run_cross_validation(
    spark: SparkSession,
    train_path: str,
    recipe: Recipe = SCORED,
    solver: Solver = GradientDescent(),
    reduction: Reduction | None = Reduction(42, keep=20),
    folds: int = 10,
    seed: int = 2023,
) -> DataFrame:
    """Return per-fold ROC AUCs plus ``mean`` and ``std`` rows. Only the model is refitted per fold."""
    listings = read_listings(spark, train_path, [*recipe.inputs, LABEL])
    scores = validation.cross_validate(
        listings, recipe, LABEL, solver, [reduction], folds, seed
    )
    summary = scores.selectExpr(
        "struct('mean' AS fold, avg(auc) AS auc, avg(auc_hard) AS auc_hard) AS mean",
        "struct('std' AS fold, stddev_pop(auc) AS auc, stddev_pop(auc_hard) AS auc_hard) AS std",
    )
    fold_scores = scores.selectExpr("string(fold) AS fold", "auc", "auc_hard")
    return fold_scores.unionByName(summary.selectExpr("inline(array(mean, std))"))


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten-fold ROC AUCs for ``SCORED``, using the top 20 of 42 principal components."""
    return run_cross_validation(spark, table_path(data_dir, "train_listings"))


def cross_validate_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten-fold ROC AUCs for ``COMPACT``, using the top 10 of 20 principal components."""
    train_path = table_path(data_dir, "train_listings")
    return run_cross_validation(
        spark, train_path, COMPACT, reduction=Reduction(20, keep=10)
    )


def pca_selection_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validated ROC AUCs for a 3x3 grid of computed and selected component counts."""
    grid = list(
        itertools.starmap(Reduction, itertools.product([20, 30, 42], [5, 10, 20]))
    )
    listings = load_table(spark, data_dir, "train_listings")
    scores = validation.cross_validate(listings, SCORED, LABEL, GradientDescent(), grid)
    return scores.groupBy(
        expr(
            f"{sql.array(reduction.components for reduction in grid)}[setting] AS k_pca"
        ),
        expr(f"{sql.array(reduction.keep for reduction in grid)}[setting] AS k_select"),
    ).agg(
        avg("auc").alias("mean_auc"),
        stddev_pop("auc").alias("std_auc"),
        avg("auc_hard").alias("mean_auc_hard"),
    )


def run_leak_free_validation(
    spark: SparkSession,
    train_path: str,
    report_folder: str | None = None,
    recipe: Recipe = COMPACT,
    solver: Solver = Newton(),
    reduction: Reduction | None = Reduction(20, keep=10),
    folds: int = 10,
    seed: int = 2023,
) -> JobResult:
    """Return out-of-fold probabilities, refitting every step per fold to avoid data leakage.

    The report includes the per-fold ROC AUCs, with their mean and population standard deviation.
    """
    listings = read_listings(spark, train_path, [*recipe.inputs, LABEL])
    predictions = validation.predict_out_of_fold(
        listings, recipe, LABEL, solver, reduction, folds, seed
    )
    fold_aucs = (
        metrics.roc_auc(predictions, LABEL, "probability", ["fold"])
        .select("fold", "auc")
        .collect()
    )
    summary = metrics.score_summary(
        create_small_dataframe(spark, fold_aucs, "fold int, auc double"), "auc"
    )
    report = {"fold_auc": [dict(fold_aucs).get(fold) for fold in range(folds)]}
    report |= summary.first().asDict()
    return finalize_job(
        "leak-free validation", predictions.drop(LABEL), report, report_folder
    )


def cross_validate_leak_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold probabilities for ``COMPACT``, using the top 10 of 20 principal components."""
    train_path = table_path(data_dir, "train_listings")
    return run_leak_free_validation(
        spark, train_path, new_scratch_path(spark, "report")
    ).table


def compare_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three recipes using the same model and holdout split."""
    listings = load_table(spark, data_dir, "train_listings")
    holdout = Holdout.exact(listings, KEY)

    def evaluate_recipe(name: str, recipe: Recipe) -> tuple:
        encoder = recipe.learn(listings)
        with TrainingSet.encode(listings, encoder, LABEL, holdout) as training:
            scores = validation.evaluate_holdout(training, GradientDescent())
        return name, len(encoder.columns), *scores

    recipes = {"onehot": ONEHOT, "scored": SCORED, "compact": COMPACT}
    return create_small_dataframe(
        spark,
        run_concurrently(
            spark, *[partial(evaluate_recipe, *item) for item in recipes.items()]
        ),
        "recipe string, n_features int, n_fit bigint, n_test bigint, auc double, log_loss double",
    )


def run_ablation(
    spark: SparkSession,
    train_path: str,
    recipe: Recipe = SCORED,
    solver: Solver = GradientDescent(),
) -> DataFrame:
    """Refit the model without each feature in turn, and evaluate each fit on a holdout split."""
    listings = read_listings(spark, train_path, [*recipe.inputs, LABEL])
    with TrainingSet.prepare(listings, recipe, LABEL, Holdout.exact) as training:
        return validation.evaluate_ablations(training, solver)


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of ablating each ``SCORED`` feature, to find those a smaller recipe can drop."""
    return run_ablation(spark, table_path(data_dir, "train_listings"))


def outlier_replacement_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the regularised model's holdout metrics with and without replacing outliers by medians."""
    listings = load_table(spark, data_dir, "train_listings")
    base_encoder, holdout = run_concurrently(
        spark, lambda: SCORED.learn(listings), lambda: Holdout.exact(listings, KEY)
    )

    def evaluate(features: DataFrame, encoder: Encoder) -> tuple:
        with TrainingSet.hold(features, encoder, LABEL, holdout) as training:
            scores = validation.evaluate_holdout(training, Newton())
        return scores.auc, scores.log_loss

    def evaluate_with_replacement(imputed_df: DataFrame) -> tuple:
        replacer = OutlierReplacer.fit(imputed_df, base_encoder.columns)
        (n_replaced,), scores = run_concurrently(
            spark,
            imputed_df.agg(F.sum(replacer.outliers_per_row())).first,
            lambda: evaluate(
                replacer.transform(imputed_df), replace(base_encoder, outliers=replacer)
            ),
        )
        return "replaced", n_replaced, *scores

    with cached(base_encoder.transform(listings, keep=[LABEL])) as imputed_df:
        imputed_df.count()
        rows = run_concurrently(
            spark,
            lambda: ("plain", 0, *evaluate(imputed_df, base_encoder)),
            lambda: evaluate_with_replacement(imputed_df),
        )
    schema = "variant string, n_replaced bigint, auc double, log_loss double"
    return create_small_dataframe(spark, rows, schema)
