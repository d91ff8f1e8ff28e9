"""Out-of-sample prediction and evaluation using hold-out splits or cross-validation.

All folds and hyperparameter settings are fitted in shared passes over one cached matrix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabwright.functions import sql
from tabwright.models.classifier import SPLIT_COL, TrainingSet, require_trainable
from tabwright.models.compact import select_compact
from tabwright.models.kernels import GAP, ModelView
from tabwright.models.linear import probability
from tabwright.models.logistic import Solver
from tabwright.models.matrix import FeatureMatrix
from tabwright.models.pca import Reduction
from tabwright.models.recipe import EncodingResult, Encoder, Recipe
from tabwright.models.rules import Feature
from tabwright.operators import metrics
from tabwright.operators.columns import require_columns
from tabwright.operators.splits import KFold
from tabwright.runtime import (
    run_concurrently,
    materialize,
    get_scratch_root,
    create_small_dataframe,
    temporary_table,
)

# The training rows of a hold-out split: everything outside the test set.
TRAIN_SPLIT_VIEW = ModelView(held_out=1)


def predict_held_out(
    matrix: FeatureMatrix, views: Sequence[ModelView], solver: Solver
) -> DataFrame:
    """Fit one model per view and score its held-out rows.

    Returns the columns ``model``, ``key``, ``label`` and ``probability``.
    """
    weights = [solution.weights for solution in solver.solve(matrix, views)]
    margins_df = matrix.held_out_margins(views, weights)
    return margins_df.withColumn("probability", probability(col("margin"))).drop(
        "margin"
    )


class HoldoutScores(NamedTuple):
    """Complete-row counts for the training and test sets, and the model's test metrics."""

    n_fit: int
    n_test: int
    auc: float | None
    log_loss: float | None


def evaluate_holdout(training: TrainingSet, solver: Solver) -> HoldoutScores:
    """Fit on the training rows of a hold-out split and evaluate on the test rows."""
    require_trainable(training, solver)
    view = training.projection().view(TRAIN_SPLIT_VIEW)
    scored_df = predict_held_out(training.matrix, [view], solver)
    auc_rows, loss = run_concurrently(
        scored_df.sparkSession,
        metrics.roc_auc(scored_df, "label", "probability", ["model"]).collect,
        metrics.log_loss(scored_df, "label", "probability").first,
    )
    n_fit = training.summary.complete.count - loss.n_rows
    return HoldoutScores(
        n_fit, loss.n_rows, auc_rows[0].auc if auc_rows else None, loss.log_loss
    )


def evaluate_ablations(training: TrainingSet, solver: Solver) -> DataFrame:
    """Return the hold-out ``auc`` and ``log_loss`` with each feature ``left_out`` in turn.

    The ``none`` row is the baseline with all features. Every model uses the same rows: those with
    no null in any feature.
    """
    require_trainable(training, solver)
    baseline_view = training.projection().view(TRAIN_SPLIT_VIEW)
    names = list(training.encoder.names.values())
    views = [baseline_view._replace(left_out=i) for i in range(len(names))]
    scored_df = predict_held_out(training.matrix, [*views, baseline_view], solver)
    aucs, losses = run_concurrently(
        scored_df.sparkSession,
        metrics.roc_auc(scored_df, "label", "probability", ["model"])[
            "model", "auc"
        ].collect,
        metrics.log_loss(scored_df, "label", "probability", ["model"])[
            "model", "log_loss"
        ].collect,
    )
    aucs, losses = dict(aucs), dict(losses)
    rows = [
        (name, aucs.get(i), losses.get(i)) for i, name in enumerate([*names, "none"])
    ]
    return create_small_dataframe(
        scored_df.sparkSession, rows, "left_out string, auc double, log_loss double"
    )


def cross_validate(
    df: DataFrame,
    recipe: Recipe,
    label: str,
    solver: Solver,
    reductions: Sequence[Reduction | None],
    folds: int = 10,
    seed: int = 2023,
) -> DataFrame:
    """Return ``auc`` and ``auc_hard`` per ``fold`` and ``setting`` (an index into ``reductions``).

    Preprocessing and dimensionality reduction are fitted once on all rows; only the model is fitted
    per fold. This is cheap, but the leakage makes the scores slightly optimistic.
    :func:`predict_out_of_fold` avoids that bias.
    """
    split = partial(KFold.exact, folds=folds, seed=seed)
    with TrainingSet.prepare(df, recipe, label, split) as training:
        require_trainable(training, solver)
        # Deduplicate settings: those that produce identical model inputs share their models.
        views, offset_by_basis, offsets = [], {}, []
        for reduction in reductions:
            view = training.projection(reduction).view(ModelView())
            offsets.append(offset_by_basis.setdefault(view.basis.tobytes(), len(views)))
            if offsets[-1] == len(views):
                views += [view._replace(held_out=fold) for fold in range(folds)]
        scored_df = predict_held_out(training.matrix, views, solver)
        auc_rows = metrics.roc_auc(
            scored_df, "label", "probability", ["model"]
        ).collect()
    aucs = {row.model: (row.auc, row.auc_hard) for row in auc_rows}
    rows = [
        (setting, fold, *aucs.get(offset + fold, (None, None)))
        for setting, offset in enumerate(offsets)
        for fold in range(folds)
    ]
    return create_small_dataframe(
        df.sparkSession, rows, "setting int, fold int, auc double, auc_hard double"
    )


def predict_out_of_fold(
    df: DataFrame,
    recipe: Recipe,
    label: str,
    solver: Solver,
    reduction: Reduction | None = None,
    folds: int = 10,
    seed: int = 2023,
) -> DataFrame:
    """Return each row's key, ``fold``, label and out-of-fold ``probability``.

    Imputation values, flags, tokens, scaling, components and the model are all fitted per fold,
    using only the other folds. The probability is null for rows that still have a null feature.
    """
    require_columns(df, [*recipe.inputs, label])
    get_scratch_root(df.sparkSession)
    with _prepare_per_fold(df, recipe, label, folds, seed) as (
        matrix,
        fold_views,
        encodings,
    ):
        for encoding in encodings:
            require_trainable(encoding, solver)
        views = [
            encoding.projection(reduction).view(view)
            for encoding, view in zip(encodings, fold_views, strict=True)
        ]
        scored_df = predict_held_out(matrix, views, solver).selectExpr(
            f"key AS {sql.name(recipe.key)}",
            "model AS fold",
            f"int(label) AS {sql.name(label)}",
            "probability",
        )
        return materialize(scored_df, "out-of-fold")


@contextmanager
def _prepare_per_fold(
    df: DataFrame, recipe: Recipe, label: str, folds: int, seed: int
) -> Iterator[tuple[FeatureMatrix, list[ModelView], list[EncodingResult]]]:
    """Yield a cached matrix of all folds' unimputed features, plus per-fold views and encodings."""
    parsed_df, parsed_recipe = recipe.parse_numbers(df, keep=[label])
    assigned_df = KFold.exact(df, recipe.key, folds, seed).assign(parsed_df, SPLIT_COL)
    with temporary_table(assigned_df, "folds") as folds_df:
        encoders = parsed_recipe.learn_outside_folds(folds_df, SPLIT_COL, folds)
        all_features = dict.fromkeys(
            feat for encoder in encoders for feat in _get_unimputed_features(encoder)
        )
        feature_indices = {feature: index for index, feature in enumerate(all_features)}
        feature_cols = {
            f"_feature{index}": feature for feature, index in feature_indices.items()
        }
        features_df = select_compact(
            parsed_recipe.parse(folds_df), feature_cols, [recipe.key, label, SPLIT_COL]
        )
        views = [
            ModelView(
                held_out=fold,
                columns=np.array(
                    [
                        feature_indices[feature]
                        for feature in _get_unimputed_features(encoder)
                    ]
                ),
                fills=np.array(
                    [feature.fill for feature in encoder.features.values()], dtype=float
                ),
            )
            for fold, encoder in enumerate(encoders)
        ]
        with FeatureMatrix.cache(
            features_df, list(feature_cols), label, SPLIT_COL, recipe.key
        ) as matrix:
            summaries = matrix.summarize(
                views, [encoder.columns for encoder in encoders]
            )
            yield matrix, views, list(map(EncodingResult, encoders, summaries))


def _get_unimputed_features(encoder: Encoder) -> list[Feature]:
    return [replace(feature, fill=GAP) for feature in encoder.features.values()]
