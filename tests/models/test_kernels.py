"""Models that share a data pass get the same sums as when run separately, with no repeated work."""

import numpy as np
import pytest

from tabwright.models import kernels, validation
from tabwright.models.classifier import TrainingSet
from tabwright.models.kernels import FeatureBlock, LossQuery, ModelView
from tabwright.models.logistic import GradientDescent, Newton
from tabwright.models.matrix import FeatureMatrix
from tabwright.models.recipe import Recipe
from tabwright.models.rules import Number
from tabwright.operators.splits import Holdout
from tests.support.plain import sigmoid


@pytest.fixture(scope="module")
def training(table):
    values = np.random.default_rng(0).normal(size=(200, 4)).tolist()
    rows = [
        (i, a, a + b, c, int(a - c > noise))
        for i, (a, b, c, noise) in enumerate(values)
    ]
    df = table(rows, "id int, a double, b double, c double, y int", 1)
    recipe = Recipe("id", [Number(column) for column in "abc"])
    with TrainingSet.prepare(df, recipe, "y", Holdout.exact) as training_set:
        yield training_set


def test_ablation_projects_each_training_row_once_per_pass(training, monkeypatch):
    (block,) = map(
        FeatureBlock.of, kernels.unpack(training.matrix.blocks.toArrow().to_batches())
    )
    rows_per_pass = []
    original_inputs = ModelView.inputs

    def reduce_locally(matrix, map_fn, merge_fn):
        rows_per_pass.append(0)
        return map_fn(block)

    def counting_inputs(view, input_block):
        rows_per_pass[-1] += len(input_block.labels)
        return original_inputs(view, input_block)

    monkeypatch.setattr(FeatureMatrix, "_reduce", reduce_locally)
    monkeypatch.setattr(ModelView, "inputs", counting_inputs)

    class InstrumentedGradientDescent(GradientDescent):
        def solve(self, matrix, views):
            solutions = super().solve(matrix, views)
            monkeypatch.undo()
            return solutions

    assert (
        validation.evaluate_ablations(training, InstrumentedGradientDescent()).count()
        == 4
    )
    assert set(rows_per_pass) == {160}


@pytest.mark.parametrize("solver", [GradientDescent(), Newton(), Newton(penalty=0)])
def test_ablated_model_matches_fit_on_remaining_features(training, solver):
    full_view = training.projection().view(validation.TRAIN_SPLIT_VIEW)
    views = [
        full_view._replace(left_out=1),
        full_view,
        full_view._replace(basis=full_view.basis[:, [0, 2]]),
    ]
    ablated, _, reduced = solver.solve(training.matrix, views)
    assert ablated.weights[2] == 0
    np.testing.assert_allclose(
        np.delete(ablated.weights, 2), reduced.weights, rtol=0, atol=1e-10
    )


@pytest.mark.parametrize("rows", [0, 1, 1900])
def test_batched_log_loss_sums_match_per_model_sums(rows):
    rng = np.random.default_rng(1)
    values = np.where(rng.random((3, rows)) < 0.05, np.nan, rng.normal(size=(3, rows)))
    block = FeatureBlock(
        values, rng.integers(0, 2, rows) * 1.0, rng.integers(0, 3, rows)
    )
    full_view = ModelView(center=rng.normal(size=3), basis=rng.normal(size=(3, 3)))
    queries = [
        LossQuery(
            full_view._replace(held_out=fold, left_out=feature_idx),
            *rng.normal(size=(3, 50, 4))
        )
        for fold, feature_idx in [(1, 0), (1, 2), (1, None), (0, 1), (1, 1)]
    ]
    for query, actual in zip(
        queries, kernels.log_loss_sums(block, queries), strict=True
    ):
        train_mask = np.isfinite(values).all(axis=0) & (
            block.parts != query.view.held_out
        )
        x = (
            (values.T[train_mask] - full_view.center)
            @ full_view.basis
            * (np.arange(3) != query.view.left_out)
        )
        x = np.c_[np.ones(len(x)), x]
        y = block.labels[train_mask]
        p = sigmoid(query.hessians_at @ x.T)
        margins = query.losses_at @ x.T
        expected = (
            len(y),
            (sigmoid(query.gradients_at @ x.T) - y) @ x,
            np.einsum("kr,ri,rj->kij", p * (1 - p), x, x),
            (np.logaddexp(0, margins) - y * margins).sum(axis=1),
        )
        for actual_sum, expected_sum in zip(actual[:4], expected, strict=True):
            np.testing.assert_allclose(actual_sum, expected_sum, rtol=1e-12, atol=1e-9)
