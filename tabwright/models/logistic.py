"""Logistic regression solvers that fit multiple views of a feature matrix in shared passes."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tabwright.models.descent import iter_descent_path
from tabwright.models.kernels import LossQuery, ModelView
from tabwright.models.matrix import FeatureMatrix, LossSums


class ConvergenceError(ArithmeticError):
    """Raised when the solver does not converge within the maximum number of passes."""


@dataclass(frozen=True, eq=False)
class Solution:
    """The fitted weights (intercept first), the pass count and, if computed, the objective."""

    weights: np.ndarray
    passes: int
    objective: float | None = None


@dataclass(frozen=True)
class GradientDescent:
    """Full-batch gradient descent on the unregularised mean log loss, starting from zero.

    Runs a fixed number of steps, so the result has usually not converged. See
    :mod:`tabwright.models.descent` for ``tolerance`` and how steps are batched into a few passes.
    """

    rate: float = 0.1
    steps: int = 1000
    tolerance: float = 1e-10

    def __post_init__(self) -> None:
        if self.rate <= 0 or self.steps < 0:
            raise ValueError(
                "the rate must be positive and the number of steps not negative"
            )

    def solve(
        self, matrix: FeatureMatrix, views: Sequence[ModelView]
    ) -> list[Solution]:
        """Fit a model to each view."""
        derivatives = _MeanLossDerivatives(matrix, views)
        final_weights = initial_weights = np.zeros(
            (len(views), max(view.width for view in views))
        )
        for segment in iter_descent_path(
            derivatives, initial_weights, self.rate, self.steps, self.tolerance
        ):
            final_weights = segment[-1]
        return [
            Solution(weights[: view.width].copy(), derivatives.passes)
            for view, weights in zip(views, final_weights, strict=True)
        ]

    def path(
        self, matrix: FeatureMatrix, view: ModelView, initial_weights: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield one model's weights after each step, in segments of consecutive steps."""
        derivatives = _MeanLossDerivatives(matrix, [view])
        for segment in iter_descent_path(
            derivatives, initial_weights[None], self.rate, self.steps, self.tolerance
        ):
            yield segment[:, 0]


class _MeanLossDerivatives:
    """Computes mean log loss gradients and Hessians for several views, padded to the same width."""

    def __init__(self, matrix: FeatureMatrix, views: Sequence[ModelView]) -> None:
        self.matrix = matrix
        self.views = views
        self.passes = 0

    def __call__(
        self, gradients_at: np.ndarray, hessians_at: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        # The Hessians only affect how quickly the path converges, so single precision is enough.
        queries = [
            LossQuery(
                view,
                gradients_at[:, model_idx, : view.width],
                hessians_at[:, model_idx, : view.width].astype(np.float32),
                np.empty((0, view.width)),
            )
            for model_idx, view in enumerate(self.views)
        ]
        self.passes += 1
        gradients = np.zeros_like(gradients_at)
        hessians = np.zeros((*hessians_at.shape, hessians_at.shape[-1]))
        for model_idx, sums in enumerate(self.matrix.probe(queries)):
            width = self.views[model_idx].width
            row_count = max(sums.rows, 1)
            gradients[:, model_idx, :width] = sums.gradients / row_count
            hessians[:, model_idx, :width, :width] = sums.hessians / row_count
        return gradients, hessians


@dataclass(frozen=True)
class Newton:
    """Newton's method on the summed log loss plus an L2 term, ``penalty * ||weights||^2 / 2``.

    The intercept is not regularised. Each pass computes one Newton step, and seven to ten passes
    converge to high precision. A positive ``gap`` enables early stopping once the estimated
    relative optimality gap is at most that value.
    """

    penalty: float = 1.0
    gap: float = 0.0
    max_passes: int = 100

    def solve(
        self, matrix: FeatureMatrix, views: Sequence[ModelView]
    ) -> list[Solution]:
        """Fit a model to each view."""
        states = [_NewtonState(self, view) for view in views]
        for passes in itertools.count(1):
            active_states = [state for state in states if state.solution is None]
            if not active_states:
                break
            if passes > self.max_passes:
                raise ConvergenceError(
                    f"no minimum after {self.max_passes} passes; without a penalty there is none "
                    "if the features separate the classes"
                )
            loss_sums = matrix.probe([state.probe() for state in active_states])
            for state, sums in zip(active_states, loss_sums, strict=True):
                state.advance(sums, passes)
        return [state.solution for state in states]


class _NewtonState:
    """Optimiser state for one model: the best weights so far and the current trial step."""

    # Convergence is quadratic, so taking a step this small leaves an error of about its square.
    _FINAL_STEP = 1e-7

    def __init__(self, solver: Newton, view: ModelView) -> None:
        self.view, self.gap = view, solver.gap
        self.penalties = np.r_[0.0, np.full(view.width - 1, solver.penalty)]
        self.weights = np.zeros(view.width)
        self.step = np.zeros(view.width)
        self.objective = np.inf
        self.solution: Solution | None = None

    def probe(self) -> LossQuery:
        trial_weights = (self.weights + self.step)[None]
        return LossQuery(self.view, trial_weights, trial_weights, trial_weights)

    def advance(self, sums: LossSums, passes: int) -> None:
        trial_weights = self.weights + self.step
        objective = float(sums.losses[0] + self.penalties @ trial_weights**2 / 2)
        if objective > self.objective * (1 + 1e-12):
            self.step = self.step / 2
            return
        gradient = sums.gradients[0] + self.penalties * trial_weights
        self.weights, self.objective = trial_weights, objective
        self.step = -_solve_newton_system(
            sums.hessians[0] + np.diag(self.penalties), gradient
        )
        if -gradient @ self.step / 2 <= self.gap * objective:
            self.solution = Solution(trial_weights, passes, objective)
        elif np.abs(self.step).max() <= self._FINAL_STEP:
            self.solution = Solution(trial_weights + self.step, passes, objective)


def _solve_newton_system(hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Solve the Newton system, with a zero step for weights that do not affect the objective."""
    is_active = (gradient != 0) | (np.count_nonzero(hessian, axis=0) > 1)
    hessian = hessian[np.ix_(is_active, is_active)]
    scales = np.sqrt(np.maximum(hessian.diagonal(), np.finfo(float).tiny))
    step = np.zeros_like(gradient)
    step[is_active] = np.linalg.lstsq(
        hessian / np.outer(scales, scales), gradient[is_active] / scales
    )[0]
    step[is_active] /= scales
    return step


Solver = GradientDescent | Newton
