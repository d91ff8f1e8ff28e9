"""Compare few-pass gradient descent with a naive reference at each step on difficult problems."""

import numpy as np
import pytest

from tabwright.models.descent import iter_descent_path
from tests.support.plain import sigmoid


class Problem:
    def __init__(self, kind):
        rng = np.random.default_rng(0)
        x = rng.normal(size=(400, 8)) + rng.normal(size=(400, 1))
        self.y = (
            x[:, 0] - x[:, 1] + (kind != "separable") * rng.normal(size=400) > 0
        ) * 1.0
        if kind == "heavy tails":
            x[:, 2:5] = rng.standard_cauchy((400, 3)) ** 2
        if kind == "collinear":
            x[:, 2:] = x[:, :1]
        if kind == "one class":
            self.y[:] = 1
        self.x = np.c_[np.ones(400), (x - x.mean(axis=0)) / x.std(axis=0)]
        self.passes = 0

    def gradient(self, weights):
        return (sigmoid(weights @ self.x.T) - self.y) @ self.x / len(self.y)

    def measure(self, gradient_points, hessian_points):
        self.passes += 1
        p = sigmoid(hessian_points @ self.x.T)[..., None, :]
        return self.gradient(gradient_points), (self.x.T * p * (1 - p)) @ self.x / len(
            self.y
        )

    def quickly(self, rate, steps, tolerance=1e-10):
        segments = iter_descent_path(
            self.measure, np.zeros((1, 9)), rate, steps, tolerance
        )
        return [weights[0] for segment in segments for weights in segment]

    def literally(self, rate, steps):
        path = [np.zeros(9)]
        for _ in range(steps):
            path.append(path[-1] - rate * self.gradient(path[-1]))
        return path[1:]


@pytest.mark.parametrize(
    "kind", ["plain", "separable", "heavy tails", "collinear", "one class"]
)
@pytest.mark.parametrize("steps", [1000, 3000])
def test_every_step_matches_reference_within_few_passes(kind, steps):
    problem = Problem(kind)
    actual = problem.quickly(0.1, steps)
    expected = problem.literally(0.1, steps)
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-10)
    assert problem.passes <= 12


@pytest.mark.parametrize("steps", [0, 1, 2, 13, 50, 10_000])
def test_matches_reference_for_any_step_count(steps):
    problem = Problem("plain")
    actual = problem.quickly(0.1, steps)
    expected = problem.literally(0.1, steps)
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-10)


@pytest.mark.parametrize("rate", [2.0, 4.0, 30.0])
def test_oscillating_path_satisfies_update_rule(rate):
    problem = Problem("plain")
    path = np.array([np.zeros(9), *problem.quickly(rate, 300)])
    expected = path[:-1] - rate * problem.gradient(path[:-1])
    np.testing.assert_allclose(path[1:], expected, rtol=0, atol=1e-9)
    assert problem.passes <= 300


def test_zero_tolerance_uses_one_pass_per_step():
    problem = Problem("plain")
    actual = problem.quickly(0.1, 25, tolerance=0)
    expected = problem.literally(0.1, 25)
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-15)
    assert problem.passes == 25


def test_gradients_are_evaluated_densely_only_near_path_convergence():
    problem, point_counts = Problem("plain"), []

    def measure_spy(gradient_points, hessian_points):
        point_counts.append((len(gradient_points), len(hessian_points)))
        return problem.measure(gradient_points, hessian_points)

    *_, last_segment = iter_descent_path(
        measure_spy, np.zeros((1, 9)), 0.1, 1000, 1e-10
    )
    np.testing.assert_allclose(
        last_segment[-1, 0], problem.literally(0.1, 1000)[-1], rtol=0, atol=1e-10
    )
    max_coarse_gradients = max(
        num_gradients for num_gradients, num_hessians in point_counts if num_hessians
    )
    assert 2 * max_coarse_gradients < point_counts[-1][0]
