"""Compute thousands of full-batch gradient descent steps in a few passes over the data.

A naive implementation needs one pass per step, because each step depends on the previous one. The
iterates follow a smooth path, however, so Newton's method can solve for the whole path at once:

1. Start from an estimate of the path. In one pass, evaluate the exact gradient at a few dozen of
   its steps and the Hessian at a few.
2. Interpolate both to every step and simulate the descent, using the Hessians to correct for
   deviations from the estimate. The simulated path becomes the next estimate.
3. A step has converged once the simulation no longer changes it. Consecutive passes sample
   different steps, so their agreement also validates the interpolation.

Every evaluation uses all rows. Runs of 1,000 or 3,000 steps usually converge in seven to ten
passes. If the learning rate is so large that the path oscillates, progressively shorter segments
are tried. Each pass still finalises at least one step, so the result remains correct.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

# Weights are arrays of shape (models, width). Given two stacks of them, this makes one pass and
# returns the mean gradients at the first and the mean Hessians at the second.
DerivativeFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

_MAX_SEGMENT_STEPS = 4096
_MAX_PASSES_PER_SEGMENT = 16

# Sampling settings: (number of sampled steps, number of nodes per interpolating polynomial).
# Coarse sampling suffices while a pass changes the weights by more than _COARSE_SAMPLING_THRESHOLD.
_ROUGH_GRADIENTS = (12, 6)
_ROUGH_HESSIANS = (4, 2)
_FINE_GRADIENTS, _FINE_HESSIANS = (64, 12), (8, 4)
_COARSE_SAMPLING_THRESHOLD = 0.03

# Each pass cuts the error about 100-fold, so finer gradient sampling only helps once it is small.
# Each setting suffices while a pass changes the weights by more than its key.
_GRADIENT_SAMPLING_BY_THRESHOLD = {
    _COARSE_SAMPLING_THRESHOLD: _ROUGH_GRADIENTS,
    3e-3: (24, 10),
    1e-4: (32, 12),
    3e-6: (48, 12),
}

# Hessians only speed up convergence, so they are reused once the weights change by less than this.
_HESSIAN_REUSE_THRESHOLD = 0.003

# The path's curvature decreases over time, so it is sampled evenly in log(1 + step / _EARLY_STEPS).
_EARLY_STEPS = 8


def iter_descent_path(
    measure: DerivativeFn,
    initial_weights: np.ndarray,
    rate: float,
    steps: int,
    tolerance: float,
) -> Iterator[np.ndarray]:
    """Yield the weights after every step, batched by the pass in which they converge.

    The results match sequential gradient descent to about ``tolerance``. A tolerance of 0 runs
    exactly one step per pass.
    """
    max_length = _MAX_SEGMENT_STEPS if tolerance else 1
    weights, length = initial_weights, max_length
    while steps:
        length = min(length, steps)
        num_converged = 0
        for batch in _solve_segment(measure, weights, rate, length, tolerance):
            yield batch
            weights = batch[-1]
            num_converged = num_converged + len(batch)
        steps -= num_converged
        length = (
            min(2 * length, max_length)
            if num_converged == length
            else max(1, length // 4)
        )


def _solve_segment(
    measure: DerivativeFn,
    initial_weights: np.ndarray,
    rate: float,
    steps: int,
    tolerance: float,
) -> Iterator[np.ndarray]:
    """Yield each pass's newly converged steps, until all converge or the pass limit is reached."""
    estimate = np.repeat(initial_weights[None], steps + 1, axis=0)
    max_delta, has_fine_hessians = np.inf, False
    for pass_index in range(_MAX_PASSES_PER_SEGMENT):
        steps = len(estimate) - 1
        is_coarse = max_delta > _COARSE_SAMPLING_THRESHOLD
        if pass_index == 0:
            gradient_plan = hessian_plan = _SamplingPlan(steps, 1, 1)
        else:
            candidates = (
                sampling
                for threshold, sampling in _GRADIENT_SAMPLING_BY_THRESHOLD.items()
                if max_delta > threshold
            )
            sampling = next(candidates, _FINE_GRADIENTS)
            gradient_plan = _SamplingPlan(
                steps, *sampling, staggered=pass_index % 2 == 1
            )
            hessian_plan = _SamplingPlan(
                steps, *(_ROUGH_HESSIANS if is_coarse else _FINE_HESSIANS)
            )

        sample_points = estimate[gradient_plan.nodes]
        if has_fine_hessians and max_delta < _HESSIAN_REUSE_THRESHOLD:
            gradients, _ = measure(sample_points, estimate[:0])
        else:
            gradients, hessians = measure(sample_points, estimate[hessian_plan.nodes])
            hessian_coeffs = hessian_plan.weights
            has_fine_hessians = not is_coarse
        step_gradients, expansion_points = map(
            gradient_plan.interpolate, (gradients, sample_points)
        )
        path = _simulate_descent(
            estimate[0],
            rate,
            step_gradients,
            expansion_points,
            hessians,
            hessian_coeffs[-steps:],
        )

        deltas = np.abs(path - estimate).max(axis=(1, 2))
        num_converged = int(np.argmax(np.append(deltas, np.inf) > tolerance)) - 1
        if num_converged in gradient_plan.nodes:
            # The next step is also final: it starts from converged weights with an exact gradient.
            num_converged += 1
        yield path[1 : num_converged + 1]
        if num_converged == steps:
            return
        estimate, max_delta = path[num_converged:], deltas.max()


def _simulate_descent(
    initial_weights: np.ndarray,
    rate: float,
    gradients: np.ndarray,
    expansion_points: np.ndarray,
    hessians: np.ndarray,
    hessian_coeffs: np.ndarray,
) -> np.ndarray:
    """Simulate descent, linearising each step's gradient with an interpolated Hessian."""
    # With many features, reading the Hessians dominates the cost. Each step therefore reads only
    # those it interpolates between, in the single precision in which they were computed.
    hessians = hessians.astype(np.float32)
    is_nonzero = hessian_coeffs != 0
    starts = is_nonzero.argmax(axis=1)
    stops = is_nonzero.shape[1] - is_nonzero[:, ::-1].argmax(axis=1)
    path = np.repeat(initial_weights[None], len(gradients) + 1, axis=0)
    with np.errstate(over="ignore", invalid="ignore"):
        for step, window in enumerate(map(slice, starts, stops)):
            products = np.matvec(
                hessians[window],
                (path[step] - expansion_points[step]).astype(np.float32),
            )
            correction = (
                hessian_coeffs[step, window] @ products.reshape(len(products), -1)
            ).reshape(initial_weights.shape)
            path[step + 1] = path[step] - rate * (gradients[step] + correction)

    # The simulation can diverge from a poor estimate, so clip it to the range descent could reach.
    radius = rate * len(path) * np.abs(gradients).max()
    return np.clip(
        np.nan_to_num(path, copy=False),
        initial_weights - radius,
        initial_weights + radius,
        out=path,
    )


class _SamplingPlan:
    """The steps to sample (``nodes``) and their interpolation ``weights`` for every step."""

    def __init__(
        self, steps: int, count: int, order: int, staggered: bool = False
    ) -> None:
        times = np.log1p(np.arange(steps) / _EARLY_STEPS)
        if count == 1 or steps <= count:
            self.nodes = np.arange(min(count, steps))
        else:
            fractions = np.arange(count - 1) + (0.5 if staggered else 0.0)
            fractions = np.r_[0, fractions / (count - 1), 1]
            # Sine spacing clusters nodes near the end, where interpolation is one-sided.
            node_times = times[-1] * np.sin(1.1 * fractions) / np.sin(1.1)
            self.nodes = np.unique(
                np.rint(_EARLY_STEPS * np.expm1(node_times)).astype(int)
            )
        self.weights = _compute_lagrange_weights(
            times[self.nodes], times, min(order, len(self.nodes))
        )

    def interpolate(self, node_values: np.ndarray) -> np.ndarray:
        """Interpolate the values at the nodes to every step."""
        return np.tensordot(self.weights, node_values, 1)


def _compute_lagrange_weights(
    nodes: np.ndarray, times: np.ndarray, order: int
) -> np.ndarray:
    """Return the Lagrange interpolation weights for each time over its ``order`` nearest nodes."""
    window_start = np.clip(
        np.searchsorted(nodes, times) - order // 2, 0, len(nodes) - order
    )
    weights = np.zeros((len(times), len(nodes)))
    neighbours = nodes[window_start + np.arange(order)[:, None]]
    for index, node in enumerate(neighbours):
        other_nodes = np.delete(neighbours, index, axis=0)
        basis = ((times - other_nodes) / (node - other_nodes)).prod(axis=0)
        weights[np.arange(len(times)), window_start + index] = basis
    return weights
