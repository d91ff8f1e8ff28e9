"""Long-running gradient descent with checkpointing and loss tracking."""

from __future__ import annotations

import itertools
from dataclasses import asdict, dataclass, replace
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from tabwright.models.classifier import TrainingSet, require_trainable
from tabwright.models.kernels import LossQuery, ModelView
from tabwright.models.logistic import GradientDescent
from tabwright.sources.files import Location


@dataclass(frozen=True)
class DescentCheckpoint:
    """The model state after ``step`` steps. The first element of ``weights`` is the intercept."""

    step: int
    log_loss: float
    gradient_norm: float
    weights: list[float]


def trace_descent(
    training: TrainingSet,
    solver: GradientDescent,
    checkpoint_dir: str,
    interval: int = 100,
) -> list[DescentCheckpoint]:
    """Run gradient descent, checkpointing at the start, the end and every ``interval`` steps.

    If ``checkpoint_dir`` already contains checkpoints, training resumes from the latest. The loss
    is the mean log loss, with log(0) treated as 0.
    """
    require_trainable(training, solver)
    spark = training.matrix.blocks.sparkSession
    view = training.projection().view(ModelView())
    config = _checkpoint_config(training, solver)
    trace = [
        saved
        for saved in _load(spark, checkpoint_dir, config)
        if saved.step <= solver.steps
    ]

    def save_checkpoints(weights_by_step: dict[int, np.ndarray]) -> None:
        for checkpoint in _evaluate_checkpoints(training, view, weights_by_step):
            data = {"milestone": asdict(checkpoint), "setting": config}
            Location(
                spark, f"{checkpoint_dir}/step-{checkpoint.step:09d}.json"
            ).write_json(data)
            trace.append(checkpoint)

    if not trace:
        save_checkpoints({0: np.zeros(view.width)})
    resumed_solver = replace(solver, steps=solver.steps - trace[-1].step)
    steps = itertools.count(trace[-1].step + 1)
    for batch in resumed_solver.path(
        training.matrix, view, np.array(trace[-1].weights)
    ):
        iterates = zip(batch, steps, strict=False)
        save_checkpoints(
            {
                step: w
                for w, step in iterates
                if step % interval == 0 or step == solver.steps
            }
        )
    return trace


def _evaluate_checkpoints(
    training: TrainingSet, view: ModelView, weights_by_step: dict[int, np.ndarray]
) -> list[DescentCheckpoint]:
    if not weights_by_step:
        return []
    weights = np.array(list(weights_by_step.values()))
    (sums,) = training.matrix.probe([LossQuery(view, weights, weights[:0], weights)])
    losses = (sums.lenient_losses / sums.rows).tolist()
    norms = np.linalg.norm(sums.gradients / sums.rows, axis=1).tolist()
    return list(
        map(DescentCheckpoint, weights_by_step, losses, norms, weights.tolist())
    )


def _checkpoint_config(
    training: TrainingSet, solver: GradientDescent
) -> dict[str, Any]:
    """Return the learning rate and data fingerprint that must match to resume from a checkpoint."""
    comoments = training.summary.complete
    return {
        "features": list(comoments.columns),
        "numbers": [
            solver.rate,
            comoments.count,
            comoments.label_mean,
            *comoments.means.tolist(),
        ],
    }


def _load(
    spark: SparkSession, checkpoint_dir: str, config: dict[str, Any]
) -> list[DescentCheckpoint]:
    checkpoints = []
    for filename in Location(spark, checkpoint_dir).find("step-*.json"):
        data = Location(spark, f"{checkpoint_dir}/{filename}").read_json()
        saved_config = data["setting"]
        if saved_config["features"] != config["features"] or not np.allclose(
            saved_config["numbers"], config["numbers"], rtol=1e-11, atol=1e-11
        ):
            raise ValueError(
                f"{checkpoint_dir} holds a descent on other rows or at another rate"
            )
        checkpoints.append(DescentCheckpoint(**data["milestone"]))
    return checkpoints
