"""Run listing jobs from the command line. Tables are Parquet unless the path ends in .csv."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabwright import catalog
from tabwright.models.logistic import GradientDescent, Newton, Solver
from tabwright.models.pca import Reduction
from tabwright.models.recipe import Recipe
from tabwright.models.stored import read_model
from tabwright.plans import (
    comparison,
    evaluation,
    loading,
    preparation,
    recipes,
    saved_models,
    scoring,
    training,
    validation,
)
from tabwright.plans.reporting import JobResult, logger
from tabwright.runtime import session_builder
from tabwright.sources.csv import read_csv
from tabwright.sources.listings import MODEL_TERM_SCHEMA, SCORING_CSV, TRAINING_CSV
from tabwright.sources.raw_csv import load_csv, load_exports
from tabwright.sources.saved import load_recipe
from tabwright.sources.tables import read_table
from tabwright.streaming.monitoring import start_feature_drift, start_run_metrics
from tabwright.streaming.schedule import Schedule
from tabwright.streaming.scoring import start_csv_scoring, start_latest_predictions
from tabwright.streaming.training import start_ols_refresh

_OPTIONS: dict[str, dict[str, Any]] = {
    "--recipe": {
        "help": f"{', '.join(recipes.BUILDERS)}, or the path of a recipe in JSON"
    },
    "--as-of": {
        "default": recipes.AS_OF,
        "help": "the day up to which tenure is counted",
    },
    "--solver": {"choices": ["descent", "newton"], "default": "descent"},
    "--rate": {"type": float, "default": 0.1, "help": "the size of a gradient step"},
    "--steps": {"type": int, "default": 1000, "help": "the number of gradient steps"},
    "--penalty": {
        "type": float,
        "default": 1.0,
        "help": "the L2 penalty of the newton solver",
    },
    "--components": {"type": int, "help": "reduce to this many principal components"},
    "--keep": {
        "type": int,
        "help": "keep this many components, those most related to the label",
    },
    "--folds": {"type": int, "default": 10},
    "--seed": {"type": int, "default": 2023},
    "--leak-free": {
        "action": "store_true",
        "help": "learn every step inside each fold",
    },
    "--training-statistics": {
        "action": "store_true",
        "help": "fill and scale new listings as in training, not by their own statistics",
    },
    "--quarantine": {
        "help": "read both inputs as raw CSV files and set bad lines aside here"
    },
    "--gaps": {"help": "list the listings that are left with a null feature here"},
    "--single-file": {
        "action": "store_true",
        "help": "write one CSV file, through one task",
    },
    "--carry": {
        "nargs": "*",
        "default": [],
        "help": "columns to copy unchanged, such as a label",
    },
    "--unlabelled": {"action": "store_true", "help": "the files have no label column"},
    "--multi-line": {
        "action": "store_true",
        "help": "quoting is sound and records may span lines",
    },
    "--threshold": {
        "type": float,
        "default": 0.5,
        "help": "class 1 lies strictly above this",
    },
    "--every": {"help": "keep running, with a batch this often, such as '5 minutes'"},
    "--files-per-batch": {"type": int, "default": Schedule.files_per_batch},
    "--save": {"help": "also write the result to this new Parquet folder"},
}
_RECIPE_OPTIONS = "--recipe --as-of"
_MODEL_OPTIONS = (
    f"{_RECIPE_OPTIONS} --solver --rate --steps --penalty --components --keep"
)
_STREAM_OPTIONS = "--every --files-per-batch"

_CommandHandler = Callable[
    [SparkSession, Namespace], DataFrame | JobResult | StreamingQuery
]
_COMMANDS: list[tuple[str, dict[str, Any], _CommandHandler]] = []


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in catalog.jobs().items():
            print(f"{name}: {_get_docstring_summary(job)}")
        return

    logging.basicConfig(format="%(message)s")
    logger.setLevel(logging.INFO)
    spark_conf = dict(entry.split("=", 1) for entry in args.conf)
    builder = (
        session_builder().appName(f"tabwright {args.command}").config(map=spark_conf)
    )
    result = args.action(builder.getOrCreate(), args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
        return
    result_df = result.table if isinstance(result, JobResult) else result
    if getattr(args, "save", None):
        result_df.write.parquet(args.save)
        result_df = result_df.sparkSession.read.parquet(args.save)
    result_df.show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tabwright", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="Name the jobs that 'run' knows.")
    for usage, defaults, handler in _COMMANDS:
        name, *arguments = usage.split()
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        for argument in arguments:
            subparser.add_argument(argument, **_OPTIONS.get(argument, {}))
        subparser.set_defaults(action=handler, **defaults)
    return parser


def _register_command(
    usage: str, **defaults: Any
) -> Callable[[_CommandHandler], _CommandHandler]:
    """Register a subcommand. ``usage`` lists its name, positional args and ``_OPTIONS`` flags."""

    def decorator(handler: _CommandHandler) -> _CommandHandler:
        _COMMANDS.append((usage, defaults, handler))
        return handler

    return decorator


@_register_command("run job data_dir --save")
def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a job on a data directory with its default settings."""
    jobs = catalog.jobs()
    if args.job not in jobs:
        raise SystemExit(f"there is no job named {args.job}; try 'tabwright list'")
    return jobs[args.job](spark, args.data_dir)


@_register_command(
    f"score train score output {_MODEL_OPTIONS} --training-statistics --single-file --gaps --quarantine",
    recipe="scored",
)
def _score(spark: SparkSession, args: Namespace) -> JobResult:
    """Train on labelled listings, score unlabelled listings and write the probabilities as CSV."""
    job = scoring.ScoringJob(
        *_build_model_config(spark, args),
        not args.training_statistics,
        args.single_file,
    )
    paths = args.train, args.score, args.output
    if args.quarantine:
        return job.run_on_raw_csv(spark, *paths, args.quarantine, args.gaps)
    return job.run(spark, *paths, args.gaps)


@_register_command(
    f"fit train model {_MODEL_OPTIONS}", recipe="scored", solver="newton"
)
def _fit(spark: SparkSession, args: Namespace) -> JobResult:
    """Fit the preprocessing steps and model, and save them to a directory."""
    return training.run_fit(
        spark, args.train, args.model, *_build_model_config(spark, args)
    )


@_register_command("apply model score output --single-file")
def _apply(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score listings with a saved model and its preprocessing, and write probabilities as CSV."""
    return scoring.run_saved_model(
        spark, args.model, args.score, args.output, args.single_file
    )


@_register_command("classify model score --threshold --save")
def _classify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Classify listings as expensive or not using a saved model and its preprocessing."""
    return saved_models.run_classification(
        spark, args.model, args.score, args.threshold
    )


@_register_command(
    f"fit-linear train model {_RECIPE_OPTIONS} --rate --steps",
    recipe="compact",
    rate=0.01,
    steps=5000,
)
def _fit_linear(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit linear models by gradient descent and OLS, and save them with their preprocessing."""
    fit_args = _load_recipe_from_args(spark, args), args.rate, args.steps
    return saved_models.run_linear_fit(spark, args.train, args.model, *fit_args)


@_register_command("apply-linear model score --save")
def _apply_linear(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score listings with saved linear models."""
    return saved_models.run_linear_prediction(spark, args.model, args.score)


@_register_command(
    f"fit-components train model {_RECIPE_OPTIONS} --components",
    recipe="onehot",
    components=42,
)
def _fit_components(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit a PCA model and save it with its preprocessing."""
    fit_args = _load_recipe_from_args(spark, args), args.components
    return saved_models.run_component_fit(spark, args.train, args.model, *fit_args)


@_register_command("project model score --save")
def _project(spark: SparkSession, args: Namespace) -> DataFrame:
    """Project listings onto saved principal components."""
    return saved_models.run_projection(spark, args.model, args.score)


@_register_command(
    f"ablate train {_RECIPE_OPTIONS} --rate --steps --save", recipe="scored"
)
def _ablate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a feature ablation, measuring the effect of dropping each feature."""
    solver = GradientDescent(args.rate, args.steps)
    return validation.run_ablation(
        spark, args.train, _load_recipe_from_args(spark, args), solver
    )


@_register_command(f"prepare input output {_RECIPE_OPTIONS} --carry", recipe="scored")
def _prepare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply a recipe to any table and write the standardised features."""
    recipe = _load_recipe_from_args(spark, args)
    return preparation.run_preparation(
        spark, args.input, args.output, recipe, args.carry
    )


@_register_command(
    f"cross-validate train {_MODEL_OPTIONS} --folds --seed --leak-free --save",
    recipe="scored",
)
def _cross_validate(spark: SparkSession, args: Namespace) -> DataFrame | JobResult:
    """Compute a model's ROC AUC with shuffled k-fold cross-validation."""
    cv_args = *_build_model_config(spark, args), args.folds, args.seed
    if args.leak_free:
        return validation.run_leak_free_validation(spark, args.train, None, *cv_args)
    return validation.run_cross_validation(spark, args.train, *cv_args)


@_register_command(f"compare-models train {_RECIPE_OPTIONS} --save", recipe="compact")
def _compare_models(spark: SparkSession, args: Namespace) -> JobResult:
    """Compare gradient descent with exact solvers on a hold-out split."""
    return comparison.run_model_comparison(
        spark, args.train, recipe=_load_recipe_from_args(spark, args)
    )


@_register_command(
    f"compare-projections train {_RECIPE_OPTIONS} --save", recipe="scored"
)
def _compare_projections(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare correlation-based and covariance-based PCA."""
    return comparison.run_projection_comparison(
        spark, args.train, _load_recipe_from_args(spark, args)
    )


@_register_command("regress train --rate --steps --save", rate=0.005, steps=6000)
def _regress(spark: SparkSession, args: Namespace) -> JobResult:
    """Fit the baseline regression on complete cases by gradient descent and OLS."""
    return training.run_complete_case_regression(
        spark, args.train, None, args.rate, args.steps
    )


@_register_command(
    f"loss-curve train progress {_RECIPE_OPTIONS} --rate --steps --save",
    recipe="compact",
)
def _loss_curve(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute the gradient descent loss curve, resuming from the progress directory."""
    solver = GradientDescent(args.rate, args.steps)
    return training.run_loss_curve(
        spark, args.train, args.progress, _load_recipe_from_args(spark, args), solver
    )


@_register_command("read-csv source --save")
def _read_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a well-formed CSV file or directory, inferring the schema from all records."""
    return read_csv(spark, args.source)


@_register_command("load-csv source table quarantine --unlabelled --multi-line")
def _load_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load raw listing CSV files into a typed table, quarantining malformed lines."""
    record_format = SCORING_CSV if args.unlabelled else TRAINING_CSV
    loader = load_exports if args.multi_line else load_csv
    return loader(spark, args.source, record_format, args.table, args.quarantine)


@_register_command("export input output --single-file")
def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export a table as CSV that round-trips losslessly."""
    return loading.run_export(spark, args.input, args.output, args.single_file)


@_register_command("merge listings feed output")
def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the latest feed record for each listing into the listings and write the result."""
    return loading.run_merge(spark, args.listings, args.feed, args.output)


@_register_command("check-rerun predictions output run rerun")
def _check_rerun(spark: SparkSession, args: Namespace) -> JobResult:
    """Check whether one prediction run reproduces another."""
    return evaluation.run_rerun_check(
        spark, args.predictions, args.output, args.run, args.rerun
    )


@_register_command(f"stream-csv source terms model_name folder {_STREAM_OPTIONS}")
def _stream_csv(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Score incoming CSV files with a model loaded from a table of model terms."""
    model = read_model(
        read_table(spark, args.terms, MODEL_TERM_SCHEMA), args.model_name
    )
    return start_csv_scoring(
        spark, args.source, model, args.folder, _build_schedule(args)
    )


@_register_command(f"stream-latest feed model folder {_STREAM_OPTIONS}")
def _stream_latest(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain each listing's latest probability using a saved model and its preprocessing."""
    return start_latest_predictions(
        spark, args.feed, args.model, args.folder, _build_schedule(args)
    )


@_register_command(f"stream-drift feed train folder {_STREAM_OPTIONS}")
def _stream_drift(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain a daily table of feature drift between the feed and the training data."""
    return start_feature_drift(
        spark, args.feed, args.train, args.folder, _build_schedule(args)
    )


@_register_command(f"stream-metrics predictions train folder {_STREAM_OPTIONS}")
def _stream_metrics(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain a daily table of error metrics for each prediction run."""
    return start_run_metrics(
        spark, args.predictions, args.train, args.folder, _build_schedule(args)
    )


@_register_command(f"stream-ols train folder {_STREAM_OPTIONS}")
def _stream_ols(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Refresh the baseline OLS regression as labelled listings arrive."""
    return start_ols_refresh(spark, args.train, args.folder, _build_schedule(args))


def _load_recipe_from_args(spark: SparkSession, args: Namespace) -> Recipe:
    if args.recipe in recipes.BUILDERS:
        return recipes.BUILDERS[args.recipe](args.as_of)
    return load_recipe(spark, args.recipe)


def _build_model_config(
    spark: SparkSession, args: Namespace
) -> tuple[Recipe, Solver, Reduction | None]:
    if args.keep is not None and args.components is None:
        raise SystemExit("--keep needs --components")
    gradient_descent = GradientDescent(args.rate, args.steps)
    return (
        _load_recipe_from_args(spark, args),
        Newton(args.penalty) if args.solver == "newton" else gradient_descent,
        None if args.components is None else Reduction(args.components, args.keep),
    )


def _build_schedule(args: Namespace) -> Schedule:
    return Schedule(args.every, args.files_per_batch)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
