"""Jobs that evaluate prediction runs from external models against the ground-truth labels.

A run may contain duplicate rows, which are always counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, inline, struct

from tabwright.functions import sql
from tabwright.operators import keyed, metrics, ranking
from tabwright.operators.columns import drop_null_rows
from tabwright.operators.splits import KFold
from tabwright.plans.reporting import JobResult, finalize_job
from tabwright.runtime import new_scratch_path
from tabwright.sources.files import require_disjoint_paths
from tabwright.sources.listings import (
    KEY,
    LABEL,
    RUN_PREDICTION_SCHEMA,
    load_table,
    table_path,
)
from tabwright.sources.tables import read_table, write_table

RUN = "run_name"
PREDICTION = "prediction"


def top_k_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-scoring listings for each run."""
    predictions_df = _select_predictions(
        drop_null_rows(load_table(spark, data_dir, "run_predictions"), [LABEL])
    )
    top_df = ranking.top_k_distinct(
        predictions_df, 100, [desc(PREDICTION), KEY], by=[RUN]
    )
    return top_df.select(RUN, "position", KEY, col(PREDICTION).alias(LABEL))


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's predictions for its five lowest ids."""
    predictions_df = _select_predictions(load_table(spark, data_dir, "run_predictions"))
    head_df = ranking.top_k_distinct(predictions_df, 5, [KEY], by=[RUN])
    return head_df.select(RUN, "position", KEY, col(PREDICTION).alias(LABEL))


def attach_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the ``run_a`` predictions to the listings, keeping unmatched rows from both sides."""
    predictions_df = _get_run_predictions(
        load_table(spark, data_dir, "run_predictions"), "run_a"
    )
    listings_df = load_table(spark, data_dir, "train_listings")
    selected_df = listings_df.select(KEY, "host_id", "room_type", "accommodates", LABEL)
    return keyed.attach_columns(
        selected_df, predictions_df, KEY, sides=("listings", "predictions")
    )


def run_rerun_check(
    spark: SparkSession,
    predictions_path: str,
    output_path: str,
    run_name: str,
    rerun_name: str,
) -> JobResult:
    """Write a per-listing comparison of two runs and report whether they ``agree``."""
    require_disjoint_paths(spark, [predictions_path], [output_path])
    raw_df = read_table(spark, predictions_path, RUN_PREDICTION_SCHEMA)
    run_df = _get_run_predictions(raw_df, run_name)
    rerun_df = _get_run_predictions(raw_df, rerun_name)
    comparison_df = write_table(
        keyed.compare_values(run_df, rerun_df, KEY, PREDICTION), output_path
    )
    status_counts = dict(comparison_df.groupBy("status").count().collect())
    report = {"agree": status_counts.keys() <= {"close"}, "listings": status_counts}
    return finalize_job("rerun check", comparison_df, report, output_path)


def tables_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether ``run_b`` reproduces each prediction of ``run_a`` within numeric tolerance."""
    paths = table_path(data_dir, "run_predictions"), new_scratch_path(
        spark, "rerun-check"
    )
    return run_rerun_check(spark, *paths, "run_a", "run_b").table


def mean_squared_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's mean squared error and count rows missing a label or a prediction."""
    predictions_df = _deduplicate_predictions(
        load_table(spark, data_dir, "run_predictions")
    )
    labels_df = load_table(spark, data_dir, "train_listings").select(KEY, LABEL)
    joined_df = predictions_df.join(labels_df, KEY, "left")
    return metrics.mean_squared_error(
        joined_df, LABEL, PREDICTION, [RUN]
    ).withColumnsRenamed({"n_unlabelled": "n_unknown", "n_unscored": "n_missing"})


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's mean cross-entropy."""
    return metrics.log_loss(
        _load_labelled_predictions(spark, data_dir), LABEL, PREDICTION, [RUN]
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's per-class precision, recall, F1 and support, plus averages and accuracy."""
    return metrics.classification_report(
        _load_labelled_predictions(spark, data_dir), LABEL, PREDICTION, [RUN]
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's classification errors in 1% threshold steps, for threshold tuning."""
    sweep_df = metrics.threshold_sweep(
        _load_labelled_predictions(spark, data_dir), LABEL, PREDICTION, [RUN], steps=100
    )
    return sweep_df.withColumnRenamed("step", "threshold_pct")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC AUC, for both its scores and its hard 0/1 predictions."""
    return metrics.roc_auc(
        _load_labelled_predictions(spark, data_dir), LABEL, PREDICTION, [RUN]
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's ROC AUC to within 0.004, without sorting its predictions."""
    return metrics.approx_roc_auc(
        _load_labelled_predictions(spark, data_dir), LABEL, PREDICTION, [RUN]
    )


def roc_auc_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC per run and host. Groups are skewed, from one listing to a large agency."""
    with_host_df = _load_labelled_predictions(spark, data_dir).filter(
        "host_id IS NOT NULL"
    )
    return metrics.roc_auc(with_host_df, LABEL, PREDICTION, [RUN, "host_id"]).drop(
        "auc_hard"
    )


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's ROC AUC across ten folds, to separate real differences from noise."""
    labels_df = load_table(spark, data_dir, "train_listings").select(KEY, LABEL)
    folds_df = KFold.exact(labels_df, KEY).assign(labels_df)
    joined_df = _deduplicate_predictions(
        load_table(spark, data_dir, "run_predictions")
    ).join(folds_df, KEY)
    fold_auc_df = metrics.roc_auc(joined_df, LABEL, PREDICTION, [RUN, "fold"])
    return metrics.score_summary(fold_auc_df, "auc", [RUN])


def _select_predictions(raw_df: DataFrame) -> DataFrame:
    """Select the run name, listing key and ``prediction``, converting NaN to null."""
    return raw_df.selectExpr(RUN, KEY, f"{sql.number(LABEL)} AS {PREDICTION}")


def _deduplicate_predictions(raw_df: DataFrame) -> DataFrame:
    """Drop duplicate rows, leaving one ``prediction`` per run and listing.

    Rows are grouped by the join key alone, so that a join with the labels needs no second shuffle.
    """
    by_run = collect_set(struct(RUN, PREDICTION)).alias("by_run")
    return (
        _select_predictions(raw_df)
        .groupBy(KEY)
        .agg(by_run)
        .select(KEY, inline("by_run"))
    )


def _get_run_predictions(raw_df: DataFrame, run_name: str) -> DataFrame:
    run_df = _select_predictions(raw_df.filter(col(RUN) == run_name))
    return run_df.groupBy(KEY).agg(F.max(PREDICTION).alias(PREDICTION))


def _load_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated predictions, inner-joined with each listing's host and label."""
    labels_df = load_table(spark, data_dir, "train_listings").select(
        KEY, "host_id", LABEL
    )
    return _deduplicate_predictions(
        load_table(spark, data_dir, "run_predictions")
    ).join(labels_df, KEY)
