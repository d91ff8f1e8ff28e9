"""Daily monitoring tables for feature drift in incoming listings and per-run prediction quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tabwright.functions import sql
from tabwright.operators import metrics
from tabwright.operators.columns import drop_null_rows, numbers, stack
from tabwright.operators.moments import collect_moments
from tabwright.runtime import new_scratch_path
from tabwright.sources.files import require_disjoint_paths
from tabwright.sources.listings import (
    KEY,
    LABEL,
    NUMBER_COLUMNS,
    FEED_EVENT_SCHEMA,
    RUN_PREDICTION_SCHEMA,
    read_listings,
    table_path,
)
from tabwright.streaming.lookups import partition_by_key, start_with_cached_table
from tabwright.streaming.schedule import CATCH_UP, Schedule
from tabwright.streaming.sinks import DailyTotals


def start_feature_drift(
    spark: SparkSession,
    feed_path: str,
    train_path: str,
    output_dir: str,
    schedule: Schedule = CATCH_UP,
) -> StreamingQuery:
    """Start a stream that tracks each numeric column's daily missing count, mean and drift.

    Drift is the shift from the training mean, measured in training standard deviations.
    """
    require_disjoint_paths(spark, [feed_path, train_path], [output_dir])
    train_moments = collect_moments(
        read_listings(spark, train_path, NUMBER_COLUMNS), NUMBER_COLUMNS
    )
    means = sql.array(moments.mean for moments in train_moments.values())
    stddevs = sql.array(moments.deviation() for moments in train_moments.values())

    def aggregate_batch(events_df: DataFrame) -> DataFrame:
        unpivoted_df = stack(
            events_df, numbers(events_df, NUMBER_COLUMNS).values(), ["scraped_day"]
        )
        return unpivoted_df.groupBy("scraped_day", "slot").agg(
            expr("count(*) AS n_events"),
            expr("count_if(value IS NULL) AS n_missing"),
            expr("sum(value) AS total"),
        )

    def derive_metrics(totals_df: DataFrame) -> DataFrame:
        return totals_df.selectExpr(
            "*",
            f"{sql.array(NUMBER_COLUMNS)}[slot] AS column_name",
            "try_divide(total, n_events - n_missing) AS mean",
        ).selectExpr(
            "*", f"try_divide(mean - {means}[slot], {stddevs}[slot]) AS mean_shift"
        )

    events_df = schedule.read_parquet(
        spark, feed_path, FEED_EVENT_SCHEMA, output_dir
    ).selectExpr("event_id", "date(scraped_at) AS scraped_day", *NUMBER_COLUMNS)
    sink = DailyTotals(
        spark,
        output_dir,
        identity=["event_id"],
        day="scraped_day",
        by=["scraped_day", "slot"],
        tally=aggregate_batch,
        derive=derive_metrics,
    )
    return schedule.start(events_df, output_dir, sink.add)


def read_feature_drift(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the table maintained by :func:`start_feature_drift`."""
    daily_df = DailyTotals.table(spark, output_dir).read_latest()
    return daily_df.select(
        "scraped_day", "column_name", "n_events", "n_missing", "mean", "mean_shift"
    )


def stream_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire feed and return its daily drift from the training listings."""
    input_paths = table_path(data_dir, "listing_feed"), table_path(
        data_dir, "train_listings"
    )
    output_dir = new_scratch_path(spark, "drift")
    start_feature_drift(spark, *input_paths, output_dir).awaitTermination()
    return read_feature_drift(spark, output_dir)


def start_run_metrics(
    spark: SparkSession,
    predictions_path: str,
    train_path: str,
    output_dir: str,
    schedule: Schedule = CATCH_UP,
) -> StreamingQuery:
    """Start a stream that tracks each run's daily confusion matrix, accuracy and MSE.

    Labels are read and shuffled once at startup, so each micro-batch shuffles only its own rows.
    """
    require_disjoint_paths(spark, [predictions_path, train_path], [output_dir])
    labels_df = partition_by_key(read_listings(spark, train_path, [KEY, LABEL]), KEY)
    group_columns = ["run_name", "scored_day"]

    def aggregate_batch(predictions_df: DataFrame) -> DataFrame:
        return metrics.confusion_counts(
            predictions_df.join(labels_df, KEY), LABEL, "prediction", group_columns
        )

    def derive_metrics(totals_df: DataFrame) -> DataFrame:
        return totals_df.selectExpr(
            "*",
            f"{metrics.ACCURACY} AS accuracy",
            "squared_error / (tp + fp + fn + tn) AS mse",
        )

    source_df = schedule.read_parquet(
        spark, predictions_path, RUN_PREDICTION_SCHEMA, output_dir
    )
    predictions_df = drop_null_rows(source_df, [LABEL]).selectExpr(
        "run_name", KEY, "date(scored_at) AS scored_day", f"{LABEL} AS prediction"
    )
    sink = DailyTotals(
        spark,
        output_dir,
        identity=["run_name", KEY],
        day="scored_day",
        by=group_columns,
        tally=aggregate_batch,
        derive=derive_metrics,
    )
    return start_with_cached_table(
        labels_df, lambda: schedule.start(predictions_df, output_dir, sink.add)
    )


def read_run_metrics(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the table maintained by :func:`start_run_metrics`."""
    return DailyTotals.table(spark, output_dir).read_latest().drop("squared_error")


def stream_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available predictions and return each run's daily metrics."""
    input_paths = table_path(data_dir, "run_predictions"), table_path(
        data_dir, "train_listings"
    )
    output_dir = new_scratch_path(spark, "run-metrics")
    start_run_metrics(spark, *input_paths, output_dir).awaitTermination()
    return read_run_metrics(spark, output_dir)
