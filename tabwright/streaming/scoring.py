"""Streaming jobs that score incoming listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabwright.models.linear import LinearModel
from tabwright.models.stored import read_model
from tabwright.plans.training import run_fit
from tabwright.runtime import (
    cached,
    run_concurrently,
    new_scratch_path,
    create_small_dataframe,
)
from tabwright.sources import raw_csv
from tabwright.sources.csv_records import read_lines
from tabwright.sources.files import require_disjoint_paths
from tabwright.sources.listings import (
    KEY,
    LABEL,
    FEED_EVENT_SCHEMA,
    FEED_VERSION_COLUMNS,
    SCORING_CSV,
    load_table,
    table_path,
)
from tabwright.sources.saved import load_classifier
from tabwright.streaming.schedule import CATCH_UP, Schedule
from tabwright.streaming.sinks import BatchFolders, UpsertTable


def start_csv_scoring(
    spark: SparkSession,
    source: str,
    model: LinearModel,
    folder: str,
    schedule: Schedule = CATCH_UP,
) -> StreamingQuery:
    """Score the raw CSV files that arrive in ``source``, appending to ``predictions``.

    Columns are matched by name. Invalid lines are appended to ``quarantine``. If a file's header
    is missing a listing column, all of its lines are quarantined and the stream continues.
    """
    require_disjoint_paths(spark, [source], [folder])
    predictions = BatchFolders(spark, f"{folder}/predictions")
    quarantine = BatchFolders(spark, f"{folder}/quarantine")

    def score_batch(lines_df: DataFrame, batch_id: int) -> None:
        other_layouts = SCORING_CSV.other_layouts(raw_csv.get_header_lines(lines_df))
        with cached(
            SCORING_CSV.check(raw_csv.with_layouts(lines_df, other_layouts))
        ) as checked_df:
            listings_df = SCORING_CSV.accepted(checked_df, keep=["file_name"])
            scored_df = model.predict(listings_df, LABEL).select(
                "file_name", KEY, LABEL
            )
            run_concurrently(
                spark,
                lambda: predictions.write(scored_df, batch_id),
                lambda: quarantine.write(SCORING_CSV.rejected(checked_df), batch_id),
            )

    return schedule.start(
        read_lines(schedule.reader(spark), source), folder, score_batch
    )


def read_csv_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return all predictions written so far by :func:`start_csv_scoring`."""
    predictions = BatchFolders(spark, f"{folder}/predictions")
    if batch_ids := predictions.numbers():
        return predictions.read(batch_ids)
    return create_small_dataframe(
        spark, [], f"file_name string, {KEY} bigint, {LABEL} double"
    )


def stream_csv_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived listing files and stream them through the ``logistic_wide`` model."""
    source = new_scratch_path(spark, "arrivals")
    folder = new_scratch_path(spark, "csv-stream")
    model, _ = run_concurrently(
        spark,
        lambda: read_model(load_table(spark, data_dir, "model_terms"), "logistic_wide"),
        lambda: raw_csv.restore_files(
            load_table(spark, data_dir, "score_csv_lines"), source
        ),
    )
    start_csv_scoring(spark, source, model, folder).awaitTermination()
    return read_csv_predictions(spark, folder)


def start_latest_predictions(
    spark: SparkSession,
    feed_path: str,
    model_folder: str,
    folder: str,
    schedule: Schedule = CATCH_UP,
) -> StreamingQuery:
    """Upsert the predicted probability for each listing's latest feed event.

    Uses the preprocessing and model saved in ``model_folder``. Events are scored before
    deduplication, so only four narrow columns are shuffled.
    """
    require_disjoint_paths(spark, [feed_path], [folder])
    events_df = schedule.read_parquet(spark, feed_path, FEED_EVENT_SCHEMA, folder)
    classifier = load_classifier(spark, model_folder)
    scored_df = classifier.predict_proba(
        events_df, LABEL, keep=["event_id", "scraped_at"]
    )
    return schedule.start(
        scored_df, folder, UpsertTable(spark, folder, KEY, FEED_VERSION_COLUMNS).upsert
    )


def read_latest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table maintained by :func:`start_latest_predictions`."""
    return UpsertTable(spark, folder, KEY, FEED_VERSION_COLUMNS).read()


def stream_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the regularised model, then stream the whole feed through it."""
    model_folder = new_scratch_path(spark, "model")
    folder = new_scratch_path(spark, "latest")
    run_fit(spark, table_path(data_dir, "train_listings"), model_folder)
    feed_path = table_path(data_dir, "listing_feed")
    start_latest_predictions(spark, feed_path, model_folder, folder).awaitTermination()
    return read_latest_predictions(spark, folder)
