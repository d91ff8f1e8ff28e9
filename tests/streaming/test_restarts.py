"""Streaming results are unaffected by out-of-order input, micro-batching and crash recovery."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tabwright.models.linear import LinearModel
from tabwright.models.recipe import Recipe
from tabwright.models.rules import Number
from tabwright.operators.keyed import get_latest_records
from tabwright.plans.training import BASELINE_COLUMNS, run_fit
from tabwright.sources.listings import LISTING_SCHEMA, FEED_VERSION_COLUMNS, load_table
from tabwright.sources.saved import load_classifier
from tabwright.streaming import monitoring, monitoring_sql, scoring, training
from tabwright.streaming.schedule import Schedule
from tabwright.streaming.sinks import BatchFolders
from tests.support import plain
from tests.support.compare import assert_matches_sql, assert_same_rows

ONE_FILE_PER_BATCH = Schedule(files_per_batch=1)


@pytest.fixture
def in_three_files(made_up_dir, tmp_path):
    def split_table(table_name):
        arrow_table = pq.read_table(f"{made_up_dir}/{table_name}.parquet")
        source_dir = tmp_path / "arrivals"
        source_dir.mkdir()
        for part in range(3):
            pq.write_table(arrow_table[part::3], source_dir / f"{part}.parquet")
        return str(source_dir)

    return split_table


@pytest.fixture
def run_with_a_crash(monkeypatch):
    """Return a helper that fails a query before or after its second batch write and restarts it."""

    def run(start_query, fail_after_write):
        original_write = BatchFolders.write

        def failing_write(self, df, batch_id):
            if batch_id != 1 or fail_after_write:
                original_write(self, df, batch_id)
            if batch_id == 1:
                raise OSError("the made-up crash")

        with monkeypatch.context() as patch:
            patch.setattr(BatchFolders, "write", failing_write)
            with pytest.raises(StreamingQueryException, match="the made-up crash"):
                start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_feature_drift_recovers_from_crash(
    spark, made_up_dir, in_three_files, run_with_a_crash, tmp_path
):
    input_paths = (
        in_three_files("listing_feed"),
        f"{made_up_dir}/train_listings.parquet",
    )
    output_dir = f"{tmp_path}/out"
    run_with_a_crash(
        lambda: monitoring.start_feature_drift(
            spark, *input_paths, output_dir, ONE_FILE_PER_BATCH
        ),
        fail_after_write=False,
    )
    actual = monitoring.read_feature_drift(spark, output_dir)
    assert_matches_sql(actual, monitoring_sql.STREAM_FEATURE_DRIFT, made_up_dir)


def test_run_metrics_recovers_from_crash(
    spark, made_up_dir, in_three_files, run_with_a_crash, tmp_path
):
    input_paths = (
        in_three_files("run_predictions"),
        f"{made_up_dir}/train_listings.parquet",
    )
    output_dir = f"{tmp_path}/out"
    run_with_a_crash(
        lambda: monitoring.start_run_metrics(
            spark, *input_paths, output_dir, ONE_FILE_PER_BATCH
        ),
        fail_after_write=True,
    )
    actual = monitoring.read_run_metrics(spark, output_dir)
    assert_matches_sql(actual, monitoring_sql.STREAM_RUN_METRICS, made_up_dir)


def test_ols_refresh_does_not_reread_processed_files(
    spark, made_up_dir, in_three_files, tmp_path
):
    staging_dir = Path(in_three_files("train_listings"))
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    for staged_file in staging_dir.iterdir():
        source_file = Path(shutil.copy(staged_file, source_dir))
        training.start_ols_refresh(
            spark, str(source_dir), f"{tmp_path}/out"
        ).awaitTermination()
        source_file.write_text("no longer readable")
    listings = plain.table(made_up_dir, "train_listings")
    complete_rows = listings[list(BASELINE_COLUMNS)].dropna()
    terms = plain.fit_least_squares(complete_rows, listings.expensive).terms()
    actual = training.read_ols_terms(spark, f"{tmp_path}/out")
    assert_same_rows(actual, [(*term, len(complete_rows)) for term in terms])


def test_latest_predictions_recovers_from_crash(
    spark, made_up_dir, in_three_files, run_with_a_crash, tmp_path
):
    feed_dir = in_three_files("listing_feed")
    model_dir = f"{tmp_path}/model"
    output_dir = f"{tmp_path}/out"
    run_fit(
        spark,
        f"{made_up_dir}/train_listings.parquet",
        model_dir,
        Recipe("id", [Number("beds")]),
    )
    run_with_a_crash(
        lambda: scoring.start_latest_predictions(
            spark, feed_dir, model_dir, output_dir, ONE_FILE_PER_BATCH
        ),
        fail_after_write=True,
    )
    latest_df = get_latest_records(
        load_table(spark, made_up_dir, "listing_feed"), "id", FEED_VERSION_COLUMNS
    )
    expected = load_classifier(spark, model_dir).predict_proba(
        latest_df, keep=["event_id", "scraped_at"]
    )
    assert_same_rows(
        scoring.read_latest_predictions(spark, output_dir), expected.collect()
    )


def test_csv_scoring_recovers_from_crash(spark, run_with_a_crash, tmp_path):
    # The malformed line and the invalid header are synthetic test data.
    header = ",".join(LISTING_SCHEMA.names)
    empty_fields = "," * (len(LISTING_SCHEMA) - 1)
    files = {
        "a.csv": [header, f"1{empty_fields}", f"1{empty_fields}", "broken"],
        "b.csv": ["host_id,id", f"2{empty_fields}"],
        "c.csv": [header, f"3{empty_fields}"],
    }
    source_dir = tmp_path / "arrivals"
    output_dir = f"{tmp_path}/out"
    source_dir.mkdir()
    for name, lines in files.items():
        (source_dir / name).write_text("\n".join(lines))
    model = LinearModel({"beds": 1.0}, -2.0, "logistic", fills={"beds": 2.0})
    run_with_a_crash(
        lambda: scoring.start_csv_scoring(
            spark, str(source_dir), model, output_dir, ONE_FILE_PER_BATCH
        ),
        fail_after_write=True,
    )
    expected = [("a.csv", 1, 0.5), ("a.csv", 1, 0.5), ("c.csv", 3, 0.5)]
    assert_same_rows(scoring.read_csv_predictions(spark, output_dir), expected)
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine").select(
        "file_name", "reason"
    )
    assert_same_rows(
        quarantine_df, [("a.csv", "shape"), *[("b.csv", "wrong_header")] * 2]
    )
