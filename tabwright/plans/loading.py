"""Listing ingestion and export: raw CSV loads, CSV exports and upserts from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators.columns import select_columns
from tabwright.operators.keyed import upsert
from tabwright.runtime import new_scratch_path
from tabwright.sources import raw_csv
from tabwright.sources.csv import read_csv, write_csv
from tabwright.sources.files import require_disjoint_paths
from tabwright.sources.listings import (
    EXTRA_EXPORT_COLUMNS,
    KEY,
    LABELLED_LISTING_SCHEMA,
    LISTING_SCHEMA,
    FEED_EVENT_SCHEMA,
    FEED_VERSION_COLUMNS,
    TRAINING_CSV,
    load_table,
    table_path,
)
from tabwright.sources.tables import read_table, write_table


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore and load the archived training files, quarantining invalid lines."""
    scratch_dir = new_scratch_path(spark, "csv-load")
    raw_csv.restore_files(
        load_table(spark, data_dir, "train_csv_lines"), f"{scratch_dir}/files"
    )
    return raw_csv.load_csv(
        spark,
        f"{scratch_dir}/files",
        TRAINING_CSV,
        f"{scratch_dir}/listings",
        f"{scratch_dir}/quarantine",
    )


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the archived training lines that fail validation, with the reason."""
    checked_df = TRAINING_CSV.check(
        _load_archived_lines(spark, data_dir), skip_sound=True
    )
    return write_table(
        TRAINING_CSV.rejected(checked_df), new_scratch_path(spark, "quarantine")
    )


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from all archived lines and report why a column is not numeric."""
    return TRAINING_CSV.infer_types(_load_archived_lines(spark, data_dir))


def csv_read_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the exported CSV files and read them with schema inference.

    Column order varies between files, so known columns are returned first, in their canonical
    order.
    """
    df = read_csv(spark, _restore_exports(spark, data_dir))
    known_columns = [
        name
        for name in [*LABELLED_LISTING_SCHEMA.names, *EXTRA_EXPORT_COLUMNS]
        if name in df.columns
    ]
    return select_columns(df, list(dict.fromkeys([*known_columns, *df.columns])))


def csv_load_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the exported files and load listing columns by name, quarantining invalid records."""
    scratch_dir = new_scratch_path(spark, "export-load")
    output_paths = f"{scratch_dir}/listings", f"{scratch_dir}/quarantine"
    return raw_csv.load_exports(
        spark, _restore_exports(spark, data_dir), TRAINING_CSV, *output_paths
    )


def run_export(
    spark: SparkSession, input_path: str, output_path: str, single_file: bool = False
) -> DataFrame:
    """Export a table as CSV, overwriting existing output, and read it back with the same schema."""
    require_disjoint_paths(spark, [input_path], [output_path])
    return write_csv(read_table(spark, input_path), output_path, single_file)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the unlabelled listings as CSV and return the written data."""
    return write_csv(
        load_table(spark, data_dir, "score_listings"), new_scratch_path(spark, "export")
    )


def run_merge(
    spark: SparkSession, listings_path: str, feed_path: str, output_path: str
) -> DataFrame:
    """Upsert each listing's latest feed event and write the result. The inputs are not modified."""
    require_disjoint_paths(spark, [listings_path, feed_path], [output_path])
    listings = read_table(spark, listings_path, LISTING_SCHEMA)
    feed_events = read_table(spark, feed_path, FEED_EVENT_SCHEMA)
    return write_table(
        upsert(listings, feed_events, KEY, FEED_VERSION_COLUMNS, ["event_id"]),
        output_path,
    )


def merge_listing_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge feed updates into the unlabelled listings before a scoring run."""
    input_paths = table_path(data_dir, "score_listings"), table_path(
        data_dir, "listing_feed"
    )
    return run_merge(spark, *input_paths, new_scratch_path(spark, "merged"))


def _load_archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training files' non-header lines, ready for validation as if read from the files."""
    lines = load_table(spark, data_dir, "train_csv_lines")
    other_layouts = TRAINING_CSV.other_layouts(
        lines.filter("line_no = 1").select("file_name", "line_text")
    )
    lines_with_layouts = raw_csv.with_layouts(
        lines.filter("line_no > 1"), other_layouts
    )
    return lines_with_layouts.selectExpr("line_id", "* EXCEPT (line_id)")


def _restore_exports(spark: SparkSession, data_dir: str) -> str:
    exports_dir = new_scratch_path(spark, "exports")
    raw_csv.restore_files(
        load_table(spark, data_dir, "train_export_lines"), exports_dir, multi_line=True
    )
    return exports_dir
