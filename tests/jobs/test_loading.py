import random

import pyarrow.parquet as pq

from tabwright.plans import loading
from tabwright.sources import raw_csv
from tabwright.sources.listings import (
    CSV_LINE_SCHEMA,
    LABELLED_LISTING_SCHEMA,
    TRAINING_CSV,
)
from tests.support import made_up, plain
from tests.support.compare import assert_same_rows, pandas_to_rows

CONVERTERS = {"string": str, "double": float, "bigint": int, "int": int}


def typed(record, dtypes):
    return [
        record.get(name) and CONVERTERS[dtype](record[name]) for name, dtype in dtypes
    ]


def test_accepted_records(spark, data_dir):
    accepted, _ = plain.load_lines(plain.table(data_dir, "train_csv_lines"))
    expected = pandas_to_rows(accepted.drop(columns="file_name"))
    assert_same_rows(loading.csv_scan(spark, data_dir), expected, tolerance=0)


def test_rejected_lines(spark, data_dir):
    _, rejected = plain.load_lines(plain.table(data_dir, "train_csv_lines"))
    assert_same_rows(loading.csv_rejects(spark, data_dir), rejected)


def test_inferred_types(spark, data_dir):
    lines = plain.table(data_dir, "train_csv_lines")
    names = lines[lines.line_no == 1].line_text.iloc[0].split(",")
    records = [
        plain.split_line(text, len(names))
        for text in lines[lines.line_no > 1].line_text
    ]
    expected = []
    for index, fields in enumerate(zip(*filter(None, records), strict=True)):
        non_numeric_count = sum(
            not plain.is_decimal(field) for field in fields if field
        )
        is_integer = all(field and plain.is_integer(field) for field in fields)
        dtype = "string" if non_numeric_count else "bigint" if is_integer else "double"
        expected.append(
            (names[index], index + 1, fields.count(None), non_numeric_count, dtype)
        )
    assert_same_rows(loading.csv_infer_schema(spark, data_dir), expected)


def test_export_round_trip_preserves_values(spark, data_dir):
    source_rows = pq.read_table(f"{data_dir}/score_listings.parquet").to_pylist()
    expected = [
        [None if str(value) in plain.NA_VALUES else value for value in row.values()]
        for row in source_rows
    ]
    assert_same_rows(loading.csv_sink(spark, data_dir), expected, tolerance=0)


def test_reads_exports_with_inferred_schema(spark, data_dir):
    records = [
        record
        for _, record in plain.parse_exported_records(
            plain.table(data_dir, "train_export_lines")
        )
    ]
    actual = loading.csv_read_inferred(spark, data_dir)
    assert set(actual.columns) == set().union(*records)
    for name, dtype in actual.dtypes:
        fields = [record.get(name) for record in records]
        is_text = any(field and not plain.is_decimal(field) for field in fields)
        is_integer = all(field and plain.is_integer(field) for field in fields)
        assert dtype == ("string" if is_text else "bigint" if is_integer else "double")
    assert_same_rows(
        actual, [typed(record, actual.dtypes) for record in records], tolerance=0
    )


def test_loads_exports_by_column_name(spark, data_dir):
    actual = loading.csv_load_by_name(spark, data_dir)
    assert actual.columns == ["file_name", *LABELLED_LISTING_SCHEMA.names]
    expected = [
        (file_name, *typed(record, actual.dtypes[1:]))
        for file_name, record in plain.parse_exported_records(
            plain.table(data_dir, "train_export_lines")
        )
        if all(
            name in record and plain.is_valid_field(name, record[name])
            for name in LABELLED_LISTING_SCHEMA.names
        )
    ]
    assert_same_rows(actual, expected, tolerance=0)


def test_load_csv_quarantine_matches_csv_rejects(spark, tmp_path):
    names = LABELLED_LISTING_SCHEMA.names
    rng = random.Random(0)
    listings = [
        made_up.generate_listing(rng, key) | {"license": "a\uffffb"} for key in range(4)
    ]
    listings[3]["expensive"] = 7
    rows = []
    for file_name, header in {"usual.csv": names, "reversed.csv": names[::-1]}.items():
        records = [
            made_up.format_csv_line(map(listing.get, header)) for listing in listings
        ]
        lines = [",".join(header), *records[:2], ",".join(header), "", *records[2:]]
        rows += [
            (file_name, line_no, f"{text}\r")
            for line_no, text in enumerate(lines, start=1)
        ]
    archive = [
        dict(zip(CSV_LINE_SCHEMA.names, (i, *row), strict=True))
        for i, row in enumerate(rows)
    ]
    made_up.write_rows(archive, CSV_LINE_SCHEMA, tmp_path / "train_csv_lines.parquet")

    raw_csv.restore_files(
        spark.read.parquet(f"{tmp_path}/*.parquet"), f"{tmp_path}/files"
    )
    output_paths = f"{tmp_path}/table", f"{tmp_path}/quarantine"
    loaded_df = raw_csv.load_csv(
        spark, f"{tmp_path}/files", TRAINING_CSV, *output_paths
    )
    assert_same_rows(
        loaded_df["id", "license"], [(key, "a\uffffb") for key in range(3)] * 2
    )
    rejected_df = loading.csv_rejects(spark, str(tmp_path))
    assert_same_rows(rejected_df["line_no", "reason"], [(7, "label")] * 2)
    assert_same_rows(
        spark.read.parquet(output_paths[1]),
        rejected_df.drop("line_id", "line_no").collect(),
    )
