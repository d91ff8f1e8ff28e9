"""Tests for raw CSV ingestion. The malformed lines are synthetic test data."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from tabwright.sources import raw_csv
from tabwright.sources.csv_records import file_name, read_lines
from tabwright.sources.raw_csv import HeaderError, RecordFormat, load_csv, load_exports
from tests.support.compare import assert_same_rows, get_physical_plan

HEADER = "id,size,note,y"


@pytest.fixture
def record_format(spark):
    return RecordFormat(
        StructType.fromDDL("id bigint, size double, note string, y int"), "id", "y"
    )


@pytest.fixture
def load(spark, record_format, tmp_path):
    """Return a helper that writes and loads CSV files, returning the valid and quarantined rows."""

    def write_and_load(files):
        (tmp_path / "in").mkdir(exist_ok=True)
        for name, lines in files.items():
            (tmp_path / "in" / name).write_text("\n".join(lines))
        output_paths = f"{tmp_path}/table", f"{tmp_path}/quarantine"
        valid_df = load_csv(spark, f"{tmp_path}/in", record_format, *output_paths)
        return valid_df, spark.read.parquet(output_paths[1])

    return write_and_load


def test_parses_valid_lines_and_quarantines_invalid_lines_with_reason(load):
    long_note = 'a""b,' * 20_000
    valid_lines = [
        "1,2.5, back\\slash\r ,1",
        '"2","","N/A","0"',
        "",
        f'3,nan,"{long_note}",0',
    ]
    invalid_lines = {
        '4,1,"open,1': ("shape", None),
        '4,1,stray"quote,1': ("shape", None),
        "4,1,short": ("shape", None),
        ",two,x,7": ("id", "id"),
        "4,two,x,7": ("number", "size"),
        "4,2,x,7": ("label", "y"),
    }
    files = {
        "a b+c.csv": [HEADER, *valid_lines, *invalid_lines],
        "other.csv": ['\ufeff"id","size","note","y"\r'],
    }
    load(files)
    valid_df, quarantine_df = load(files)
    expected = [
        (1, 2.5, " back\\slash\r ", 1),
        (2, None, None, 0),
        (3, None, 'a"b,' * 20_000, 0),
    ]
    assert_same_rows(valid_df, expected)
    assert_same_rows(
        quarantine_df,
        [("a b+c.csv", *error, line) for line, error in invalid_lines.items()],
    )


@pytest.mark.parametrize("lines", [["id,note,y", "1,a,1"], ["1,2,a,1", HEADER]])
def test_invalid_header_fails_before_writing_output(load, tmp_path, lines):
    with pytest.raises(HeaderError, match="wrong.csv"):
        load({"right.csv": [HEADER], "wrong.csv": lines})
    assert not (tmp_path / "table").exists()


def test_each_file_is_parsed_with_its_own_header(load):
    mixed_lines = [
        "y,extra,note,size,id",
        "1,x,b,2,2",
        "y,extra,note,size,id",
        "1,b,2,3",
        "1,x,b,two,4",
    ]
    valid_df, quarantine_df = load(
        {"usual.csv": [HEADER, "1,1,a,0"], "mixed.csv": mixed_lines}
    )
    assert_same_rows(valid_df, [(1, 1.0, "a", 0), (2, 2.0, "b", 1)])
    assert_same_rows(
        quarantine_df["reason", "column_name"], [("shape", None), ("number", "size")]
    )


ANY_TEXT = st.text(st.characters(codec="utf-8", exclude_characters="\n"))
FIELDS = ANY_TEXT | st.text('",\r\0\uffff😀end')


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(FIELDS, min_size=3, max_size=3), min_size=20, max_size=40))
def test_unicode_field_parsing_matches_python_csv(table, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines_df = table(
        enumerate(buffer.getvalue().split("\n")[:-1]), "place int, line_text string"
    )
    validated_df = RecordFormat(
        StructType.fromDDL("one string, two string, six string")
    ).check(lines_df)
    assert [
        row.record for row in validated_df.coalesce(1).orderBy("place").collect()
    ] == records


def test_load_exports_rejects_only_file_with_missing_columns(
    spark, record_format, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        f'{HEADER}\n1,2,"x\n{HEADER}\n",1\n{HEADER}\n'
    )
    (tmp_path / "in" / "b.csv").write_text('note,id\n"x\ny",2\n\n')
    valid_df = load_exports(
        spark, f"{tmp_path}/in", record_format, f"{tmp_path}/t", f"{tmp_path}/q"
    )
    assert_same_rows(valid_df, [("a.csv", 1, 2.0, f"x\n{HEADER}\n", 1)])
    rejected = [
        ("a.csv", "header", "id", HEADER),
        ("b.csv", "wrong_header", "size, y", '"x\ny",2'),
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/q"), rejected)


def test_loads_file_split_across_partitions(load, setting):
    setting("spark.sql.files.maxPartitionBytes", 1000)
    valid_df, quarantine_df = load(
        {"long.csv": [HEADER, *[f"{key},1,a,0" for key in range(500)]]}
    )
    assert sorted(row.id for row in valid_df.collect()) == list(range(500))
    assert quarantine_df.isEmpty()


def test_each_line_is_parsed_once_without_shuffle(spark, record_format):
    lines_df = spark.range(9).selectExpr("string(id) AS line_text")
    plan = get_physical_plan(record_format.accepted(record_format.check(lines_df)))
    assert plan.count("regexp_extract_all") == 1
    assert "Exchange" not in plan


def test_long_file_is_restored_as_part_files_with_headers(spark, table, tmp_path):
    lines = [HEADER, *[f"line {i}" for i in range(7)]]
    rows = [("a/b:c.csv", line_no, line) for line_no, line in enumerate(lines, start=1)]
    archive_df = table(
        reversed(rows), "file_name string, line_no int, line_text string", 3
    )
    raw_csv.restore_files(archive_df, f"{tmp_path}/files", lines_per_piece=3)
    parts = [path.read_text().splitlines() for path in sorted(tmp_path.rglob("part-*"))]
    assert parts == [[HEADER, *lines[start : start + 3]] for start in (1, 4, 7)]
    file_names_df = (
        read_lines(spark.read, f"{tmp_path}/files").selectExpr(file_name()).distinct()
    )
    assert_same_rows(file_names_df, [("b:c.csv",)])


def test_restored_part_files_do_not_split_multiline_records(table, tmp_path):
    records = [[str(key), "line\n" * (key % 9)] for key in range(30)]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([["id", "note"], *records])
    rows = [
        ("a.csv", *line) for line in enumerate(buffer.getvalue().splitlines(), start=1)
    ]
    archive_df = table(rows, "file_name string, line_no int, line_text string", 3)
    raw_csv.restore_files(
        archive_df, f"{tmp_path}/files", lines_per_piece=3, multi_line=True
    )
    parts = [
        list(csv.reader(path.read_text().splitlines(True)))
        for path in tmp_path.rglob("part-*")
    ]
    assert len(parts) > 10 and all(part[0] == ["id", "note"] for part in parts)
    assert sorted(record for part in parts for record in part[1:]) == sorted(records)
