import csv
import math
import random
import struct

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from tabwright import settings
from tabwright.operators.columns import MissingColumnError
from tabwright.sources.csv import MISSING_TOKENS, read_csv, write_csv
from tabwright.sources.tables import read_table
from tests.support import plain
from tests.support.compare import assert_same_rows

SCHEMA = "id bigint, size double, note string"


def test_missing_tokens_match_pandas_na_values():
    assert set(MISSING_TOKENS) == plain.NA_VALUES


def test_round_trip_preserves_special_characters_and_float_precision(
    spark, table, tmp_path
):
    # The garbled text is synthetic test data.
    rng, characters = random.Random(0), "a \t\r\n\0\"',\\#é\ufeff\uffff\u2028😀"
    doubles = struct.unpack("2000d", rng.randbytes(16000))
    rows = [
        (key, size, "".join(rng.choices(characters, k=rng.randint(1, 6))))
        for key, size in enumerate(size for size in doubles if not math.isnan(size))
    ]
    df = table(rows, SCHEMA, 3)
    assert_same_rows(write_csv(df, f"{tmp_path}/out"), rows, tolerance=0)
    assert_same_rows(read_csv(spark, f"{tmp_path}/out", df.schema), rows, tolerance=0)


def test_write_csv_overwrites_output_with_single_file(table, tmp_path):
    write_csv(
        table([(key, 1.0, "old") for key in range(9)], SCHEMA, 3), f"{tmp_path}/out"
    )
    rows = [(1, math.nan, "N/A"), (2, 0.5, 'say "hi", twice')]
    written_df = write_csv(table(rows, SCHEMA, 2), f"{tmp_path}/out", single_file=True)
    assert_same_rows(written_df, [(1, None, None), rows[1]])
    (output_file,) = (tmp_path / "out").glob("*.csv")
    assert pd.read_csv(output_file).set_index("id").note[2] == rows[1][2]


def test_empty_table_is_written_with_header(spark, table, tmp_path):
    assert write_csv(table([], SCHEMA), f"{tmp_path}/out").isEmpty()
    assert read_csv(spark, f"{tmp_path}/out").columns == ["id", "size", "note"]


@pytest.fixture
def small_file(tmp_path):
    path = tmp_path / "table.csv"
    lines = [
        "note,id,size,gappy,empty",
        '"[""a"", ""b""]",1,2.5,3,',
        "N/A,-2,1e3,NULL,",
    ]
    path.write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    return str(path)


def test_schema_is_inferred_from_all_records(spark, small_file):
    df = read_table(spark, small_file)
    assert [dtype for _, dtype in df.dtypes] == [
        "string",
        "bigint",
        "double",
        "double",
        "double",
    ]
    assert_same_rows(
        df, [('["a", "b"]', 1, 2.5, 3.0, None), (None, -2, 1000.0, None, None)]
    )


def test_schema_columns_are_resolved_by_name(spark, small_file):
    df = read_csv(spark, small_file, StructType.fromDDL(SCHEMA), multi_line=False)
    assert_same_rows(df, [(1, 2.5, '["a", "b"]'), (-2, 1000.0, None)])


def test_schema_mismatch_raises(spark, small_file, setting):
    setting("spark.sql.ansi.enabled", False)
    with pytest.raises(MissingColumnError, match="no column colour"):
        read_csv(spark, small_file, StructType.fromDDL("colour string"))
    with pytest.raises(PySparkException, match="note is declared double"):
        read_csv(spark, small_file, StructType.fromDDL("note double")).collect()


def test_single_multiline_file_is_read_in_parallel(spark, tmp_path, setting):
    # The garbled text is synthetic test data. Some fields are longer than an input split.
    rng = random.Random(1)
    characters = 'a,"\n\n\r\uffffé😀'
    notes = [
        "".join(rng.choices(characters, k=rng.choice([1, 9, 60]))) for _ in range(400)
    ]
    rows = list(
        enumerate([*notes[:200], "no quote\n" * 700, '""\n' * 900, *notes[200:]])
    )
    with open(tmp_path / "big.csv", "w", newline="") as file:
        csv.writer(file).writerows([("id", "note"), *rows])
    setting("spark.sql.files.maxPartitionBytes", 1500)
    actual = read_table(spark, f"{tmp_path}/big.csv")
    assert_same_rows(actual, rows)
    assert len(actual.inputFiles()) > 8


def test_unescaped_quote_raises_unless_multiline_is_disabled(spark, tmp_path, setting):
    (tmp_path / "sizes.csv").write_text(
        'id,note\n1,12" screen\n2,plain\n3,14" screen\n'
    )
    with pytest.raises(PySparkException, match="sizes.csv has a malformed record"):
        read_table(spark, f"{tmp_path}/sizes.csv")
    setting(settings.CSV_MULTI_LINE.name, False)
    actual = read_table(spark, f"{tmp_path}/sizes.csv")
    assert_same_rows(actual, [(1, '12" screen'), (2, "plain"), (3, '14" screen')])
