import os
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """block bucket component count digest end group host key lane lot owner position rank
    row salt score shard size slot start token x _""".split()


@pytest.fixture(scope="session")
def corpus_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder that holds sf0.001")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def docs(table):
    """Return a factory for multi-partition document DataFrames with extra columns whose names conflict or need quoting."""

    def create_docs_df(rows, schema="doc_id long, text string", partitions=3):
        extra_columns = [
            lit(name).alias(name) for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"]
        ]
        return table(rows, schema, partitions).select("*", *extra_columns)

    return create_docs_df
