import os
from pathlib import Path

import pytest

from tabwright.runtime import session_builder, create_small_dataframe
from tests.support import made_up

pytest.register_assert_rewrite("tests.support.compare")

SYNTHETIC = "made-up"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=f"{SYNTHETIC},sf0.001",
        help=f"the data folders to run the jobs on: {SYNTHETIC}, or names within TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables").split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "3g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def made_up_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    made_up.write_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def data_dir(request):
    if request.param == SYNTHETIC:
        return request.getfixturevalue("made_up_dir")
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            f"TEST_DATA_DIR does not name the folder that holds {request.param}"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that creates a DataFrame from rows and a schema, optionally repartitioned."""

    def create_dataframe(rows, schema, partitions=None):
        df = create_small_dataframe(spark, rows, schema)
        return df.repartition(partitions) if partitions else df

    return create_dataframe


@pytest.fixture
def setting(spark):
    """Override Spark session configuration for one test and restore it afterwards."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
