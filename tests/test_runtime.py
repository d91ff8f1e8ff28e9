from pathlib import Path
from types import SimpleNamespace

import pytest

from tabwright.models.classifier import Classifier
from tabwright.models.logistic import Newton
from tabwright.plans.recipes import COMPACT
from tabwright.runtime import (
    run_concurrently,
    new_scratch_path,
    temporary_table,
    tune_session,
)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "test")
    second_path = new_scratch_path(spark, "test")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_fit_validates_checkpoint_dir_before_reading_data():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    stub_df = SimpleNamespace(columns=[*COMPACT.inputs, "y"], sparkSession=session)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Classifier.fit(stub_df, COMPACT, "y", Newton())


def test_temporary_table_deletes_files_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with temporary_table(spark.range(3), "fleeting") as temp_df:
        assert temp_df.count() == 3 and list(checkpoint_dir.glob("fleeting*"))
    assert not list(checkpoint_dir.glob("fleeting*"))


def test_tune_session_preserves_user_config(spark, setting):
    setting("spark.sql.codegen.hugeMethodLimit", 20_000)
    tune_session(spark)
    assert spark.conf.get("spark.sql.codegen.hugeMethodLimit") == "20000"


def test_run_concurrently_preserves_order_and_propagates_properties_and_errors(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "test")
    assert run_concurrently(
        spark, lambda: context.getLocalProperty("owner"), lambda: 2
    ) == ["test", 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
