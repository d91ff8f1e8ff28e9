"""Check that the jobs' physical plans scale to large tables."""

import re

import pytest

from tabwright import catalog
from tabwright.sources.listings import RUN_PREDICTION_SCHEMA
from tests.support import made_up
from tests.support.compare import get_physical_plan, get_shuffle_row_counts


@pytest.fixture
def plan(spark, made_up_dir, setting):
    """Return a function that gets a job's physical plan with auto-broadcast joins disabled."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.maxMetadataStringLength", 10_000)
    return lambda job: get_physical_plan(catalog.jobs()[job](spark, made_up_dir))


@pytest.mark.parametrize(
    "job",
    [
        "explode_list",
        "holdout_split",
        "impute_median",
        "predict_proba",
        "standard_scale",
    ],
)
def test_transform_uses_single_scan(plan, job):
    physical_plan = plan(job)
    assert physical_plan.count("FileScan") == 1
    assert not re.search("Exchange|Join|Python|Arrow", physical_plan)


@pytest.mark.parametrize(
    "job",
    [
        "approx_roc_auc",
        "kfold_assign",
        "roc_auc_by_host",
        "score_summary",
        "threshold_sweep",
    ],
)
def test_avoids_single_partition_broadcast_and_cartesian_product(plan, job):
    assert not re.search("SinglePartition|Broadcast|Cartesian", plan(job))


def test_unused_columns_are_pruned(plan):
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan("roc_auc"))) == {
        "id:bigint,expensive:double,run_name:string",
        "id:bigint,expensive:int",
    }


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("attach_columns", "EqualTo(run_name,run_a)"),
        ("assemble_features", "IsNotNull(beds)"),
    ],
)
def test_filters_are_pushed_down(plan, job, pushed):
    assert pushed in plan(job)


@pytest.mark.parametrize(("job", "lists"), [("parse_list", 2), ("amenity_f_scores", 1)])
def test_each_list_is_parsed_once(plan, job, lists):
    assert plan(job).count("from_json") == lists


def test_roc_auc_uses_at_most_five_shuffles(plan):
    assert plan("roc_auc").count("Exchange") <= 5


@pytest.mark.parametrize(("job", "k"), [("head_rows", 5), ("top_k_predictions", 100)])
def test_shuffles_only_top_k_rows_per_partition(spark, tmp_path, setting, job, k):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 700)
    (tmp_path / "run_predictions.parquet").mkdir()
    for part in range(3):
        keys = [0] * 1000 + list(range(part, 6000, 3))
        rows = [
            {"id": key, "expensive": -key, "run_name": run}
            for key in keys
            for run in "ab"
        ]
        made_up.write_rows(
            rows, RUN_PREDICTION_SCHEMA, tmp_path / f"run_predictions.parquet/{part}"
        )
    top_k_df = catalog.jobs()[job](spark, str(tmp_path))
    assert sorted(top_k_df.collect()) == [
        (run, key + 1, key, -key) for run in "ab" for key in range(k)
    ]
    assert max(get_shuffle_row_counts(top_k_df)) <= k * 2 * 3
