import subprocess
import sys

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import spark_partition_id

from tabwright import runtime
from tabwright.models import kernels, matrix
from tabwright.models.kernels import ModelView
from tabwright.models.matrix import FeatureMatrix, summarize


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(30_000, 3)), columns=["a", "b", "far"])
    pdf["far"] = pdf.far + pdf.a + 1e9
    pdf["constant"] = 0.1
    pdf.loc[rng.random(len(pdf)) < 0.1, "b"] = np.nan
    return pdf.assign(y=(pdf.a > 0) * 1.0)


def assert_summary_matches(summary, pdf):
    columns = list(summary.available)
    complete_stats = summary.complete
    expected = pdf.dropna()[[*columns, "y"]].cov(ddof=0)
    assert (summary.rows, summary.gaps) == (len(pdf), {"b": pdf.b.isna().sum()})
    np.testing.assert_allclose(
        complete_stats.covariance, expected.loc[columns, columns], atol=1e-6
    )
    np.testing.assert_allclose(
        complete_stats.label_covariance, expected.y[columns], atol=1e-6
    )
    for column, moments in summary.available.items():
        assert moments.mean == pytest.approx(pdf[column].mean())
        assert moments.deviation() == pytest.approx(pdf[column].std(ddof=0))


def test_summarize_handles_missing_values_and_large_offset(spark, frame):
    summary = summarize(
        spark.createDataFrame(frame), ["a", "b", "far", "constant"], "y"
    )
    assert_summary_matches(summary, frame)
    assert summary.available["constant"].variance == 0
    assert not summary.complete.covariance[-1].any()


def test_summarize_empty_table(table):
    summary = summarize(table([], "a double"), ["a"])
    assert (summary.rows, summary.complete.count, summary.available["a"].mean) == (
        0,
        0,
        None,
    )


def test_oversized_partition_is_repartitioned_and_tree_reduced(
    spark, frame, monkeypatch
):
    monkeypatch.setattr(runtime, "_FULL_TASK_ROWS", 3000)
    monkeypatch.setattr(matrix, "_TOLERATED_EXCESS_ROWS", 0)
    monkeypatch.setattr(matrix, "_FAN_IN", 3)
    with FeatureMatrix.cache(
        spark.createDataFrame(frame).coalesce(1), ["a", "b"], "y"
    ) as cached:
        assert cached.blocks.rdd.getNumPartitions() == 10
        assert_summary_matches(cached.summarize([ModelView()])[0], frame)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_extra_large_partition_does_not_skew_tasks(spark):
    num_partitions = spark.sparkContext.defaultParallelism + 1
    df = spark.range(0, 40_000 * num_partitions, 1, num_partitions).selectExpr(
        "id AS a", "id % 2 AS y"
    )
    with FeatureMatrix.cache(df, ["a"], "y") as cached:
        block_counts = cached.blocks.groupBy(spark_partition_id()).count().collect()
        assert len({count for _, count in block_counts}) == 1
        assert cached.summarize([ModelView()])[0].rows == 40_000 * num_partitions


def test_evicted_blocks_are_recomputed(spark, frame):
    with FeatureMatrix.cache(spark.createDataFrame(frame), ["a", "b"], "y") as cached:
        for rdd in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
            rdd.unpersist(True)
        assert_summary_matches(cached.summarize([ModelView()])[0], frame)


def test_kernels_unpickle_without_importing_package(tmp_path):
    payload = cloudpickle.dumps(
        [kernels.describe, kernels.log_loss_sums, kernels.pack, ModelView()]
    )
    script = "import pickle, sys; pickle.loads(sys.stdin.buffer.read())\n"
    script += "assert 'tabwright' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )
