import math
from collections import Counter

import pytest

from tabwright.operators import splits
from tabwright.operators.splits import Holdout, KFold, assign_approx_fold
from tests.support import plain
from tests.support.compare import get_physical_plan


def collect_test_ids(split, df):
    return {row.id for row in split.assign(df).filter("is_test").collect()}


@pytest.mark.parametrize(("rows", "test_rows"), [(0, 0), (1, 1), (15, 3), (23, 5)])
def test_exact_holdout_test_set_size(spark, rows, test_rows):
    df = spark.range(rows)
    assert len(collect_test_ids(Holdout.exact(df, "id"), df)) == test_rows


def test_exact_holdout_finds_cutoff_over_multiple_scans(spark, monkeypatch):
    monkeypatch.setattr(splits, "_DIGITS_PER_SCAN", 1)
    monkeypatch.setattr(splits, "_SORTABLE_ROWS", 3)
    df = spark.range(0, 3000, numPartitions=7)
    positions = plain.get_shuffled_positions(range(3000), seed=5)
    assert collect_test_ids(Holdout.exact(df, "id", 0.3, seed=5), df) == set(
        positions.index[positions < 900]
    )


def test_holdout_assignment_does_not_shuffle(spark):
    df = spark.range(100)
    assert "Exchange" not in get_physical_plan(Holdout.exact(df, "id").assign(df))


def test_approximate_split_is_stable_as_table_grows(spark):
    split = Holdout.approximate("id")
    ids_before = collect_test_ids(split, spark.range(2000))
    ids_after = collect_test_ids(split, spark.range(5000))
    assert ids_before == {key for key in ids_after if key < 2000}
    assert abs(len(ids_after) - 1000) <= 2 * math.sqrt(5000)


def test_kfold_assigns_remainder_to_first_folds(spark):
    df = spark.range(23)
    fold_sizes = Counter(row.fold for row in KFold.exact(df, "id").assign(df).collect())
    assert [fold_sizes[fold] for fold in range(10)] == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]


def test_parallel_fold_assignment_follows_global_order(spark):
    df = spark.range(0, 20_000, numPartitions=3)
    kfold = KFold.exact(df, "id", folds=7, seed=1)
    assigned_df = kfold.assign(df.repartition(5))
    assert kfold.tasks > 1
    assert "SinglePartition" not in get_physical_plan(assigned_df)
    assert (
        dict(assigned_df.collect())
        == (plain.get_shuffled_positions(range(20_000), 1) % 7).to_dict()
    )


def test_approximate_folds_are_roughly_equal(spark):
    fold_sizes = dict(
        spark.range(4000).groupBy(assign_approx_fold("id", 4)).count().collect()
    )
    assert fold_sizes == pytest.approx(dict.fromkeys(range(4), 1000), rel=0.1)


def test_invalid_parameters_and_null_keys_are_rejected(spark, table):
    with pytest.raises(ValueError, match="test_size"):
        Holdout.approximate("id", test_size=1)
    with pytest.raises(ValueError, match="two folds"):
        KFold.exact(spark.range(5), "id", folds=1)
    with pytest.raises(ValueError, match="null key"):
        KFold.exact(table([(1,), (None,)], "id int"), "id")
