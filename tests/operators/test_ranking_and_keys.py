import math

import pytest
from pyspark.sql.functions import desc

from tabwright.operators import keyed
from tabwright.operators.ranking import add_row_numbers, top_k
from tests.support.compare import assert_same_rows, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with 90% of its rows in one group and a null key for another group."""
    group_expr = (
        "CASE id % 20 WHEN 0 THEN NULL WHEN 1 THEN 'small' ELSE 'hot' END AS name"
    )
    return spark.range(0, 2000, numPartitions=4).selectExpr("id", group_expr)


def expected_row_numbers(rows, limit=None):
    keys_by_group = {}
    for key, name in rows:
        keys_by_group.setdefault(name, []).append(key)
    return [
        (key, name, row_number)
        for name, keys in keys_by_group.items()
        for row_number, key in enumerate(keys[:limit], start=1)
    ]


@pytest.mark.parametrize("threshold", [1000, 2])
def test_top_k_per_group(skewed, setting, threshold):
    setting("spark.sql.optimizer.windowGroupLimitThreshold", threshold)
    actual = top_k(skewed, 3, [desc("id")], by=["name"])
    assert_same_rows(actual, expected_row_numbers(reversed(skewed.collect()), 3))


def test_top_k_applies_group_limit_before_shuffle(skewed):
    plan = get_physical_plan(top_k(skewed, 3, ["id"], by=["name"]))
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]


def test_row_numbers_for_group_spanning_many_partitions(skewed, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_same_rows(
        add_row_numbers(skewed, ["id"], by=["name"]),
        expected_row_numbers(skewed.collect()),
    )


def test_attach_columns_rejects_duplicate_column_names(table):
    df = table([(1, 2)], "id int, x int")
    with pytest.raises(ValueError, match="both tables have a column x"):
        keyed.attach_columns(df, df, "id")


@pytest.mark.parametrize(
    ("other", "is_close"),
    [
        ([(2, 3.0, 4.00001), (1, 1.0, 2.0)], True),
        ([(1, 1.0, 2.0), (2, 3.0, 4.001)], False),
        ([(1, 1.0, 2.0), (2, math.nan, 4.0)], False),
        ([(1, 1.0, 2.0)], False),
    ],
)
def test_tables_close(table, other, is_close):
    schema = "id int, x double, y double"
    left_df = table([(1, 1.0, 2.0), (2, 3.0, 4.0)], schema)
    assert keyed.tables_close(left_df, table(other, schema), "id") is is_close


def test_upsert_is_idempotent(table):
    base_df = table([(1, "old"), (2, "old")], "id int, text string")
    rows = [(1, "stale", 1), (1, None, 2), (3, "new", 1), *[(3, "newer", 5)] * 50]
    events_df = table(rows, "id int, text string, version int", 4)
    upserted_df = keyed.upsert(base_df, events_df, "id", ["version"])
    assert_same_rows(
        upserted_df,
        [(1, None, "updated"), (2, "old", "kept"), (3, "newer", "inserted")],
    )
    replayed_df = keyed.upsert(upserted_df.drop("action"), events_df, "id", ["version"])
    assert_same_rows(replayed_df.drop("action"), upserted_df.drop("action").collect())
