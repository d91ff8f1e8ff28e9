"""Check that approximate jobs stay within their documented error bounds."""

import pytest

from tabwright.plans import evaluation, profiling
from tabwright.sources.listings import NUMBER_COLUMNS
from tests.support import plain


def test_approximate_medians(spark, data_dir, train):
    rows = profiling.approx_column_median(spark, data_dir).collect()
    assert sorted(row.column_name for row in rows) == sorted(NUMBER_COLUMNS)
    for column, count, median in rows:
        values = train[column].dropna()
        assert count == len(values)
        assert median in (set(values) if count else {None})
        assert (
            max((values < median).sum(), (values > median).sum()) <= 0.501 * count + 1
        )


def test_approximate_distinct_counts(spark, data_dir, train):
    listings = train.reset_index()
    rows = profiling.approx_distinct_counts(spark, data_dir).collect()
    assert sorted(row.column_name for row in rows) == sorted(listings.columns)
    for column, count, distinct_count in rows:
        assert count == listings[column].count()
        assert distinct_count == pytest.approx(
            listings[column].nunique(), rel=0.05, abs=2
        )


def test_approximate_roc_auc(spark, data_dir, train):
    predictions = plain.table(data_dir, "run_predictions").reset_index().dropna()
    matched = predictions[predictions.id.isin(train.index)].drop_duplicates(
        ["run_name", "id"]
    )
    scores_by_run = {
        name: run.set_index("id").expensive for name, run in matched.groupby("run_name")
    }
    rows = evaluation.approx_roc_auc(spark, data_dir).collect()
    assert sorted(row.run_name for row in rows) == sorted(scores_by_run)
    for name, positives, negatives, auc in rows:
        labels = train.expensive[scores_by_run[name].index]
        assert (positives, negatives) == ((labels == 1).sum(), (labels == 0).sum())
        if positives and negatives:
            assert auc == pytest.approx(
                plain.roc_area(scores_by_run[name], labels), abs=0.004
            )
        else:
            assert auc is None
