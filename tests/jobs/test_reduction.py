import numpy as np
import pandas as pd
import pytest

from tabwright.plans import comparison, reduction
from tabwright.sources.listings import NUMBER_COLUMNS, REVIEW_SCORES
from tests.support import plain
from tests.support.compare import assert_same_rows, pandas_to_rows


@pytest.fixture
def filled(train, score):
    medians = train[NUMBER_COLUMNS].median().fillna(0)
    return [pdf[NUMBER_COLUMNS].fillna(medians) for pdf in (train, score)]


def test_pca_loadings(spark, data_dir, filled):
    eigenvalues, eigenvectors = plain.compute_eigenpairs(
        plain.standardise(filled[0], ddof=1), 2
    )
    expected = [
        (index + 1, column, eigenvectors.loc[column, index], eigenvalues[index])
        for index in (0, 1)
        for column in NUMBER_COLUMNS
    ]
    assert_same_rows(reduction.pca_fit(spark, data_dir), expected)


def test_pca_transform_of_new_listings(spark, data_dir, filled):
    train_pdf, score_pdf = filled
    _, eigenvectors = plain.compute_eigenpairs(plain.standardise(train_pdf, ddof=1), 2)
    scores = [
        plain.standardise(score_pdf, fit_pdf, ddof=1) @ eigenvectors
        for fit_pdf in (train_pdf, score_pdf)
    ]
    expected = pd.concat(scores, axis=1, ignore_index=True).reset_index()
    assert_same_rows(reduction.pca_transform(spark, data_dir), pandas_to_rows(expected))


def test_covariance_pca(spark, data_dir, train):
    reviews = train[REVIEW_SCORES].dropna()
    expected = (reviews - reviews.mean()) @ plain.compute_eigenpairs(reviews, 2)[1]
    assert_same_rows(
        reduction.pca_covariance(spark, data_dir),
        pandas_to_rows(expected.reset_index()),
    )


def test_explained_variance(spark, data_dir, train):
    eigenvalues, _ = plain.compute_eigenpairs(
        plain.standardise(plain.prepare_features("scored", train).dropna(), ddof=1)
    )
    eigenvalues = np.where(eigenvalues < 1e-9, 0, eigenvalues)
    ratios = eigenvalues / eigenvalues.sum()
    expected = zip(
        range(1, len(eigenvalues) + 1),
        eigenvalues,
        ratios,
        ratios.cumsum(),
        strict=True,
    )
    assert_same_rows(reduction.pca_explained_variance(spark, data_dir), expected)


def test_select_k_best(spark, data_dir, train, filled):
    train_pdf, score_pdf = filled
    positional_pdf = train_pdf.set_axis(range(train_pdf.shape[1]), axis=1)
    selected_columns = train_pdf.columns[
        plain.most_related(positional_pdf, train.expensive, 10)
    ]
    expected = [
        (key, position, column, value)
        for position, column in enumerate(selected_columns, start=1)
        for key, value in score_pdf[column].items()
    ]
    assert_same_rows(reduction.select_k_best(spark, data_dir), expected)


def test_correlation_and_covariance_pca_projections(spark, data_dir, train):
    features = plain.prepare_features("scored", train)[
        ~plain.is_test(train.index)
    ].dropna()
    scores = [
        values
        @ plain.compute_eigenpairs(values, 2, tie_order=sorted(features.columns))[1]
        for values in (plain.standardise(features, ddof=1), features - features.mean())
    ]
    expected = pd.concat(scores, axis=1, ignore_index=True).reset_index()
    assert_same_rows(
        comparison.compare_pca_projections(spark, data_dir), pandas_to_rows(expected)
    )
