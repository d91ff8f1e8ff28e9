import pandas as pd
import pytest

from tabwright.plans import scoring
from tabwright.sources.listings import load_table
from tabwright.streaming.scoring import stream_csv_scoring, stream_latest_predictions
from tests.support import plain
from tests.support.compare import assert_same_rows, pandas_to_rows


def assert_predictions_match(actual, probabilities):
    assert actual.dtypes == [("id", "bigint"), ("expensive", "double")]
    assert_same_rows(actual, pandas_to_rows(probabilities.reset_index()), 1e-10)


def standardise_with_training_statistics(recipe, pdf, train):
    return plain.standardise(
        plain.features(recipe, pdf, train), plain.features(recipe, train)
    )


@pytest.mark.parametrize("recipe", ["onehot", "scored", "compact"])
def test_train_and_score(spark, data_dir, train, score, recipe):
    model = plain.fit_gradient_descent(
        plain.prepare_features(recipe, train), train.expensive
    )
    score_features = plain.standardise(plain.features(recipe, score, list_from=train))
    job = getattr(scoring, f"train_and_score_{recipe}")
    assert_predictions_match(job(spark, data_dir), model.probabilities(score_features))


def test_scoring_with_training_statistics_leaves_nothing_cached(
    spark, data_dir, train, score, tmp_path
):
    train_df, score_df = (
        load_table(spark, data_dir, name)
        for name in ("train_listings", "score_listings")
    )
    job = scoring.ScoringJob(own_statistics=False)
    actual = job.run_on(train_df, score_df, str(tmp_path / "predictions")).table
    model = plain.fit_gradient_descent(
        plain.prepare_features("scored", train), train.expensive
    )
    assert_predictions_match(
        actual,
        model.probabilities(
            standardise_with_training_statistics("scored", score, train)
        ),
    )
    assert not job.recipe.parse_numbers(score_df)[0].storageLevel.useMemory


@pytest.mark.parametrize(
    ("job", "keep"),
    [(scoring.pca_train_and_score, 42), (scoring.pca_select_train_and_score, 20)],
)
def test_scoring_on_principal_components(spark, data_dir, train, score, job, keep):
    train_features, score_features = (
        plain.standardise(
            plain.features("onehot", pdf, list_from=train).dropna(), ddof=1
        )
        for pdf in (train, score)
    )
    _, eigenvectors = plain.compute_eigenpairs(train_features, 42)
    eigenvectors = eigenvectors[
        plain.most_related(train_features @ eigenvectors, train.expensive, keep)
    ]
    model = plain.fit_gradient_descent(
        train_features @ eigenvectors, train.expensive, steps=3000
    )
    assert_predictions_match(
        job(spark, data_dir),
        model.probabilities(score_features @ eigenvectors).reindex(score.index),
    )


def test_scoring_with_amenities(spark, data_dir, train, score):
    amenities = train.amenities.map(plain.items).map(set).explode().dropna()
    amenity_stats = (
        train.expensive[amenities.index]
        .groupby(amenities.to_numpy())
        .agg(["size", "sum"])
    )
    frequency = amenity_stats["size"] / len(train)
    base_rate = train.expensive.mean()
    r_squared = (amenity_stats["sum"] / len(train) - frequency * base_rate) ** 2
    r_squared /= frequency * (1 - frequency) * base_rate * (1 - base_rate)
    f_scores = ((len(train) - 2) * r_squared / (1 - r_squared)).fillna(0)
    top_amenities = sorted(
        f_scores.index, key=lambda name: (float(f"{f_scores[name]:.8e}"), name)
    )[-50:]

    def build_features(pdf):
        amenity_lists = pdf.amenities.map(plain.items)
        flags = {
            f"has {name}": [float(name in items) for items in amenity_lists]
            for name in top_amenities
        }
        return standardise_with_training_statistics("compact", pdf, train).join(
            pd.DataFrame(flags, pdf.index)
        )

    model = plain.fit_penalised(build_features(train), train.expensive)
    actual = scoring.amenity_train_and_score(spark, data_dir)
    assert_predictions_match(actual, model.probabilities(build_features(score)))


def test_scoring_from_csv(spark, data_dir):
    train_pdf, score_pdf = (
        plain.load_lines(plain.table(data_dir, name))[0].set_index("id")
        for name in ("train_csv_lines", "score_csv_lines")
    )
    model = plain.fit_gradient_descent(
        plain.prepare_features("compact", train_pdf), train_pdf.expensive
    )
    expected = model.probabilities(plain.prepare_features("compact", score_pdf))
    assert_predictions_match(scoring.csv_train_and_score(spark, data_dir), expected)


def test_scoring_from_saved_model(spark, data_dir, train, score):
    model = plain.fit_penalised(
        plain.prepare_features("scored", train), train.expensive
    )
    expected = model.probabilities(
        standardise_with_training_statistics("scored", score, train)
    )
    assert_predictions_match(scoring.saved_model_scoring(spark, data_dir), expected)


def test_stream_latest_predictions(spark, data_dir, train):
    feed = plain.table(data_dir, "listing_feed").sort_values(["scraped_at", "event_id"])
    latest_records = feed[~feed.index.duplicated(keep="last")]
    model = plain.fit_penalised(
        plain.prepare_features("scored", train), train.expensive
    )
    probabilities = model.probabilities(
        standardise_with_training_statistics("scored", latest_records, train)
    )
    expected = (
        latest_records[["event_id", "scraped_at"]]
        .assign(expensive=probabilities)
        .reset_index()
    )
    assert_same_rows(
        stream_latest_predictions(spark, data_dir), pandas_to_rows(expected)
    )


def test_stream_csv_scoring(spark, data_dir):
    listings, _ = plain.load_lines(plain.table(data_dir, "score_csv_lines"))
    terms = plain.table(data_dir, "model_terms").query("model_name == 'logistic_wide'")
    features = listings.assign(intercept=1)
    margins = sum(
        features[row.term].astype(float).fillna(row.fill_value) * row.weight
        for row in terms.itertuples()
    )
    expected = listings[["file_name", "id"]].assign(expensive=plain.sigmoid(margins))
    assert_same_rows(stream_csv_scoring(spark, data_dir), pandas_to_rows(expected))
