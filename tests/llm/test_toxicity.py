import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tabwright.llm.boosting import GradientBoosting, fit_isotonic
from tabwright.llm.toxicity import drop_toxic, fit_toxicity, toxicity_score
from tabwright.llm.toxicity_features import FEATURES, Featurizer
from tests.llm import prose

LABELS_SCHEMA = "doc_id long, toxic int"


def example(n):
    """Return a synthetic (doc_id, text) row; one in four has English or invented-stem insults."""
    rng = random.Random(n)
    words = prose.words(n, 20 + n % 80)
    for _ in range(2 * (n % 4 == 0)):
        synthetic_insult = "grolx" + prose.text(rng.random(), 1)
        insult = rng.choice(["idiot", "moron"]) if n % 8 else synthetic_insult
        words.insert(rng.randrange(len(words)), insult)
    return n, " ".join(words)


@pytest.fixture(scope="module")
def model(docs, table):
    labels = [(n, int(n % 4 == 0)) for n in range(600)] + [
        (None, 1),
        (1, None),
        (10**6, 1),
        (4, 1),
    ]
    return fit_toxicity(docs(map(example, range(800))), table(labels, LABELS_SCHEMA))


def scores(df, model):
    return (
        df.select("doc_id", toxicity_score(col("text"), model))
        .orderBy("doc_id")
        .collect()
    )


def test_classifies_unlabeled_texts(docs, model):
    assert any(term.text == "grolx" for term in model.terms)
    clean_df = drop_toxic(docs(map(example, range(600, 1000))), model)
    assert clean_df.columns == docs([]).columns
    misclassified_ids = {row.doc_id for row in clean_df.collect()} ^ {
        n for n in range(600, 1000) if n % 4
    }
    assert len(misclassified_ids) <= 4


def test_scores_edge_case_rows_without_truncation(docs, model):
    # The insults are synthetic test data.
    long_text = prose.text(1, 30_000)
    rows = [
        (None, "ka"),
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text + " you 1d10t" * 900),
    ]
    actual = [score for _, score in scores(docs([*rows, rows[-1]]), model)]
    assert all(0 <= score < 0.5 for score in actual[:4]) and actual[1] == actual[2]
    assert 0.5 < actual[4] == actual[5] <= 1
    assert scores(docs([]), model) == []


@pytest.mark.parametrize("labels", [[], [0, 0], [1], [1, 1]])
def test_score_is_constant_with_fewer_than_two_classes(docs, table, labels):
    df = docs([(0, "one text"), (1, None), (2, "another")])
    constant_model = fit_toxicity(df, table(enumerate(labels), LABELS_SCHEMA))
    assert {score for _, score in scores(df, constant_model)} == {
        max(labels, default=0)
    }


def test_features_match_hand_computed_values():
    # The insults are synthetic test data.
    texts = pa.array(
        ["YOU are an 1d10t!! so stuuupid, f.o.o and that is trash", "you", None]
    )
    toxic, benign, empty = (
        dict(zip(FEATURES, x, strict=True)) for x in Featurizer([])(texts)
    )
    expected_counts = {
        "built_in_density": 3,
        "second_person_rate": 1,
        "aimed_insult_rate": 1,
    }
    expected_counts |= dict.fromkeys(
        ["capitals_rate", "exclamation_rate", "disguised_rate"], 1
    )
    expected_counts |= {
        "stretched_rate": 1,
        "spelled_out_rate": 1,
        "mild_word_density": 0,
    }
    assert toxic["words"] == 13 and toxic["second_person_proximity"] == 1 / 4
    assert {
        name: round(toxic[name] * 13, 9) for name in expected_counts
    } == expected_counts
    assert benign["second_person_proximity"] == 0 and not any(empty.values())


def test_boosting_learns_feature_interaction():
    x = np.random.default_rng(0).random((4000, 4))
    y = ((x[:, 0] > 0.6) & (x[:, 2] < 0.5) | (x[:, 1] > 0.9)).astype(int)
    ensemble = GradientBoosting().fit(x[:3000], y[:3000])
    assert ((ensemble.margins(x[3000:]) > 0) == y[3000:]).mean() > 0.97


def test_isotonic_calibration_pools_adjacent_violators():
    calibration = fit_isotonic(
        np.array([1.0, 2, 3, 4, 5, 5]), np.array([0, 1, 0, 0, 1, 1])
    )
    assert calibration.apply(np.array([-9, 1, 3, 4, 9])) == pytest.approx(
        [0, 0, 1 / 3, 2 / 3, 1]
    )
