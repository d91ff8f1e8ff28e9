import numpy as np
import pyarrow as pa
import pytest

from tabwright.llm.language_id import (
    _sample_training_examples,
    _build_presence_matrix,
    fit_language_classifier,
    identify_languages,
)
from tests.llm import prose

SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages, two of which share half of their syllables.
SYLLABLES = {
    "aa": "ka lo mi ren tu sha vo ne".split(),
    "bb": "ka lo mi ren dri pa zé qui".split(),
    "cc": "жа ло ми рен ту ша".split(),
}


def example(n):
    language = ["aa", "aa", "aa", "bb", "cc"][n % 5]
    return n, prose.text(n, 5 + n % 40, SYLLABLES[language]), language


@pytest.fixture(scope="module")
def model(docs):
    edge_cases = [
        (900, None, "zz"),
        (901, "123", "zz"),
        (902, "ka lo", None),
        example(0),
        example(0),
    ]
    train_df = docs([*map(example, range(300)), *edge_cases], SCHEMA)
    return fit_language_classifier(train_df, examples_per_language=100, landmarks=30)


def test_identifies_language_of_unseen_texts(docs, model):
    rows = list(map(example, range(1000, 1300)))
    predictions = prose.collect_by_id(identify_languages(docs(rows, SCHEMA), model))
    assert model.languages == ["aa", "bb", "cc"]
    assert (
        np.mean([predictions[n].language == language for n, _, language in rows])
        >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in predictions.values())


def test_handles_edge_case_rows(docs, model):
    padded_text = "12 " * 100_000 + prose.text(0, 30, SYLLABLES["cc"]).upper()
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! ½ 😀"),
        (4, padded_text),
        (4, padded_text),
        (None, padded_text),
    ]
    predictions = identify_languages(docs(rows), model).orderBy("doc_id").collect()
    assert [row.language for row in predictions] == [
        "cc",
        "und",
        "und",
        "und",
        "cc",
        "cc",
    ]
    assert [row.score for row in predictions[1:4]] == [0, 0, 0]
    assert identify_languages(docs([]), model).collect() == []

    empty_model = fit_language_classifier(docs([], SCHEMA))
    assert identify_languages(docs([(1, "ka")]), empty_model).first() == (1, "und", 0)


def test_kernel_counts_shared_ngrams_once():
    def extract_ngrams(text):
        padded = f"   {text}      "
        return {padded[i : i + n] for n in (1, 2, 3, 4) for i in range(len(text) + 6)}

    presence = _build_presence_matrix(pa.array(["Banana, band", "bandana"]))
    ngram_sets = [extract_ngrams("banana  band"), extract_ngrams("bandana")]
    assert (presence @ presence.T).tolist() == [
        [len(a & b) for b in ngram_sets] for a in ngram_sets
    ]


def test_matches_exact_kernel_ridge_when_all_texts_are_landmarks(docs):
    train_rows = list(map(example, range(25)))
    test_rows = list(map(example, range(50, 60)))
    classifier = fit_language_classifier(
        docs(train_rows, SCHEMA), landmarks=90, ridge=0.1
    )
    vectors = _build_presence_matrix(
        pa.array([text for _, text, _ in train_rows + test_rows])
    ).astype(float)
    x_train, x_test = np.split(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), [25]
    )
    targets = np.array(
        [
            [row[2] == language for language in classifier.languages]
            for row in train_rows
        ]
    )
    exact_scores = (
        x_test
        @ x_train.T
        @ np.linalg.solve(x_train @ x_train.T + 0.1 * np.eye(25), targets)
    )
    predictions = (
        identify_languages(docs(test_rows, SCHEMA), classifier)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in predictions] == pytest.approx(
        exact_scores.max(axis=1).clip(0, 1), abs=1e-4
    )


def test_training_sample_is_deduplicated_and_capped_per_language(docs):
    df = docs([*map(example, range(500)), *[(0, "same text", "dd")] * 500], SCHEMA)
    languages, sample_df = _sample_training_examples(
        df, "text", "lang", limit=30, max_languages=4
    )
    assert languages == ["aa", "bb", "cc", "dd"]
    counts = dict(sample_df.groupBy("language").count().collect())
    assert counts == {"aa": 30, "bb": 30, "cc": 30, "dd": 1}
    with pytest.raises(ValueError, match="raise max_languages"):
        fit_language_classifier(df, max_languages=3)
