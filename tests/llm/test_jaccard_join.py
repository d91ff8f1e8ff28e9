import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tabwright.llm.jaccard_join import JaccardJoin
from tests.llm import prose


def shingles(text, width):
    words = text.encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + bool(words))
    }


def find_similar_pairs(shingle_sets, threshold):
    for a, b in combinations(range(len(shingle_sets)), 2):
        similarity = Fraction(
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]) or 1,
        )
        if similarity >= Fraction(str(threshold)):
            yield b, a, float(similarity)


def cluster_brute_force(texts, width, threshold):
    shingle_sets, labels = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for a, b, _ in find_similar_pairs(shingle_sets, threshold):
        min_label, max_label = sorted((labels[a], labels[b]))
        labels = [min_label if label == max_label else label for label in labels]
    return [(n, len(shingle_sets[n]), labels[n]) for n in range(len(texts))]


def generate_near_duplicates(seed):
    """Generate clusters with similarities above and below any threshold, a chain of cumulative edits, and very short texts."""
    rng, texts = random.Random(seed), []
    for cluster in range(6):
        base_words = prose.words(cluster, 30 * (cluster + 1))
        texts += [
            prose.apply_random_edits(base_words, rng.random(), rng.randint(0, 8))
            for _ in range(25)
        ]
    chain_words = prose.words(99, 120)
    for step in range(30):
        texts.append(chain_words := prose.apply_random_edits(chain_words, step, 2))
    texts += [rng.choices("abc", k=rng.randint(0, 12)) for _ in range(80)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(3, 0.9),
        JaccardJoin(5, 0.8, shard_bytes=20_000, tile_rows=4),
        JaccardJoin(2, 0.6, shard_bytes=50_000, tile_rows=16, partners=1),
    ],
)
def test_connected_components_match_brute_force(docs, join):
    texts = generate_near_duplicates(join.width)
    actual = sorted(map(tuple, join.components(docs(enumerate(texts))).collect()))
    assert actual == cluster_brute_force(texts, join.width, join.threshold)


def test_links_include_all_similar_pairs_of_class_representatives(docs):
    texts = generate_near_duplicates(1)
    shingle_sets = [shingles(text, 3) for text in texts]
    representative_ids = [
        shingle_sets.index(shingle_set) if shingle_set else n
        for n, shingle_set in enumerate(shingle_sets)
    ]
    links_df, classes_df = JaccardJoin(3, 0.75, tile_rows=8).links(
        docs(enumerate(texts))
    )
    assert sorted(classes_df.collect()) == list(enumerate(representative_ids))
    expected = [
        link
        for link in find_similar_pairs(shingle_sets, 0.75)
        if {*link[:2]} <= {*representative_ids}
    ]
    assert sorted(links_df.collect()) == sorted(expected) and len(expected) > 500


def test_components_are_correct_without_hub_pairs(docs, table, monkeypatch):
    empty_pairs_df = table([], "doc_id long, other_id long")
    monkeypatch.setattr(JaccardJoin, "_hub_pairs", lambda *_: empty_pairs_df)
    texts = generate_near_duplicates(0)
    actual = JaccardJoin(3, 0.8, tile_rows=8, partners=1).components(
        docs(enumerate(texts))
    )
    assert sorted(map(tuple, actual.collect())) == cluster_brute_force(texts, 3, 0.8)


def test_verified_pair_count_is_linear_in_cluster_size(docs, monkeypatch):
    pair_counts = []
    original_verify = JaccardJoin._verified

    def count_and_verify(self, pairs, profiles):
        pair_counts.append(pairs.count())
        return original_verify(self, pairs, profiles)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    base_words = prose.words(0, 200)
    rows = [
        (n, " ".join(prose.apply_random_edits(base_words, n, 2))) for n in range(1500)
    ]
    assert {
        row.component_id for row in JaccardJoin().components(docs(rows)).collect()
    } == {0}
    assert sum(pair_counts) < 10 * len(rows)


def test_handles_edge_cases_and_similarity_equal_to_threshold(docs):
    long_doc_words = prose.words(1, 40_000)
    rows = [
        (1, None),
        (2, None),
        (3, " \n"),
        (4, ""),
        (5, "Two words"),
        (6, "two\tWORDS "),
    ]
    rows += [
        (7, "a b c d e f"),
        (8, "a b c d e f g"),
        (9, "Élan"),
        (10, "élan"),
        (None, "two words"),
    ]
    rows += [
        (-11, " ".join(long_doc_words)),
        (12, " ".join(prose.apply_random_edits(long_doc_words, 0, 50))),
    ]
    rows += [
        (8, "a b c d e f g"),
        (13, "all by itself twice"),
        (13, "all by itself twice"),
    ]
    join = JaccardJoin(3, 0.8)
    actual = join.components(docs(rows)).collect()
    duplicate_of = {6: 5, 8: 7, 12: -11}
    assert Counter((r[0], r[2]) for r in actual) == Counter(
        (n, duplicate_of.get(n, n)) for n, _ in rows
    )
    assert {r[0]: r[1] for r in actual}.items() >= {
        1: 0,
        3: 0,
        4: 0,
        5: 1,
        7: 4,
        8: 5,
    }.items()

    deduplicated_df = join.drop_near_duplicates(docs(rows))
    assert deduplicated_df.columns == docs([]).columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        {n for n, _ in rows} - {*duplicate_of}
    )
    assert join.components(docs([])).collect() == []
