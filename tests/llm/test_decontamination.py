import random
from collections import Counter

import pytest

from tabwright.llm.decontamination import find_contamination, drop_contaminated
from tabwright.llm.phrase_index import PhraseIndex
from tests.llm import prose

ITEMS_SCHEMA = "item_id long, text string"


def find_matched_words(words, phrase, slop):
    for start in (i for i, word in enumerate(words) if word == phrase[0]):
        end = start
        prefix = words[: start + len(phrase) + slop]
        for word in phrase:
            end = [*prefix, word].index(word, min(end, len(prefix))) + 1
        if end <= len(prefix):
            yield from range(start, end)


@pytest.mark.parametrize(("window", "slop"), [(None, 0), (4, 0), (None, 2), (5, 1)])
def test_search_matches_brute_force_scan(docs, table, window, slop):
    rng = random.Random(slop)
    texts = [rng.choices("aaabbcde", k=rng.randint(0, 60)) for _ in range(40)]
    queries = [rng.choices("aabbcdef", k=rng.randint(1, 8)) for _ in range(25)]
    expected = {
        (doc_id, query_id, position)
        for doc_id, words in enumerate(texts)
        for query_id, query in enumerate(queries)
        for width in [min(window or len(query), len(query))]
        for offset in range(len(query) - width + 1)
        for position in find_matched_words(words, query[offset : offset + width], slop)
    }
    index = PhraseIndex.build(docs(enumerate(map(" ".join, texts))))
    queries_df = table(enumerate(map(", ".join, queries)), "query_id int, text string")
    matches = index.search(
        queries_df, window=window, slop=slop, block_bytes=400
    ).collect()
    actual = [
        (r.doc_id, r.query_id, position)
        for r in matches
        for position in range(r.start, r.end)
    ]
    assert sorted(actual) == sorted(expected)


def test_counts_hits_once_and_handles_edge_cases(spark, docs, table, tmp_path):
    item_words = [f"w{n}" for n in range(14)]
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[2:])),
        (9, " ".join(item_words[2:])),
    ]
    items += [(3, "Short, item!"), (4, None), (5, "?!"), (None, "nameless")]
    rows = [
        (1, "intro " + "-".join(item_words).upper()),
        (2, " ".join(item_words[:9])),
        (3, " ".join(item_words[9:])),
        (4, prose.text(0, 40_000) + " short item"),
        (5, None),
        (6, ""),
        (7, "a nameless one"),
        (7, "a nameless one"),
        (None, "short item"),
    ]
    PhraseIndex.build(docs(rows, partitions=1), path=str(tmp_path / "index"))
    index = PhraseIndex(spark, str(tmp_path / "index"))
    actual = find_contamination(index, table(items, ITEMS_SCHEMA)).collect()
    assert Counter((*row[:3], *row["items"]) for row in actual) == Counter(
        [
            (1, 15, 14, 9, 10),
            (2, 9, 0),
            (3, 5, 0),
            (4, 40_002, 2, 3),
            (5, 0, 0),
            (6, 0, 0),
        ]
        + [(7, 3, 1), (7, 3, 1), (None, 2, 2, 3)]
    )
    assert {
        row.n_hit
        for row in find_contamination(index, table([], ITEMS_SCHEMA)).collect()
    } == {0}

    decontaminated_df = drop_contaminated(docs(rows), table(items, ITEMS_SCHEMA))
    assert decontaminated_df.columns == docs([]).columns
    assert sorted(row.doc_id for row in decontaminated_df.collect()) == [2, 3, 5, 6]


def test_handles_empty_corpus_and_null_text(docs, table):
    items_df = table([(1, "anything")], ITEMS_SCHEMA)
    assert find_contamination(PhraseIndex.build(docs([])), items_df).collect() == []
    assert find_contamination(PhraseIndex.build(docs([(1, None)])), items_df).first()[
        :3
    ] == (1, 0, 0)
