from collections import Counter
from itertools import groupby, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.llm.substring_dedup import (
    _GEAR_TABLE,
    Chunker,
    compute_gear_hashes,
    remove_repeated_passages,
)
from tests.llm import prose


def split_into_chunks(text):
    data = text.encode()
    return [
        data[a:b] for a, b in pairwise(Chunker().cuts(data, np.array([0, len(data)])))
    ]


def test_gear_hashes_match_rolling_hash_reference():
    data = prose.text(0, 60).encode()
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(_GEAR_TABLE[byte])) % 2**16
        expected.append(rolling_hash)
    assert compute_gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_chunks_are_size_bounded_valid_utf8_and_stable_under_insertion():
    cjk_text = "".join(chr(0x4E00 + n * n % 1999) for n in range(900))
    for text in (prose.text(1, 600), cjk_text, "é" * 900):
        before = split_into_chunks(text)
        assert "".join(chunk.decode() for chunk in before) == text
        assert all(16 <= len(chunk) <= 128 for chunk in before[:-1])
        after = split_into_chunks(f"{text[:300]} inserted {text[300:]}")
        assert sum((Counter(before) - Counter(after)).values()) <= 4


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab é\n") | st.builds(prose.text, st.integers(), st.integers(0, 60))
    )
)
def test_chunks_are_independent_of_adjacent_texts(texts):
    texts = [*texts, "the last text"]
    data = "".join(texts).encode()
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    batch_chunks = [data[a:b] for a, b in pairwise(Chunker().cuts(data, offsets))]
    assert batch_chunks == [
        chunk for text in texts for chunk in split_into_chunks(text)
    ]


def test_removes_repeated_passages_over_fifty_words_and_keeps_short_phrases(docs):
    rows = [
        (
            2 * n + copy,
            f"{prose.text(f'{n}<{copy}', 40)} {shared} {prose.text(f'{n}>{copy}', 40)}",
        )
        for n, shared in enumerate(
            prose.text(n, 51 if n < 500 else 12) for n in range(1000)
        )
        for copy in (0, 1)
    ]
    modified_df = remove_repeated_passages(docs(rows)).filter("removed_bytes > 0")
    assert sorted(prose.collect_by_id(modified_df)) == list(range(1, 1000, 2))


def test_deduplication_matches_sequential_reference(docs):
    passages = [prose.text(1000 + n, 70) for n in range(3)]
    texts = [
        f"{prose.text(n, 5 + n)} {passages[n % 3]}\n{prose.text(-n - 500, 30)}"
        for n in range(40)
    ]
    texts += [
        prose.text(77, 200),
        f"{prose.text(78, 90)} and again {prose.text(78, 90)}",
    ]
    seen, expected = set(), []
    for text in texts:
        flagged_chunks = [
            (chunk in seen, seen.add(chunk), chunk) for chunk in split_into_chunks(text)
        ]
        spans = [
            (is_duplicate, b"".join(x[2] for x in run))
            for is_duplicate, run in groupby(flagged_chunks, lambda x: x[0])
        ]
        expected.append(
            b"".join(
                span
                for is_duplicate, span in spans
                if not is_duplicate or len(span) < 128
            ).decode()
        )

    actual = prose.collect_by_id(remove_repeated_passages(docs(enumerate(texts))))
    assert [actual[n].text for n in range(len(texts))] == expected
    assert [n for n in sorted(actual) if not actual[n].removed_bytes] == [0, 1, 2, 40]
    assert [n for n in actual if not actual[n].shared_bytes] == [40]
    assert all(
        len(texts[n].encode()) - r.removed_bytes == len(r.text.encode())
        for n, r in actual.items()
    )


def test_handles_edge_case_rows(docs):
    long_text = prose.text(5, 40_000)
    duplicate_text = prose.text(6, 100)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text),
        (5, duplicate_text),
        (5, duplicate_text),
        (None, long_text),
    ]
    actual = remove_repeated_passages(docs(rows)).select("doc_id", "text").collect()
    assert Counter(map(tuple, actual)) == Counter([*rows[:3], (4, ""), *rows[4:]])
    assert remove_repeated_passages(docs([])).collect() == []
