import hashlib
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tabwright.llm import exact_dedup
from tabwright.llm.exact_dedup import (
    HashIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm import prose


def verdicts(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


def test_handles_edge_cases(docs):
    long_text = prose.text(0, 50_000)
    rows = [
        (1, "a b"),
        (2, "a \t\r\n b"),
        (3, " a b"),
        (4, "A b"),
        (5, "a\xa0b"),
        (7, None),
        (6, ""),
    ]
    rows += [
        (8, "twice"),
        (8, "twice"),
        (None, "twice"),
        (None, "alone"),
        (-9, long_text),
        (9, long_text),
    ]
    rows += [(10, long_text + "!")]
    assert Counter(map(tuple, find_exact_duplicates(docs(rows)).collect())) == Counter(
        verdicts(rows)
    )
    assert find_exact_duplicates(docs([])).collect() == []

    deduplicated_df = drop_exact_duplicates(docs(rows))
    assert deduplicated_df.columns == docs([]).columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 3, 4, 5, 6, 8, None, None, -9, 10]
    )


@pytest.mark.parametrize("key_bits", [2, 63])
def test_results_are_exact_with_hash_collisions_and_skew(spark, docs, key_bits):
    rows = [(n, prose.text(n % 150 if n % 3 else 0, 12)) for n in range(600)]
    index = HashIndex(spark, bucket_bytes=16_000, key_bits=key_bits)
    assert Counter(map(tuple, index.insert(docs(rows)).collect())) == Counter(
        verdicts(rows)
    )
    assert 2 <= index.directory.depth <= key_bits


def test_reopened_index_retains_entries_and_doubles_directory(spark, docs, tmp_path):
    def open_index():
        return HashIndex(spark, str(tmp_path / "index"), bucket_bytes=8_000)

    open_index().insert(docs([(1000 + n, f"text {n}") for n in range(50)]))
    initial_directory = open_index().directory
    actual = prose.collect_by_id(
        open_index().insert(docs([(n, f"text  {n}") for n in range(400)]))
    )
    for n, row in actual.items():
        assert row[1:4] == ((1000 + n, 2, False) if n < 50 else (n, 1, True))

    resized_directory = open_index().directory
    assert (
        len(resized_directory.slots)
        == 2**resized_directory.depth
        > len(initial_directory.slots)
    )
    assert all(bucket.n_bytes <= 8_000 for bucket in resized_directory.buckets())
    bucket_tables = [
        (b, pq.read_table(tmp_path / "index" / b.file))
        for b in resized_directory.buckets()
        if b.file
    ]
    assert (
        sum(
            b.holds(key)
            for b, entries in bucket_tables
            for key in entries["key"].to_pylist()
        )
        == 400
    )

    open_index().insert(docs([(5000, "text 7")]))
    assert (
        len(
            {b.file for b in open_index().directory.slots}
            - {b.file for b in resized_directory.slots}
        )
        == 1
    )


def test_groups_duplicates_across_small_arrow_batches(docs, setting, monkeypatch):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr(exact_dedup, "_WAITING_BYTES", 600)
    rows = [(n, f"text {n % 40 if n % 3 else 0}") for n in range(400)]
    assert Counter(map(tuple, find_exact_duplicates(docs(rows)).collect())) == Counter(
        verdicts(rows)
    )
