import html
import re
import zlib

import pytest

from tabwright.llm import jobs, jobs_sql
from tabwright.llm.__main__ import main
from tests.llm import prose
from tests.support.compare import assert_matches_sql


@pytest.fixture(scope="module")
def documents(spark, corpus_dir):
    return prose.collect_by_id(jobs.load_table(spark, corpus_dir, "documents"))


@pytest.mark.parametrize(
    "job", [jobs.exact_dedup, jobs.jaccard_join, jobs.decontamination]
)
def test_job_matches_reference_sql(spark, corpus_dir, job):
    assert_matches_sql(
        job(spark, corpus_dir), getattr(jobs_sql, job.__name__.upper()), corpus_dir
    )


def test_html_extraction_returns_article_text(spark, corpus_dir):
    actual = prose.collect_by_id(jobs.html_extraction(spark, corpus_dir))
    for page in jobs.load_table(spark, corpus_dir, "pages").collect():
        text_nodes = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(node).split()) for node in text_nodes))
        )
        assert actual[page.page_id] == (page.page_id, page.url, text, len(text))


def test_language_id_is_accurate_on_held_out_documents(spark, corpus_dir, documents):
    actual = jobs.language_id(spark, corpus_dir).collect()
    held_out = [row for row in actual if row.held_out]
    assert {r.doc_id for r in held_out} == {
        n for n in documents if zlib.crc32(b"%d" % n) % 5 == 0
    }
    assert sum(
        row.lang_pred == documents[row.doc_id].lang for row in held_out
    ) >= 0.95 * len(held_out)


def test_toxicity_beats_all_negative_baseline(spark, corpus_dir, documents):
    actual = prose.collect_by_id(jobs.toxicity(spark, corpus_dir))
    labels = jobs.load_table(spark, corpus_dir, "labels").collect()
    assert actual.keys() == documents.keys()
    assert all(row.predicted == (row.score >= 0.5) for row in actual.values())
    n_errors = sum(actual[label.doc_id].predicted != label.toxic for label in labels)
    assert n_errors < sum(label.toxic for label in labels)


def test_language_model_counts_all_training_tokens(spark, corpus_dir, documents):
    actual = jobs.lm_scoring(spark, corpus_dir).collect()
    token_counts = {
        n: len(row.text.encode().split()) + 1 for n, row in documents.items()
    }
    assert {row.doc_id: row.n_tokens for row in actual} == token_counts
    assert {row.train_tokens for row in actual} == {
        sum(r.n_tokens for r in actual if not r.held_out)
    }
    assert all(
        r.n_known == r.n_tokens and r.base_score < r.score < 0
        for r in actual
        if not r.held_out
    )


def test_license_scan_detects_notices(spark, corpus_dir, documents):
    licensed_ids = {
        row.doc_id
        for row in jobs.license_scan(spark, corpus_dir).collect()
        if row.license
    }
    notice_pattern = re.compile(
        "(?m)^(All rights reserved|(This work is l|L)icensed under|Released under)"
    )
    assert licensed_ids == {
        n for n, row in documents.items() if notice_pattern.search(row.text)
    }


def test_substring_dedup_removes_text_from_later_duplicates(
    spark, corpus_dir, documents
):
    actual = prose.collect_by_id(jobs.substring_dedup(spark, corpus_dir))
    seen_texts = set()
    for doc_id, row in sorted(documents.items()):
        assert (
            actual[doc_id].text == ""
            or row.text not in seen_texts
            or len(row.text) < 128
        )
        seen_texts.add(row.text)


def test_source_mixing_assigns_each_document_a_unique_position(
    spark, corpus_dir, documents
):
    actual = jobs.source_mixing(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(documents)
    assert len({row.position for row in actual}) == len(actual)


def test_job_runs_from_cli(spark, docs, tmp_path):
    docs([(1, "same"), (2, "same")]).write.parquet(f"{tmp_path}/documents.parquet")
    main(["exact_dedup", str(tmp_path), f"{tmp_path}/out"])
    assert dict(spark.read.parquet(f"{tmp_path}/out")["doc_id", "kept"].collect()) == {
        1: 1,
        2: 0,
    }
