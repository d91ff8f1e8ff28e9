from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import prose

SCHEMA = "doc_id long, text string, lang string, source string"
BENCHMARK_ITEM = prose.text("item", 25)
CLEAN_ROWS = [(n, prose.text(n, 150), "xx", "ab"[n % 2]) for n in range(1, 81)]
# The insults are synthetic test data.
TOXIC_ROWS = [
    (n, f"{prose.text(n, 80)} you stupid idiot", "xx", "a") for n in range(100, 130)
]
BAD_ROWS_BY_STAGE = {
    "toxicity": TOXIC_ROWS,
    "exact_dedup": [
        (200, CLEAN_ROWS[0][1].replace(" ", " \n"), "xx", "b"),
        CLEAN_ROWS[1],
    ],
    "jaccard_join": [(300, CLEAN_ROWS[2][1] + " with a tail", "xx", "b")],
    "decontamination": [
        (400, f"{prose.text(400, 200)} {BENCHMARK_ITEM.title()}", "xx", "b")
    ],
    "source_mixing": [],
}
ROWS = CLEAN_ROWS + [row for rows in BAD_ROWS_BY_STAGE.values() for row in rows]


@pytest.fixture(scope="module")
def folder(table, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [(row[0], int(row in TOXIC_ROWS)) for row in CLEAN_ROWS + TOXIC_ROWS[:20]]
    table(ROWS, SCHEMA).write.parquet(f"{path}/documents.parquet")
    table(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    table([(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_removes_only_its_bad_rows(spark, docs, folder):
    edge_cases = [(500, None, None, "a"), (501, prose.text(501, 30_000), None, "b")]
    edge_cases += [(None, prose.text(502, 50), "xx", "a"), (503, "?", "xx", "b")]
    df = docs(ROWS + edge_cases, SCHEMA)
    expected_ids = [row[0] for row in ROWS + edge_cases]
    input_columns = df.columns
    for index, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, df, folder).write.parquet(f"{folder}/stage-{index}")
        df = spark.read.parquet(f"{folder}/stage-{index}")
        for row in BAD_ROWS_BY_STAGE[name]:
            expected_ids.remove(row[0])
        assert Counter(row.doc_id for row in df.collect()) == Counter(expected_ids)
        assert df.columns == input_columns or name == "source_mixing"


def test_end_to_end_run_returns_clean_documents_interleaved(spark, folder):
    mixed_rows = corpus_pipeline.run(spark, folder).orderBy("position").collect()
    assert sorted(row[:4] for row in mixed_rows) == CLEAN_ROWS
    assert "".join(row.source for row in mixed_rows) == "aaaabbbb" * 10


def test_mixing_downsamples_dominant_source(spark, docs, folder):
    rows = [(n, None, None, None if n < 100 else "big") for n in range(500)]
    mixed_df = corpus_pipeline.mix(spark, docs(rows, SCHEMA), folder)
    counts = dict(mixed_df.groupBy("source").count().collect())
    assert counts[None] == 100 and 215 <= counts["big"] <= 235


def test_mixing_keeps_rare_sources_without_truncating_others(spark, docs, folder):
    sources = [f"s{n}" for n in range(20)] * 1200 + ["rare"] * 5 + [None]
    rows = [(n, None, None, source) for n, source in enumerate(sources)]
    mixed_df = corpus_pipeline.mix(spark, docs(rows, SCHEMA), folder).filter(
        "weight > 0"
    )
    assert dict(mixed_df.groupBy("source").count().collect()) == Counter(sources)


def test_mixing_continues_after_upweighted_rare_source_is_exhausted(
    spark, docs, folder
):
    sources = ["a", "b"] * 4000 + ["rare"] * 40
    rows = [(n, None, None, source) for n, source in enumerate(sources)]
    mixed_df = corpus_pipeline.mix(spark, docs(rows, SCHEMA), folder)
    assert dict(mixed_df.groupBy("source").count().collect()) == Counter(sources)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_input_returns_empty_output(spark, docs, folder, stage):
    assert stage(spark, docs([], SCHEMA), folder).collect() == []
