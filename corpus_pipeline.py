"""Build a cleaned, source-mixed training corpus from raw documents. Part of ``tabwright.llm``.

Each stage takes the previous stage's output and a data directory containing the ``labels`` and
``benchmark`` tables. Stages pass through all input columns, regardless of name. Null text is
treated as empty, long text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.llm.decontamination import drop_contaminated
from tabwright.llm.exact_dedup import drop_exact_duplicates
from tabwright.llm.jaccard_join import JaccardJoin
from tabwright.llm.jobs import held_out, load_table
from tabwright.llm.mixing import mix_sources, compute_temperature_weights
from tabwright.llm.support.frames import materialise
from tabwright.llm.toxicity import drop_toxic, fit_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a predicted toxicity probability of at least 0.5.

    Duplicate rows are kept or dropped together. If no document has a label, all rows are kept.
    """
    labels = load_table(spark, sf_dir, "labels").filter(~held_out(5))
    return drop_toxic(docs, fit_toxicity(docs, labels))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest id.

    Rows with a null id are kept, one per distinct text.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster.

    Documents are linked at a Jaccard similarity threshold of 0.8 on five-word shingles. Duplicate
    rows are kept once. Rows with a null id or no words are not clustered and are kept.
    """
    return JaccardJoin(width=5, threshold=0.8).drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a 10-gram from a benchmark item, or a shorter item in full.

    Rows with the same id are kept or dropped together, as are all rows with a null id.
    """
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources, weighting each by the square root of its size.

    The mix ends once exhausted sources account for over 1% of the weight, so a rare source cannot
    end it early. Adds the source ``weight``, the block ``slot`` and the read-order ``position``,
    replacing any input columns whose names ``mix_sources`` uses. Rows with a null source form
    their own source. Duplicate rows and rows with a null id each get their own position.
    """
    mixed_df = mix_sources(docs, compute_temperature_weights(docs))
    return mixed_df.filter("in_mix").drop("in_mix", "block", "release", "deadline")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output as Parquet."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
