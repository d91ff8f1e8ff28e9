"""Jobs that run each corpus operator with standard settings on the tables in a data directory.

The directory contains Parquet tables named ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from tabwright.llm.decontamination import find_contamination
from tabwright.llm.exact_dedup import find_exact_duplicates
from tabwright.llm.jaccard_join import JaccardJoin
from tabwright.llm.kneser_ney import score_texts, train_language_model
from tabwright.llm.language_id import fit_language_classifier, identify_languages
from tabwright.llm.licenses import scan_licenses
from tabwright.llm.mixing import mix_sources, compute_temperature_weights
from tabwright.llm.phrase_index import PhraseIndex
from tabwright.llm.site_templates import extract_main_text
from tabwright.llm.substring_dedup import remove_repeated_passages
from tabwright.llm.toxicity import fit_toxicity, toxicity_score


def load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def held_out(n_folds: int) -> Column:
    """Flag about one in ``n_folds`` documents as held out from training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % n_folds == 0).alias("held_out")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen passages removed, and the removed spans."""
    return remove_repeated_passages(load_table(spark, data_dir, "documents"))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in characters."""
    texts = extract_main_text(load_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.9 on three-word shingles."""
    return JaccardJoin(width=3, threshold=0.9).components(
        load_table(spark, data_dir, "documents")
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's 10-gram overlap with the benchmark and summarise matching items."""
    index = PhraseIndex.build(load_table(spark, data_dir, "documents"))
    item_ids = sort_array(col("items").cast("array<string>"))
    return find_contamination(index, load_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mix weighted by the square root of source size."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, compute_temperature_weights(docs))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on 80% of the labels."""
    docs = load_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, load_table(spark, data_dir, "labels").filter(~held_out(5))
    )
    scored = docs.select(
        "doc_id", held_out(5), toxicity_score(col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 90% of the corpus.

    ``base_score`` is the log10 probability under a smoothed unigram baseline.
    """
    docs = load_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~held_out(10)))
    return score_texts(docs, model).select(
        "doc_id",
        held_out(10),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_log10_probability").alias("base_score"),
        col("log10_probability").alias("score"),
        "perplexity",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licence texts and notices in each document."""
    return scan_licenses(load_table(spark, data_dir, "documents"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after normalising whitespace, and flag the document to keep."""
    return find_exact_duplicates(load_table(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on 80% of the corpus."""
    docs = load_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_classifier(docs.filter(~held_out(5)))
    )
    return predictions.select(
        "doc_id", held_out(5), col("language").alias("lang_pred"), "score"
    )
