"""Benchmark decontamination of training documents using a positional inverted index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    struct,
)

from tabwright.llm.phrase_index import PhraseIndex
from tabwright.llm.support.frames import exclude_ids

WINDOW_WORDS = 10


def find_contamination(
    index: PhraseIndex,
    benchmark_df: DataFrame,
    id_col: str = "item_id",
    text_col: str = "text",
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, items, spans)`` for every row of an indexed corpus.

    A benchmark item matches when a document contains ``window`` of its consecutive words, or the
    entire item if it is shorter; ``slop`` is the number of inserted words allowed. ``n_hit``
    counts the words covered by any match, ``items`` lists the distinct matching item ids, and
    ``spans`` gives the word offsets of the matches.

    Null and empty texts have no words, and long texts are never truncated. Duplicate items count
    once. An item with a null id counts towards ``n_hit`` but is omitted from ``items``. Documents
    with the same id share their matches, as do all documents with a null id. An empty benchmark
    produces no matches, and an empty index produces no rows.
    """
    span = struct("start", "end", col("query_id").alias("item_id"))
    matches_df = index.search(benchmark_df, id_col, text_col, window, slop)
    hits_df = matches_df.groupBy(col("doc_id").alias("hit_id")).agg(
        sort_array(collect_set("query_id")).alias("items"),
        sort_array(collect_set(span)).alias("spans"),
    )
    joined_df = index.documents().join(
        hits_df, col("doc_id").eqNullSafe(col("hit_id")), "left"
    )
    spans = coalesce("spans", array())
    return joined_df.select(
        "doc_id",
        "n_words",
        _count_covered_words(spans).alias("n_hit"),
        coalesce("items", array()).alias("items"),
        spans.alias("spans"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop documents matching any ``(item_id, text)`` row of ``benchmark_df``; keep all columns.

    Rows with a null id are indistinguishable, so all are dropped if any of them is contaminated.
    """
    index = PhraseIndex.build(docs, id_col, text_col)
    contaminated_ids = (
        index.search(benchmark_df, "item_id", "text", window, slop)
        .select("doc_id")
        .distinct()
    )
    return exclude_ids(docs, id_col, contaminated_ids, match_null=True)


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of ``spans``, which must be sorted by start offset."""

    def make_state(total: Column, max_end: Column) -> Column:
        return struct(
            total.cast("long").alias("total"), max_end.cast("long").alias("reach")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        return make_state(
            acc["total"] + max_end - greatest(acc["reach"], span["start"]), max_end
        )

    return aggregate(spans, make_state(lit(0), lit(0)), merge_span)["total"]
