"""Extract the main text of web pages by removing each site's template.

The subtree of every block-level element is hashed, and Spark counts how many of a host's pages
contain each hash. Hashes are also counted per section, since a section may have its own notices or
language. Recurring subtrees form the site's template and are removed from its pages. This misses
boilerplate that varies between pages, such as adverts and comments, and does not work for hosts
with very few pages. Such boilerplate is removed when its tag, role, class or id identifies it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract,
    size,
    struct,
    when,
)

from tabwright.llm.main_text import extract_article_text, get_subtree_digests
from tabwright.llm.page_outline import PageOutline
from tabwright.llm.support.frames import column, salted_join, materialise

_NEARLY_ALL = 0.9
_MAX_BROADCAST_BYTES = 32 << 20


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase host without user info or port, or null if it has no host."""
    host = regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return nullif(lower(host), lit(""))


def extract_section(url: Column) -> Column:
    """Return the host and first directory (``example.org/news``), or null if either is missing."""
    first_dir = regexp_extract(url, r"^[^/?#]*//[^/?#]*(/[^/?#]+)/", 1)
    return concat(extract_host(url), nullif(first_dir, lit("")))


def learn_templates(
    pages: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    min_pages: int = 3,
    min_share: float = 0.5,
    min_section_pages: int = 10,
) -> DataFrame:
    """Return ``(scope, template)``: the subtrees that recur across each scope's pages.

    A scope is a host or one of its sections. A page counts towards both, and both templates are
    removed from it. A subtree must occur on at least ``min_pages`` pages and at least ``min_share``
    of the scope's pages. In a section it must also occur on ``min_section_pages`` pages, since a
    few articles may share a sentence.

    Pages are deduplicated by main text, so a frequently copied article is not mistaken for a
    template. Regardless of the host's size, a template has at most ``1 / min_share`` times as many
    subtrees as an average page.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    url = column(url_col)
    scopes = array_compact(array(extract_host(url), extract_section(url)))
    page_digests = (
        pages.filter(extract_host(url).isNotNull())
        .select(scopes.alias("scopes"), _to_utf8_html(html_col))
        .dropna()
        .mapInArrow(
            _hash_subtrees, "scopes array<string>, content long, digests array<long>"
        )
        .withColumn("scope", explode("scopes"))
        .groupBy("scope", "content")
        .agg(F.min("digests").alias("digests"))
    )
    is_section = col("scope").contains("/")
    min_count = when(is_section, max(min_pages, min_section_pages)).otherwise(min_pages)
    # Append a null digest to every page as a sentinel, so its count is the scope's page count.
    digest_counts = (
        page_digests.select(
            "scope", explode(array_append("digests", None)).alias("digest")
        )
        .groupBy("scope", "digest")
        .count()
        .filter(col("count") >= min_count)
    )
    digest_counts = materialise(digest_counts, "subtrees")
    page_counts = digest_counts.filter("digest IS NULL").select(
        "scope", col("count").alias("pages")
    )
    share = col("count") / col("pages")
    entry = struct("digest", (share >= _NEARLY_ALL).alias("nearly_all"))
    return (
        salted_join(digest_counts.dropna(), page_counts, "scope", spread_by="digest")
        .filter(share >= min_share)
        .groupBy("scope")
        .agg(collect_list(entry).alias("template"))
    )


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return ``(page_id, url, text)`` for every row, with site templates removed.

    If ``templates`` is not given, they are learned from ``pages``.

    The text consists of the article's blocks in document order, separated by blank lines, with
    character references decoded and whitespace collapsed within each block. It is never truncated.
    Null HTML, or a page without an article, produces an empty string. A page without a host has no
    template. Ids are passed through, including nulls and duplicates. Empty input returns an empty
    DataFrame.
    """
    templates = (
        learn_templates(pages, url_col, html_col) if templates is None else templates
    )
    templates = materialise(templates, "templates")
    rows = pages.select(
        column(id_col).cast("long").alias("page_id"),
        column(url_col).cast("string").alias("url"),
        extract_host(column(url_col)).alias("host"),
        extract_section(column(url_col)).alias("section"),
        _to_utf8_html(html_col),
    )
    host_templates, section_templates = (
        templates.select(
            col("scope").alias(key), col("template").alias(f"{key}_template")
        )
        for key in ("host", "section")
    )
    estimated_bytes = F.sum(octet_length("scope") + 32 * (size("template") + 2))
    if (templates.agg(estimated_bytes).first()[0] or 0) <= _MAX_BROADCAST_BYTES:
        joined = rows.join(broadcast(host_templates), "host", "left")
        joined = joined.join(broadcast(section_templates), "section", "left")
    else:
        # Combine both templates into one lookup table first, so the HTML is shuffled only once.
        rows = rows.withColumn("scope", coalesce("section", "host"))
        lookup = rows.select("scope", "host", "section").distinct()
        lookup = lookup.join(host_templates, "host", "left").join(
            section_templates, "section", "left"
        )
        lookup = lookup.drop("host", "section")
        joined = salted_join(rows, lookup, "scope", spread_by="page_id", how="left")
    return joined.mapInArrow(
        _extract_text_batches, "page_id long, url string, text string"
    )


def _to_utf8_html(html_col: str) -> Column:
    return make_valid_utf8(column(html_col).cast("string")).alias("html")


def _hash_subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        content_hashes, digests = [], []
        for markup in batch["html"]:
            outline = PageOutline(markup.as_py())
            content_hashes.append(
                xxhash.xxh3_64_intdigest(extract_article_text(outline, {}).encode())
                >> 1
            )
            digests.append(get_subtree_digests(outline))
        yield pa.record_batch(
            {
                "scopes": batch["scopes"],
                "content": pa.array(content_hashes, pa.int64()),
                "digests": pa.array(digests, pa.list_(pa.int64())),
            }
        )


def _extract_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        columns = batch["html"], batch["host_template"], batch["section_template"]
        for markup, host_template, section_template in zip(*columns, strict=True):
            template = {}
            for entry in (host_template.as_py() or []) + (
                section_template.as_py() or []
            ):
                template[entry["digest"]] = (
                    template.get(entry["digest"]) or entry["nearly_all"]
                )
            texts.append(extract_article_text(PageOutline(markup.as_py()), template))
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
