"""Licence detection by canonical text digest, using only Spark SQL expressions.

Canonicalisation follows the SPDX matching guidelines. Case, whitespace, punctuation, comment
markers, list numbers, copyright lines and regional spellings are ignored; all other letters and
digits are significant. Known and scanned texts are canonicalised with the same expressions and
hash-joined on their SHA-256.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    from_json,
    get,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    when,
)

from tabwright.llm.known_licenses import catalogue
from tabwright.llm.support.frames import select_id_and_text, materialise

# Maps each spelling variant to its canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Match a copyright statement or list number at the start of a line, after any comment markers.
# A copyright match stops before any licence notice on the same line.
_COMMENT_PREFIX_PATTERN = r"[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT_PATTERN = (
    r"(?:copyright\h*+(?:\(c\)|©|\d{4}|[\[<{])|\(c\)\h*+\d{4}|©)"
    r".*?(?=all rights reserved|(?:licen[sc]ed|released|distributed) under|$)"
)
_LIST_NUMBER_PATTERN = r"\(?\d{1,2}[.)]\h"
_LINE_PREFIX_PATTERN = (
    rf"(?m)^{_COMMENT_PREFIX_PATTERN}(?:{_COPYRIGHT_PATTERN}|{_LIST_NUMBER_PATTERN})"
)

_MATCH_SCOPES = ["text", "paragraph", "line"]
_MAX_BROADCAST_DIGESTS = 200_000


def built_in_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in ``(license, category, text)`` catalogue. Union it with your own rows."""
    entries = from_json(lit(json.dumps(list(catalogue()))), "array<array<string>>")
    entries_df = spark.range(1, numPartitions=1).select(explode(entries).alias("entry"))
    return entries_df.selectExpr(
        "entry[0] AS license", "entry[1] AS category", "entry[2] AS text"
    )


def canonical_digest(text: Column) -> Column:
    """Return the hex SHA-256 of the full text's canonical form. Null is treated as empty text."""
    return _digest(_canonicalise_lines(text))


def scan_licenses(
    docs: DataFrame,
    known: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Match each full text, and each of its paragraphs and lines, against known licences.

    ``known`` has columns ``(license, category, text)`` and defaults to ``built_in_licenses``.
    Returns one row per id:

    - ``licenses``: all matched licences, sorted.
    - ``license``, ``category``, ``scope``: the match with the widest scope (text, paragraph or
      line), with ties going to the licence that sorts first. Null if nothing matches.
    - ``canonical_sha256``: the digest of the full text, useful for grouping unknown licences.

    A licence does not match if it is only mentioned in a sentence or differs by even one word. Null
    and empty texts match nothing, and long texts are not truncated. Rows with the same id,
    including null, are aggregated together. Empty input produces an empty result.
    """
    known = built_in_licenses(docs.sparkSession) if known is None else known
    digests_df = (
        known.select(
            canonical_digest(col("text")).alias("digest"), "license", "category"
        )
        .filter(col("license").isNotNull() & (col("digest") != sha2(lit(""), 256)))
        .distinct()
    )
    digests_df = materialise(digests_df, "license-digests")
    join_hint = (
        "broadcast" if digests_df.count() <= _MAX_BROADCAST_DIGESTS else "shuffle_hash"
    )

    lines = col("lines")
    paragraphs = when(lines.contains("\n\n"), split(lines, "\n\n+"))
    segments_df = (
        select_id_and_text(docs, id_col, text_col)
        .select("doc_id", _canonicalise_lines(col("text")).alias("lines"))
        .select(
            "doc_id", posexplode(array(array(lines), paragraphs, split(lines, "\n")))
        )
        .select("doc_id", col("pos").alias("scope"), explode("col").alias("unit"))
        .filter((col("scope") != 1) | btrim("unit", lit("\n")).contains("\n"))
        .select("doc_id", "scope", _digest(col("unit")).alias("digest"))
    )
    is_full_text = col("scope") == 0
    is_match = col("license").isNotNull()
    match = when(is_match, struct("scope", "license", "category"))
    matches_df = (
        segments_df.join(digests_df.hint(join_hint), "digest", "left")
        .filter(is_full_text | is_match)
        .groupBy("doc_id")
        .agg(
            collect_set(match).alias("matches"),
            F.min(when(is_full_text, col("digest"))).alias("canonical_sha256"),
        )
    )
    best_match = array_min("matches")
    return matches_df.select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["category"].alias("category"),
        get(lit(_MATCH_SCOPES), best_match["scope"]).alias("scope"),
        sort_array(array_distinct("matches.license")).alias("licenses"),
        "canonical_sha256",
    )


def _canonicalise_lines(text: Column) -> Column:
    """Normalise case and spelling, keeping only significant letters, digits and line breaks."""
    normalised = regexp_replace(
        lower(coalesce(text, lit(""))), _LINE_PREFIX_PATTERN, ""
    )
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        normalised = replace(normalised, lit(variant), lit(canonical))
    return regexp_replace(normalised, r"[^\p{L}\p{N}\n]+", "")


def _digest(lines: Column) -> Column:
    """Join canonicalised lines and return their SHA-256.

    "copyright owner" is normalised after joining because the two words may span a line break.
    """
    joined = replace(lines, lit("\n"), lit(""))
    return sha2(replace(joined, lit("copyrightowner"), lit("copyrightholder")), 256)
