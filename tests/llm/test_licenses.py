import hashlib
import textwrap

from pyspark.sql.functions import col, count_distinct

from tabwright.llm.known_licenses import APACHE_HEADER, BSD_2_CLAUSE, BSD_3_CLAUSE, MIT
from tabwright.llm.licenses import built_in_licenses, canonical_digest, scan_licenses
from tests.llm import prose
from tests.support.compare import get_physical_plan


def test_matches_reformatted_licenses_but_not_modified_ones(docs):
    # The copyright holders are fictional.
    bsd = textwrap.fill(BSD_3_CLAUSE, 30).replace("HOLDER", "OWNER")
    for clause_number in "123":
        bsd = bsd.replace(f"{clause_number}.", "*")
    cases = [
        (
            f"MIT Licence\r\n\r\nCopyright (c) 2021 A. Nobody\r\n{MIT.upper()}",
            "MIT",
            "text",
        ),
        (f"© Nobody Ltd. All rights reserved.\n{bsd}", "BSD-3-Clause", "text"),
        (
            BSD_2_CLAUSE.replace(" and ", " & ").replace('"', "”"),
            "BSD-2-Clause",
            "text",
        ),
        (
            textwrap.indent(APACHE_HEADER.replace("http:", "https:"), "# "),
            "Apache-2.0",
            "text",
        ),
        (
            "Intro.\n\nThis work is licenced\nunder CC BY-SA 4.0\n\nEnd.",
            "CC-BY-SA-4.0",
            "paragraph",
        ),
        (
            prose.text(0, 40_000) + "\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "line",
        ),
        (
            "code\n// Copyright 2020 Nobody. Released under the MIT License.",
            "MIT",
            "line",
        ),
        (MIT.replace("without restriction", "with restriction"), None, None),
        ("It is not released under the MIT License.", None, None),
        ("Copyright 2020 Nobody", None, None),
        ("", None, None),
        (None, None, None),
    ]
    scanned_df = scan_licenses(docs((n, case[0]) for n, case in enumerate(cases)))
    actual = prose.collect_by_id(scanned_df)
    assert [(actual[n].license, actual[n].scope) for n in range(len(cases))] == [
        c[1:] for c in cases
    ]
    assert actual[1].licenses == ["BSD-3-Clause", "LicenseRef-All-Rights-Reserved"]
    assert actual[5].category == "noncommercial" and actual[11].licenses == []
    assert actual[9].canonical_sha256 == hashlib.sha256(b"").hexdigest()
    assert not any(
        name in get_physical_plan(scanned_df) for name in ("Python", "Arrow", "Pandas")
    )


def test_custom_catalog_with_ties_and_duplicate_rows(docs, table):
    entries = [
        ("B", "x", "Do as you like"),
        ("A", "y", "do AS you like!"),
        ("Empty", "z", None),
    ]
    catalog_df = table(entries, "license string, category string, text string")
    rows = [
        (1, "Do as you like."),
        (1, "Do as you like."),
        (None, "do as you like"),
        (2, ""),
    ]
    actual = scan_licenses(docs(rows), catalog_df).orderBy("doc_id").collect()
    assert [(r.doc_id, r.license, r.licenses) for r in actual] == [
        (None, "A", ["A", "B"]),
        (1, "A", ["A", "B"]),
        (2, None, []),
    ]
    assert scan_licenses(docs([]), catalog_df).collect() == []


def test_built_in_licenses_have_unique_digests(spark):
    by_digest = built_in_licenses(spark).groupBy(canonical_digest(col("text")))
    assert (
        by_digest.agg(count_distinct("license").alias("n")).where("n > 1").count() == 0
    )
