"""Tests for license scanning on synthetic texts with exact notices, modified notices and incidental mentions."""

import textwrap

import pytest

from remitlake.llm import queries
from remitlake.llm.license_notices import TEMPLATES, Template
from remitlake.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    make_documents_df,
    generate_prose,
)
from tests.support import read_source_rows, index_by_key

MIT_GRANT = " ".join(TEMPLATES[0].text.split())
SAMPLE_LINES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Released under the MIT License.": "MIT",
}


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner()


def test_identifies_each_template_at_any_offset(scanner):
    for seed, template in enumerate(TEMPLATES * 3):
        comment_block = textwrap.indent(
            textwrap.fill(" ".join(template.text.split())), " * "
        )
        text = f"{generate_prose(seed, 1 + 7 * seed)}\n{comment_block.upper()}\n{generate_prose(seed + 1, 300)}"
        assert [notice[:2] for notice in scanner.notices(text)] == [
            (template.license, True)
        ]


@pytest.mark.parametrize(
    "text, confirmed, missing, added",
    [
        (
            "Distributed under the terms of the MIT licence.",
            True,
            [],
            ["of", "terms", "the"],
        ),
        (MIT_GRANT.replace("hereby granted", "hereby not granted"), False, [], ["not"]),
        (MIT_GRANT.replace("and/or sell", "and/or"), False, ["sell"], []),
        ("Licensed under the Apache License, Version 7.5", False, ["2"], []),
        ("This is not released under the MIT License.", False, [], ["not"]),
    ],
)
def test_word_diff_determines_confirmation(scanner, text, confirmed, missing, added):
    [notice] = scanner.notices(text)
    assert (notice.confirmed, notice.missing, sorted(notice.added)) == (
        confirmed,
        missing,
        added,
    )


def test_ignores_incidental_license_mentions(scanner):
    assert (
        scanner.notices(
            "A license was lost at MIT. All seats are reserved, by permission."
        )
        == []
    )


def test_finds_all_notices_and_spans_in_long_text(spark):
    text = (
        "😀 "
        + f" {generate_prose(1, 30_000)} ".join(SAMPLE_LINES)
        + "\nAll rights reserved." * 50
    )
    [row] = scan_licenses(make_documents_df(spark, [(1, text)])).collect()
    assert row.licenses == list(SAMPLE_LINES.values()) and len(row.notices) == 55
    assert (
        text[row.notices[1].begin : row.notices[1].end] == "Licensed under CC BY-NC 4.0"
    )


def test_custom_templates_require_matching_cue_pattern(spark):
    custom_templates = [
        Template("House", "Share this only within the house of Exemplo")
    ]
    docs = make_documents_df(
        spark, [(1, "Note: share this only within the House of Exemplo!")]
    )
    assert scan_licenses(docs, custom_templates, "(?i)exemplo").first().licenses == [
        "House"
    ]
    with pytest.raises(ValueError, match="No cue"):
        scan_licenses(docs, custom_templates)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    result = scan_licenses(odd_docs).select("doc_id", "licenses", "notices")
    assert to_sorted_tuples(result) == to_sorted_tuples(
        (doc_id, [], []) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert scan_licenses(no_docs).collect() == []


def test_query_matches_substring_search(spark, sample_lake):
    expected = {
        row["doc_id"]: [
            license_id
            for line, license_id in SAMPLE_LINES.items()
            if line in row["text"]
        ]
        for row in read_source_rows(sample_lake, "documents")
    }
    assert (
        index_by_key(
            queries.document_licenses(spark, sample_lake), "doc_id", "licenses"
        )
        == expected
    )
