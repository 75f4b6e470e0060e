from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyhouse.llm.license_markup import LicenseTemplate, tokenize_words
from tallyhouse.llm.license_scan import load_standard_templates, with_license_scan
from tallyhouse.llm.queries import license_findings
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text

# The copyright holder's name is fictional.
ISC_TEXT = """
 * Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby
 * granted, provided that the above copyright notice and this permission notice appear in all copies.
 * The software is provided "as is" and Example Widgets Ltd disclaims all warranties with regard to this software
 * including all implied warranties of merchantability and fitness. In no event shall Example Widgets Ltd be liable
 * for any special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use,
 * data or profits, whether in an action of contract, negligence or other tortious action, arising out of or in
 * connection with the use or performance of this software.
"""


@pytest.fixture(scope="module")
def templates() -> list[LicenseTemplate]:
    return load_standard_templates()


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        (ISC_TEXT, {"isc"}),
        (ISC_TEXT.replace("and distribute", "and/or distribute"), {"isc"}),
        (ISC_TEXT.replace("any purpose", "any noncommercial purpose"), set()),
        (ISC_TEXT.replace("with or without", "without"), set()),
        ("Released under the terms of the MIT licence.", {"mit"}),
        ("Released under the terms the MIT licence.", set()),
        ("Licensed under CC BY-NC-SA 4.0", {"cc-by-nc-sa"}),
        (
            "licensed under a Creative Commons Attribution 4.0 International License",
            {"cc-by"},
        ),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            {"gpl-3"},
        ),
        (
            "Copyright 2020 Example Widgets. All rights reserved.",
            {"all-rights-reserved"},
        ),
        (
            "She studied at MIT, and all her rights were reserved under a license.",
            set(),
        ),
    ],
)
def test_only_optional_and_replaceable_wording_may_vary(templates, text, labels):
    assert {
        match.label
        for template in templates
        for match in template.matches(tokenize_words(text.encode()))
    } == labels


@settings(max_examples=300, deadline=None)
@given(st.text("abcde", max_size=14))
def test_automaton_matches_equivalent_regex(letters):
    markup = (
        '<<var;match=".+">> a <<beginOptional>> b <<beginOptional>> c <<endOptional>> a <<endOptional>>'
        '<<var;name="x";match="d|e e">> <<var;match=".{1,3}">> b'
    )
    actual = next(
        LicenseTemplate("t", markup).matches(
            tokenize_words(" ".join(letters).encode())
        ),
        None,
    )
    expected = re.search("a(bc?a)?(d|ee).{1,2}b", letters)
    assert (actual and actual.first_word) == (expected and expected.start())


@pytest.mark.parametrize(
    "markup",
    ["a <<beginOptional>> b", "a <<endOptional>>", "a <<vra>>", '<<var;match=".+">>'],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError, match="template t"):
        LicenseTemplate("t", markup)


def test_findings_for_edge_case_documents(spark, frame, tmp_path):
    rows = [
        (
            1,
            "CC-BY-NC cc_by_nc, not ccby nc; Licensed under the Apache License, Version 2.0.",
        ),
        (2, generate_text(200_000, 1) + " under\nthe\x00MIT\x7flicense"),
        (3, "under the mit licenseé ÜNDER the mit license. All rights reserved"),
        (4, ""),
        (4, ""),
        (None, None),
    ]
    documents_df = frame(rows, DOCUMENT_SCHEMA).withColumns(
        {"license_scan": lit(0), "labels": lit(0)}
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert [
        *map(tuple, license_findings(spark, tmp_path).orderBy("doc_id").collect())
    ] == [
        (None, 0, 0, None, None, "", "", 0.0),
        (1, 17, 3, 0, 12, "apache-2,cc-by-nc", "apache-2,cc-by-nc", 1.0),
        (2, 200_004, 1, 200_000, 200_000, "mit", "mit", 1.0),
        (3, 11, 0, None, None, "", "all-rights-reserved", 1.0),
        *[(4, 0, 0, None, None, "", "", 0.0)] * 2,
    ]


def test_empty_table_has_no_findings(frame, templates):
    assert with_license_scan(frame([], DOCUMENT_SCHEMA), templates).collect() == []
