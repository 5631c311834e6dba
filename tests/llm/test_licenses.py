"""Tests for license rules on synthetic notices, and for base phrases against a word-by-word reference search."""

import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from panelcast.llm import jobs
from panelcast.llm.license_rules import NAME, PHRASE, RULES, LICENSE_TEXT, Rule
from panelcast.llm.licenses import LicenseScanner, detect_licenses, split_words
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    has_same_rows,
    read_table_rows,
    collect_tuples,
    with_clashing_columns,
)

SCANNER = LicenseScanner(RULES)
BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted"
THIRD_CLAUSE = (
    "No names may be used to endorse or promote products derived from this software"
)
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["mit", "apache-2.0"],
    "Released under the MIT License.": ["mit"],
    "under the GNU General Public License, version 3.": ["gpl-3.0"],
    "GNU Lesser General Public License v2.1 or later": ["lgpl-2.1-or-later"],
    "the GNU Affero General Public License": ["agpl"],
    """the GNU General Public License as published by
     * the Free Software Foundation; either version 2 of the License, or
     * (at your option) any later version.""": [
        "gpl-2.0-or-later"
    ],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa"],
    f"{BSD}. {generate_text(60)} {THIRD_CLAUSE}": ["bsd-3-clause"],
    f"{BSD}. {generate_text(300)}": ["bsd"],
    "Tous droits réservés. ALL RIGHTS RESERVED": ["reserved"],
    "This is not licensed under the GNU General Public License, but under the ISC license.": [
        "isc"
    ],
    "Er kommt mit einer Apache-Feder, submit license forms, acc by": [],
}
PHRASES = {
    ("cc", "by"): "cc-by",
    ("general", "public", "license"): "gpl",
    ("all", "rights", "reserved"): "reserved",
}


def scan_labels(scanner, text):
    labels = (
        match.label
        for match in scanner.detect(split_words(text))
        if match.label and not match.suppressed
    )
    return list(dict.fromkeys(labels))


def reference_report(text):
    lowercase_text = text.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text))
    matches = {
        start: label
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start : start + len(phrase)] == phrase
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


@pytest.mark.parametrize("notice", NOTICES, ids=lambda notice: notice[:40])
def test_detects_licenses_in_notices(notice):
    assert (
        scan_labels(SCANNER, f"{generate_text(20)} {notice} {generate_text(20)}")
        == NOTICES[notice]
    )


def test_resolves_overlaps_by_priority_then_containment_then_order():
    rules = [
        Rule("first", ("b",), "a b", NAME),
        Rule("same words", ("b",), "a b", NAME),
        Rule("inside", ("b",), "b", NAME),
        Rule("overlapping peer", ("c",), "b c", NAME),
        Rule("overlapping weaker", ("d",), "c d e", PHRASE),
        Rule("beside a loser", ("e",), "e", PHRASE),
        Rule("long but weaker", ("g",), "f g h", NAME),
        Rule("short but stronger", ("g",), "g", LICENSE_TEXT),
        Rule("gated", ("absent",), "h", LICENSE_TEXT),
    ]
    expected = ["first", "overlapping peer", "beside a loser", "short but stronger"]
    assert scan_labels(LicenseScanner(rules), "a b c d e f g h") == expected


def test_every_rule_match_contains_a_keyword():
    assert len({rule.pattern for rule in RULES}) == len(RULES) > 200
    for rule in RULES:

        @given(st.from_regex(rule.pattern, fullmatch=True))
        @settings(
            max_examples=12,
            deadline=None,
            phases=[Phase.generate],
            suppress_health_check=list(HealthCheck),
        )
        def assert_contains_keyword(match):
            assert set(rule.keywords) & set(match.split(" ")), rule

        assert_contains_keyword()


def test_handles_column_name_collisions_and_empty_input(spark):
    result_df = detect_licenses(
        with_clashing_columns(make_documents(spark, ["a MIT license", None]))
    )
    assert collect_tuples(result_df, "n_words", "licenses", "license_score", "row") == [
        (3, ["mit"], NAME.confidence, "theirs"),
        (0, [], 0.0, "theirs"),
    ]
    assert detect_licenses(make_documents(spark, [])).collect() == []


def test_job_preserves_base_phrase_matches_on_sample_and_edge_case_rows(
    spark, medium_dir, tmp_path
):
    rows = [
        *read_table_rows(medium_dir, "documents", "doc_id", "text"),
        *EDGE_CASE_ROWS,
        *enumerate(NOTICES),
    ]
    rows += [
        (0, "cc cc_BY écc by CC\nBY"),
        (0, "all rights reserved " * 20_000),
        (0, "cc by"),
    ]
    pq.write_table(
        pa.table(list(zip(*rows)), ["doc_id", "text"]), tmp_path / "documents.parquet"
    )
    findings = jobs.license_findings(spark, str(tmp_path)).collect()
    assert has_same_rows(
        [row[:6] for row in findings],
        [(doc_id, *reference_report(text or "")) for doc_id, text in rows],
    )
    for row in findings:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1
