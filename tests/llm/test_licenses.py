"""Tests for license scanning, using hand-written notices and brute-force passage scoring."""

import random
from collections import Counter

import pytest

from dialtally.llm.license_templates import TEMPLATES, LicenseTemplate
from dialtally.llm.licenses import license_findings, scan_licenses
from tests.comparing import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, apply_random_edits, sample_rows

LICENSE_NOTICE_CASES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "All-Rights-Reserved",
    "Shared UNDER CC\xa0BY‑SA 4.0": "CC-BY-SA-4.0",
    "# under the terms of the\n# MIT licence": "MIT",
}


def collect_license_matches(spark, texts, *scan_args):
    result = scan_licenses(documents(spark, list(enumerate(texts))), *scan_args)
    return [row.matches for row in result.orderBy("doc_id").collect()]


def test_notices_and_templates_match_expected_license(spark):
    expected = {
        **LICENSE_NOTICE_CASES,
        **{template.text: template.license for template in TEMPLATES},
    }
    result = collect_license_matches(
        spark, [f"Some prose before. {text} And after it." for text in expected]
    )
    assert [[match.license for match in matches] for matches in result] == [
        [name] for name in expected.values()
    ]


def test_edited_license_texts_still_match(spark):
    texts = {t.license: t.text for t in TEMPLATES if len(t.text.split()) > 70}
    result = collect_license_matches(
        spark,
        [" ".join(apply_random_edits(text.split(), 1, 4)) for text in texts.values()],
    )
    assert (
        [matches[0].license for matches in result]
        == list(texts)
        == [
            "BSD-2-Clause",
            "BSD-3-Clause",
            "MIT",
        ]
    )
    assert all(0.85 <= matches[0].dice < 1 for matches in result)


def test_span_offsets_use_code_points(spark):
    text = (
        f"𝒳 “é” All rights reserved. {EDGE_CASE_ROWS[5][1]} Used under the MIT License"
    )
    (matches,) = collect_license_matches(spark, [text])
    assert [text[m.start : m.end] for m in matches] == [
        "All rights reserved",
        "under the MIT License",
    ]


def test_edge_case_rows_and_partial_mentions_have_no_matches(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "under the XYZ License, all rights"),
        (21, "reserved at the MIT"),
    ]
    result = scan_licenses(documents(spark, rows).coalesce(1))
    assert_same_rows(result, [(doc_id, []) for doc_id, _ in rows])
    assert collect_license_matches(spark, []) == []


@pytest.mark.parametrize("threshold", [0.6, 0.85])
def test_size_bounds_cause_no_false_negatives(spark, threshold):
    rng, template = random.Random(6), list("abcabdce")
    template_bigrams = Counter(zip(template, template[1:]))

    def dice(words):
        shared_bigrams = Counter(zip(words, words[1:])) & template_bigrams
        return 2 * shared_bigrams.total() / (len(words) - 1 + template_bigrams.total())

    parts = ["abc", "abd", "ce", "dc", "ca", "x", "b"]
    texts = ["".join(rng.choices(parts, k=7)) for _ in range(400)]
    result = collect_license_matches(
        spark,
        map(" ".join, texts),
        [LicenseTemplate("L", "c", " ".join(template))],
        threshold,
    )
    assert 0 < sum(map(bool, result)) < len(texts)
    for words, matches in zip(texts, result):
        best_score = max(
            dice(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end - 1)
        )
        assert bool(matches) == (best_score >= threshold)
        assert all(
            m.dice == dice(words[m.start // 2 : m.end // 2 + 1]) for m in matches
        )


def test_sample_documents(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    findings = {row.doc_id: row for row in license_findings(spark, data_dir).collect()}
    for doc_id, text in sample_rows(data_dir, "documents", "doc_id", "text"):
        expected = {
            name for notice, name in LICENSE_NOTICE_CASES.items() if notice in text
        }
        assert expected <= set(findings[doc_id].licenses.split(","))
        assert (
            findings[doc_id].n_matches == 0
            or "under" in text.lower()
            or "rights" in text.lower()
        )
    assert {row.category for row in findings.values()} >= {
        None,
        "permissive",
        "proprietary",
    }
