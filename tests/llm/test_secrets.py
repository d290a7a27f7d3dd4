"""Tests comparing the trigram-indexed secret scan with a full scan of every rule on every text.

All keys, tokens and passwords here are made up for the tests.
"""

import hashlib
import random
import re

from dialtally.llm import secrets
from dialtally.llm.trigram_queries import (
    MATCH_ALL,
    AllOf,
    build_trigram_query,
    trigrams_in,
)
from tests.comparing import assert_same_rows, get_executed_plan
from tests.llm.samples import EDGE_CASE_ROWS, documents, sample_rows

FAKE_SECRETS = [
    "AKIA" + "X" * 16,
    "AKIA" + "X" * 15,
    "ab" * 12,
    "c" * 23,
    "-----BEGIN RSA PRIVATE KEY-----",
    "ghp_" + "x" * 36,
    "xoxb-" + "x" * 10,
    "AIza" + "x" * 35,
    "sk_live_" + "x" * 16,
    "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "Bearer " + "x" * 20,
    "ftp://user:notreal@example.com",
]


def find_expected_spans(text):
    return sorted(
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(secrets.RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )


def collect_spans(df):
    return [(row.doc_id, [tuple(span) for span in row.spans]) for row in df.collect()]


def holds(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        holds(part, text) for part in query.parts
    )


def test_query_extracts_required_trigrams():
    assert build_trigram_query("AKIA[A-Z0-9]+") == AllOf(frozenset({"aki", "kia"}))
    assert trigrams_in(build_trigram_query("(?i)ab_?c")) == {"abc", "ab_", "b_c"}
    assert (
        build_trigram_query("abc|x")
        == build_trigram_query("(abc)*")
        == build_trigram_query("a[^b]c")
        == MATCH_ALL
    )
    assert [
        rule.kind
        for rule in secrets.RULES
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(8)
    atoms = "a b C ab [ab] [^a] [^ab] . (ab|Ca) (a|)".split()
    atoms += "(?:abC)+ b? a* (ab){2} a{2,3} (?=a) \\b é".split()
    texts = ["".join(rng.choices(["a", "b", "C", "ab", "é"], k=12)) for _ in range(200)]
    for _ in range(1000):
        pattern = "".join(rng.choices(atoms, k=rng.randint(1, 7)))
        query = build_trigram_query(pattern)
        assert all(
            holds(query, text) for text in texts if re.search(pattern, text)
        ), pattern


def test_matches_full_scan_with_edge_case_rows(spark, cluster_like):
    rng = random.Random(8)
    parts = [
        *FAKE_SECRETS,
        *["Token", "API_KEY", "passwd", "ſecret", "=", ": ", '"', " ", "𝒳İ", "x"] * 3,
    ]
    rows = [(n, "".join(rng.choices(parts, k=n % 30))) for n in range(100, 700)]
    rows += [
        *EDGE_CASE_ROWS,
        (None, "token=abcdef"),
        (8, "secret=token = abcdef"),
        (9, "token=abcdef " * 900),
    ]
    rows += [(n, " " * n + FAKE_SECRETS[0]) for n in range(1018, 1028)]
    expected = [(doc_id, find_expected_spans(text)) for doc_id, text in rows]
    assert len({span[3] for _, spans in expected for span in spans}) == len(
        secrets.RULES
    )
    result = secrets.find_secrets(documents(spark, rows))
    assert_same_rows(collect_spans(result), expected)
    assert not re.search("Python|Arrow", get_executed_plan(result))


def test_verifies_only_candidates_from_prebuilt_index(spark):
    text = f"password = '{'ab' * 12}'"
    docs = documents(spark, [(1, text), (2, text)])
    result = secrets.find_secrets(
        docs, index=secrets.build_trigram_index(docs.where("doc_id = 1"))
    )
    assign_span = (0, 0, 36, "assign")
    hex_span = (12, 2, 36, "hex")
    assert_same_rows(
        collect_spans(result), [(1, [assign_span, hex_span]), (2, [hex_span])]
    )


def test_empty_input_or_no_indexed_rules(spark):
    assert secrets.find_secrets(documents(spark, [])).collect() == []
    result = secrets.find_secrets(
        documents(spark, [(1, "a 12")]), [secrets.SecretRule("pin", r"\d+")]
    )
    assert collect_spans(result) == [(1, [(2, 0, 4, "pin")])]


def test_sample_documents(spark, sample_dir):
    def build_expected_row(doc_id, text):
        spans = [
            (kind, f"{kind}:{start}:{end}")
            for start, _, end, kind in find_expected_spans(text)
        ]
        base_spans = ",".join(
            span for kind, span in spans if kind in ("assign", "access", "hex")
        )
        counts = [base_spans.count(kind) for kind in ("assign", "access", "hex")]
        digest = hashlib.sha256(base_spans.encode()).hexdigest()
        return doc_id, *counts, digest, ",".join(span for _, span in spans)

    data_dir = sample_dir("sf0.01")
    expected = [
        build_expected_row(*row)
        for row in sample_rows(data_dir, "documents", "doc_id", "text")
    ]
    assert any(row[1] for row in expected)
    assert_same_rows(secrets.secret_findings(spark, data_dir), expected)
