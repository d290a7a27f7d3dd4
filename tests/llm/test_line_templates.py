"""Tests for recurring line templates, using hand-written cases and a brute-force reference."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from dialtally.llm import line_templates
from dialtally.llm.line_templates import (
    TemplateTreeConfig,
    drop_recurring_lines,
    find_recurring_lines,
)
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_words,
    sample_rows,
)


def make_unique_line(seed):
    return " ".join(generate_words(seed + 100, 45))


def parse_line(line):
    tokens = re.findall(r"[^ \t-\r]+", line)
    masked = [None if re.search("[0-9@]|//", token) else token for token in tokens]
    tokens = tuple(masked if any(masked) else tokens)
    return (len(tokens), tokens[:2]), tuple(enumerate(tokens[2:]))


def brute_force_remove_template_lines(rows):
    parsed_lines = {
        parse_line(line) for _, text in rows for line in (text or "").split("\n")
    }
    field_counts = Counter(
        (leaf, field) for leaf, fields in parsed_lines for field in fields
    )

    def get_template(line):
        leaf, fields = parse_line(line)
        n_constants = max(math.ceil(0.7 * leaf[0] - 2 - 1e-9), 1)
        constants = sorted(
            fields, key=lambda field: (-field_counts[leaf, field], field[0])
        )[:n_constants]
        return leaf, frozenset(constants)

    texts_by_template = defaultdict(set)
    for _, text in rows:
        for line in (text or "").split("\n"):
            texts_by_template[get_template(line)].add(text)
    texts_by_template.pop(get_template(""), None)
    recurring = {t for t, texts in texts_by_template.items() if len(texts) >= 2}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        dropped = [i for i, line in enumerate(lines) if get_template(line) in recurring]
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in dropped
        )
        yield doc_id, text and cleaned_text, dropped


def test_variable_fields_are_treated_as_wildcards(spark):
    bylines = [
        ("ada", "Monday"),
        ("ben", "Monday"),
        ("ada", "Friday"),
        ("cy", "Sunday"),
    ]
    rows = [
        (
            n,
            f"Page {n} of 9\n{make_unique_line(n)}\n\nPosted by {name} on {day} in the forum\n{n} 2{n}",
        )
        for n, (name, day) in enumerate(bylines)
    ]
    unmatched_row = (9, "Posted by nobody who ever cared to sign")
    result = find_recurring_lines(documents(spark, [*rows, unmatched_row]))
    expected = [(n, f"{make_unique_line(n)}\n\n{n} 2{n}", [0, 3]) for n in range(4)]
    assert_same_rows(result, [*expected, (*unmatched_row, [])])


@pytest.mark.parametrize("variables, dropped", [(4, [0]), (18, [0]), (19, [])])
def test_long_lines_are_compared_token_by_token(spark, variables, dropped):
    def make_line(seed):
        words = generate_words(0, 60)
        for n, word in enumerate(generate_words(seed, variables)):
            words[2 + n * (58 // variables)] = word
        return " ".join(words)

    docs = documents(
        spark, [(n, f"{make_line(n)}\n{make_unique_line(n)}") for n in range(1, 5)]
    )
    result = find_recurring_lines(docs).drop("text")
    assert_same_rows(result, [(n, dropped) for n in range(1, 5)])


def test_recurrence_counts_distinct_texts_only(spark):
    rows = [(n, "a line of its own\na line of its own") for n in range(5)]
    assert_same_rows(
        find_recurring_lines(documents(spark, rows)), [(*row, []) for row in rows]
    )
    rows.append((5, "a line of its own"))
    docs = documents(spark, rows)
    min_three_result = find_recurring_lines(docs, TemplateTreeConfig(min_texts=3))
    assert_same_rows(min_three_result, [(*row, []) for row in rows])
    expected = [(n, "", [0, 1]) for n in range(5)] + [(5, "", [0])]
    assert_same_rows(find_recurring_lines(docs), expected)


def test_removes_passage_of_short_lines_shared_by_two_texts(spark):
    passage = "\n".join(" ".join(generate_words(seed, 25)) for seed in range(3))
    docs = documents(
        spark,
        [
            (1, f"{make_unique_line(1)}\n{passage}"),
            (2, f"{passage}\n{make_unique_line(2)}"),
        ],
    )
    expected = [
        (1, make_unique_line(1), [1, 2, 3]),
        (2, make_unique_line(2), [0, 1, 2]),
    ]
    assert_same_rows(find_recurring_lines(docs), expected)


def test_keep_first_preserves_line_in_first_text_and_its_duplicates(spark):
    passage = " ".join(generate_words(0, 60))
    rows = [(n, f"{passage}\n{make_unique_line(n)}") for n in (3, 4, 5)]
    unchanged = [rows[0], (9, rows[0][1]), (10, None), (11, " ")]
    docs = documents(spark, [*unchanged, *rows[1:], rows[2], (None, passage)])
    cleaned = drop_recurring_lines(docs, keep_first=True)
    assert cleaned.columns == docs.columns
    assert_same_rows(
        cleaned,
        documents(spark, unchanged + [(n, make_unique_line(n)) for n in (4, 5, 5)]),
    )


def test_removes_shared_passage_but_preserves_near_duplicates(spark):
    passage, shared = (" ".join(generate_words(seed, 55)) for seed in (0, 1))
    bodies = {n: " ".join(generate_words(n, 80)) for n in (2, 3)}
    near_dups = [
        (n, f"{shared}\n{' '.join(apply_random_edits(generate_words(4, 80), n, 3))}")
        for n in range(10, 16)
    ]
    docs = documents(
        spark, [(n, f"{text}\n{passage}") for n, text in bodies.items()] + near_dups
    )
    cleaned = drop_recurring_lines(docs, keep_first=True).select("doc_id", "text")
    assert_same_rows(
        cleaned, [(2, f"{bodies[2]}\n{passage}"), (3, bodies[3]), *near_dups]
    )


def test_preserves_near_duplicates_at_threshold_but_not_below(spark):
    shared = " ".join(generate_words(0, 20))
    body = generate_words(1, 80)

    def make_edited_body(n_edits):
        words = list(body)
        words[: 3 * n_edits : 3] = generate_words(n_edits, n_edits)
        return " ".join(words)

    bodies = [
        " ".join(body),
        make_edited_body(20),
        ", ".join(body).upper(),
        make_edited_body(21),
    ]
    rows = [(n, f"{shared}\n{text}") for n, text in enumerate(bodies)]
    cleaned = drop_recurring_lines(documents(spark, rows), keep_first=True)
    assert_same_rows(cleaned.select("doc_id", "text"), [*rows[:3], (3, bodies[3])])


@pytest.mark.parametrize("crowded_lines", [1024, 8])
def test_matches_brute_force_with_edge_case_rows(
    spark, cluster_like, monkeypatch, crowded_lines
):
    monkeypatch.setattr(line_templates, "CROWDED_LINES", crowded_lines)
    rng = random.Random(10)

    def random_line():
        length = rng.choice([0, 1, 2, 3, 6, 9, 30])
        return " ".join(
            rng.choices(["a", "b", "é", "7", "x@y"], [12, 2, 1, 1, 1], k=length)
        )

    rows = [
        (n, "\n".join(random_line() for _ in range(n % 6))) for n in range(100, 400)
    ] + EDGE_CASE_ROWS
    assert_same_rows(
        find_recurring_lines(documents(spark, rows)),
        list(brute_force_remove_template_lines(rows)),
    )


def test_empty_input_or_null_text(spark):
    assert drop_recurring_lines(documents(spark, []), keep_first=True).collect() == []
    assert find_recurring_lines(documents(spark, [(1, None)])).collect() == [
        (1, None, [])
    ]


def test_sample_documents(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    expected = brute_force_remove_template_lines(
        sample_rows(data_dir, "documents", "doc_id", "text")
    )
    result = line_templates.documents_without_boilerplate(spark, data_dir)
    assert_same_rows(
        result, [(doc_id, text, len(dropped)) for doc_id, text, dropped in expected]
    )
