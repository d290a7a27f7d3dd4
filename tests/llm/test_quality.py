"""Test quality metrics against a Python reference, and policies on synthetic and labelled texts."""

import random
import re
from collections import Counter, defaultdict
from statistics import mean

from dialtally.llm import quality
from tests.comparing import assert_same_rows, get_executed_plan
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_words, sample_rows

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
WORDS = generate_words(1, 60)
CLEAN_TEXT = " ".join(WORDS)
LINES = [" ".join(WORDS[i : i + 15]) for i in range(0, 60, 15)]
# Each text is built to fail only the default-policy rule named by its key.
LOW_QUALITY_TEXTS = {
    "too_short": " ".join(WORDS[:49]),
    "repeated_phrases": " ".join(WORDS[:30] * 2),
    "symbol_heavy": "# ".join(WORDS),
    "odd_word_length": " ".join(word * 3 for word in WORDS),
    "few_letters": "12345 ".join(WORDS),
    "shouting": CLEAN_TEXT.upper(),
    "repeated_line_text": "\n".join(f"{word}\nadvertisement" for word in WORDS),
    "mostly_bullets": "\n".join(f"- {line}" for line in LINES),
    "cut_off_lines": "... \n".join(LINES),
    "abusive": f"Idiot! {CLEAN_TEXT} morons",
}


def measured(doc_id, text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(3)
    parts = [
        "a ",
        "b ",
        "ab ",
        "a\n",
        "\n",
        " \n",
        "\r\n",
        "#",
        "<é>",
        "\x0b",
        "\xa0",
        "𝒳 ",
    ]
    rows = [(n, "".join(rng.choices(parts, k=n % 50))) for n in range(100, 500)]
    rows += [*EDGE_CASE_ROWS, (9, "echo " * 50_000)]
    result = quality.evaluate_quality_rules(documents(spark, rows))
    assert_same_rows(result.select(METRIC_COLUMNS), [measured(*row) for row in rows])
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result))


def test_each_rule_sets_its_own_bit(spark):
    rows = [(quality.RULES[name].bit, text) for name, text in LOW_QUALITY_TEXTS.items()]
    result = quality.evaluate_quality_rules(
        documents(spark, [*rows, (-1, f"oxymoron {CLEAN_TEXT} dumbbell")])
    )
    masks = {
        row.doc_id: row.failed_rules & quality.policy_mask(2)
        for row in result.collect()
    }
    assert masks == {-1: 0, **{bit: 1 << bit for bit, _ in rows}}


def test_thresholds_are_inclusive(spark):
    half_repeated = WORDS[:15] + WORDS[15:45] + WORDS[:15]
    rows = [
        (1, WORDS[:50]),
        (2, half_repeated),
        (3, half_repeated[:20] + half_repeated[21:]),
    ]
    docs = documents(spark, [(doc_id, " ".join(words)) for doc_id, words in rows])
    assert_same_rows(quality.filter_by_policy(docs, 1).select("doc_id"), [(1,), (2,)])


def test_policies_filter_rows_and_preserve_columns(spark):
    rows = [
        (1, CLEAN_TEXT),
        (1, CLEAN_TEXT),
        (None, f"{CLEAN_TEXT} idiot"),
        (3, CLEAN_TEXT.upper()),
        (4, None),
        (5, ""),
    ]
    docs = documents(spark, rows)
    for version, count in {1: 4, 2: 3, 3: 2}.items():
        assert_same_rows(
            quality.filter_by_policy(docs, version), documents(spark, rows[:count])
        )
    assert quality.filter_by_policy(docs).columns == docs.columns


def test_custom_insult_list_replaces_default(spark):
    docs = documents(
        spark,
        [(1, f"{CLEAN_TEXT} Trottel, Trottel!"), (2, LOW_QUALITY_TEXTS["abusive"])],
    )
    assert_same_rows(quality.filter_by_policy(docs).select("doc_id"), [(1,)])
    assert_same_rows(
        quality.filter_by_policy(docs, insults=["trottel"]).select("doc_id"), [(2,)]
    )


def test_ablation_reports_marginal_impact_of_each_rule(spark):
    texts = [
        CLEAN_TEXT,
        CLEAN_TEXT.upper(),
        LOW_QUALITY_TEXTS["too_short"].upper(),
        f"{CLEAN_TEXT} idiot",
    ]
    rule_results = quality.evaluate_quality_rules(
        documents(spark, list(enumerate(texts)))
    )
    assert_same_rows(
        quality.compute_rule_ablation(rule_results).where("n_failing > 0"),
        [
            ("shouting", True, 2, 1, 60),
            ("too_short", True, 1, 0, 0),
            ("any_insult", False, 1, 1, 61),
        ],
    )


def test_empty_input(spark):
    docs = documents(spark, [])
    assert quality.filter_by_policy(docs).collect() == []
    ablation = quality.compute_rule_ablation(
        quality.evaluate_quality_rules(docs)
    ).collect()
    assert [row.n_failing for row in ablation] == [0] * len(quality.RULES)


def test_sample_verdicts_match_labels(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    verdicts = {
        row.doc_id: row for row in quality.quality_verdicts(spark, data_dir).collect()
    }
    for doc_id, text in sample_rows(data_dir, "documents", "doc_id", "text"):
        row = verdicts[doc_id]
        assert row[:6] == measured(doc_id, text)
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
    lang_by_id = dict(sample_rows(data_dir, "documents", "doc_id", "lang"))
    passed_by_group = defaultdict(list)
    for doc_id, high_quality, toxic in sample_rows(
        data_dir, "labels", "doc_id", "quality", "toxic"
    ):
        if not verdicts[doc_id].base_failed:
            group = (
                "junk"
                if not high_quality
                else f"toxic {lang_by_id[doc_id]}" if toxic else "clean"
            )
            passed_by_group[group].append(verdicts[doc_id].kept)
    assert mean(passed_by_group["clean"]) >= 0.99
    assert (
        mean(passed_by_group["junk"]) <= 0.05
        and mean(passed_by_group["toxic en"]) <= 0.05
    )
