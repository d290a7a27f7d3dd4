"""Tests that token counts match those of the Hugging Face tokenizers library."""

import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from dialtally.llm import tokens
from tests.comparing import assert_same_rows, get_executed_plan
from tests.llm.samples import EDGE_CASE_ROWS, documents, sample_rows


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], tokens.DEFAULT_VOCABULARY))
    )

    def compute_expected_counts(rows):
        texts = [text or "" for _, text in rows]
        encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
        return [
            (row[0], len(t.encode()), len(e.ids))
            for row, t, e in zip(rows, texts, encodings)
        ]

    return compute_expected_counts


def count(spark, rows):
    return tokens.count_tokens(documents(spark, rows), tokens.load_vocabulary())


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    a, b, c = b"abc"
    assert (
        tokens.merged_length(
            b"abc", {(b, c): (0, 300), (a, b): (1, 301), (301, c): (2, 302)}
        )
        == 2
    )
    assert tokens.merged_length(b"aaa", {(a, a): (0, 300), (300, a): (1, 301)}) == 1
    assert tokens.merged_length(b"aaa", {(a, a): (0, 300), (a, 300): (1, 301)}) == 2
    assert tokens.merged_length(b"", {}) == 0


def test_edge_case_rows_and_special_tokens(spark, expected):
    rng = random.Random(1)
    parts = [
        "<|endoftext|>",
        "<|",
        " ",
        "  ",
        "\n",
        "'s",
        "'LL",
        "the",
        "é",
        "12",
        "٣",
        "\x1f",
        "😀",
    ]
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(parts, k=12))) for n in range(100, 600)
    ]
    assert_same_rows(count(spark, rows), expected(rows))


def test_unicode_character_classes_match_reference_tokenizer(spark, expected):
    code_points = [code for code in range(0x34000) if not 0xD800 <= code <= 0xDFFF]
    texts = [f"{chr(code)}'s 1{chr(code)}\n\n{chr(code)}" for code in code_points]
    rows = [
        (code_points[i], " ".join(texts[i : i + 64])) for i in range(0, len(texts), 64)
    ]
    assert_same_rows(count(spark, rows), expected(rows))


def test_sample_documents(spark, sample_dir, expected):
    rows = expected(sample_rows(sample_dir("sf0.01"), "documents", "doc_id", "text"))
    result = tokens.token_counts(spark, sample_dir("sf0.01"))
    assert_same_rows(result, [(*row, row[2] > 1024) for row in rows])


def test_handles_empty_input_and_avoids_shuffle(spark):
    assert count(spark, []).collect() == []
    assert "Exchange" not in get_executed_plan(count(spark, EDGE_CASE_ROWS[:3]))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        tokens.load_vocabulary(
            str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )
