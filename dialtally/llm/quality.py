"""Rule-based quality filtering: compute text metrics once, then apply any policy to the results.

The rule results hold each document's metrics and a bitmask of the rules it fails. A policy is a
mask over those bits, so applying another version or running a rule ablation never rereads the
texts. Everything uses row-level built-in functions; only the ablation shuffles.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    count,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_replace,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from dialtally.llm.corpus import (
    WHITESPACE_CHARS,
    packed,
    read_corpus_table,
    split_words,
    text_or_empty,
)
from dialtally.llm.insults import INSULTS, build_insult_lexicon, count_insults
from dialtally.operators.columns import with_column_evaluated_once


class Rule(NamedTuple):
    """A rule's bit position and its failure condition, as a SQL expression over the metrics."""

    bit: int
    fails_if: str


# Persisted results depend on these bit positions: assign a new bit to any new or changed rule.
RULES = {
    "too_short": Rule(0, "n_words < 50"),
    "repeated_phrases": Rule(1, "100 * n_repeat_words > 50 * n_words"),
    "symbol_heavy": Rule(2, "100 * n_symbols > 10 * n_words"),
    "odd_word_length": Rule(3, "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words"),
    "few_letters": Rule(4, "100 * n_letters < 60 * word_chars"),
    "shouting": Rule(5, "100 * n_capitals > 40 * n_letters"),
    "repeated_line_text": Rule(6, "100 * dup_line_chars > 30 * line_chars"),
    "mostly_bullets": Rule(7, "100 * n_bullet_lines > 90 * n_lines"),
    "cut_off_lines": Rule(
        8, "n_ellipsis_lines > 1 AND 100 * n_ellipsis_lines > 30 * n_lines"
    ),
    "abusive": Rule(9, "n_insults > 1 AND 200 * n_insults > n_words"),
    "repeated_lines": Rule(10, "100 * n_dup_lines > 30 * n_lines"),
    "any_insult": Rule(11, "n_insults > 0"),
    "too_long": Rule(12, "n_words > 100000"),
}

_BASE_RULES = ("too_short", "repeated_phrases")
_STANDARD_RULES = (
    *_BASE_RULES,
    "symbol_heavy",
    "odd_word_length",
    "few_letters",
    "shouting",
    "repeated_line_text",
    "mostly_bullets",
    "cut_off_lines",
    "abusive",
)
# Rules enforced by each policy version. Published versions must not change.
POLICIES = {
    1: _BASE_RULES,
    2: _STANDARD_RULES,
    3: (*_STANDARD_RULES, "repeated_lines", "any_insult", "too_long"),
}
BASE_POLICY = 1
DEFAULT_POLICY = 2

PHRASE_WORDS = 3


def policy_mask(version: int) -> int:
    """Return the bitmask of the rules enforced by a policy version."""
    return sum(1 << RULES[name].bit for name in POLICIES[version])


def passes_policy(version: int) -> Column:
    """Return a predicate that is true if ``failed_rules`` contains none of the policy's rules."""
    return col("failed_rules").bitwiseAND(policy_mask(version)) == 0


def _find_adjacent_duplicates(sorted_col: str, key) -> Column:
    """Return the elements of a sorted array column whose key matches an adjacent element's."""
    return F.filter(
        sorted_col,
        lambda x, i: (key(x) == key(get(sorted_col, i - 1)))
        | (key(x) == key(get(sorted_col, i + 1))),
    )


def _with_repeated_phrases(df: DataFrame) -> DataFrame:
    """Add ``repeats``, the start positions of phrases that occur more than once in ``words``.

    Candidates are found cheaply by sorting integers with the phrase hash in the high bits and its
    position in the low bits. Only those are then sorted and compared as text, for an exact result.
    """

    def encode_phrase(first_word: Column, start: Column) -> Column:
        next_words = [get("words", start + offset) for offset in range(1, PHRASE_WORDS)]
        return shiftleft(F.hash(first_word, *next_words).cast("bigint"), 32).bitwiseOR(
            start
        )

    def decode_phrase(code: Column) -> Column:
        start = code.bitwiseAND(2**31 - 1).cast("int")
        phrase = concat_ws(
            " ", *(get("words", start + offset) for offset in range(PHRASE_WORDS))
        )
        return struct(phrase.alias("phrase"), start.alias("start"))

    first_words = F.slice(
        "words", 1, greatest(size("words") - PHRASE_WORDS + 1, lit(0))
    )
    df = with_column_evaluated_once(df, "codes", transform(first_words, encode_phrase))
    df = with_column_evaluated_once(df, "by_hash", sort_array("codes"))
    candidates = _find_adjacent_duplicates("by_hash", lambda code: shiftright(code, 32))
    df = with_column_evaluated_once(
        df, "by_text", sort_array(transform(candidates, decode_phrase))
    )
    return df.withColumn(
        "repeats", _find_adjacent_duplicates("by_text", lambda x: x["phrase"])["start"]
    )


def _build_metric_columns(insults: Sequence[str]) -> dict[str, Column]:
    def length_without(char_class: str) -> Column:
        return length(regexp_replace("solid", f"{char_class}+", ""))

    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter("lines", lambda line: line.rlike(pattern)))

    def ends_with_ellipsis(line: Column) -> Column:
        trimmed = rtrim(line, lit(" \t\r"))
        return trimmed.endswith("...") | trimmed.endswith("…")

    repeated_positions = flatten(
        transform("repeats", lambda start: sequence(start, start + PHRASE_WORDS - 1))
    )
    word_chars = length("solid")
    line_chars = length(concat_ws("", "lines"))
    return {
        "n_words": size("words"),
        "word_chars": word_chars,
        "n_symbols": word_chars - length_without("[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": size(array_distinct(repeated_positions)),
        "n_letters": length_without(r"[^\p{L}\p{M}]"),
        "n_capitals": word_chars - length_without(r"\p{Lu}"),
        "n_lines": size("lines"),
        "line_chars": line_chars,
        "dup_line_chars": line_chars - length(concat_ws("", array_distinct("lines"))),
        "n_bullet_lines": count_matching_lines(r"\A\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": size(F.filter("lines", ends_with_ellipsis)),
        "n_insults": count_insults("text", insults),
    }


def _evaluate_rules(
    df: DataFrame, passthrough_col: str, insults: Sequence[str]
) -> DataFrame:
    """Return ``passthrough_col``, the metrics and ``failed_rules``. ``text`` must be non-null."""
    lines = F.filter(
        split("text", r"\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    df = _with_repeated_phrases(
        with_column_evaluated_once(df, "words", split_words(col("text")))
    )
    df = with_column_evaluated_once(
        with_column_evaluated_once(df, "lines", lines), "solid", concat_ws("", "words")
    )
    metrics = [
        value.cast("bigint").alias(name)
        for name, value in _build_metric_columns(insults).items()
    ]
    df = with_column_evaluated_once(df, "measured", struct(*metrics)).select(
        passthrough_col, "measured.*"
    )
    bitmask_expr = " | ".join(
        f"if({rule.fails_if}, {1 << rule.bit}L, 0L)" for rule in RULES.values()
    )
    return df.withColumn("failed_rules", expr(bitmask_expr))


def evaluate_quality_rules(
    docs: DataFrame, insults: Sequence[str] = INSULTS
) -> DataFrame:
    """Return ``doc_id``, the metrics and the ``failed_rules`` bitmask per row, duplicates included.

    Words are split on ASCII whitespace, and blank lines are not counted. ``n_dup_lines`` counts
    lines equal to an earlier one; ``n_repeat_words`` counts words in a three-word phrase that occurs
    more than once in the text. Texts are never truncated. A null or empty text has 0 for every
    metric and fails ``too_short``. Other columns are ignored, and empty input gives empty output.
    Abuse is detected only by the words in ``insults``; use ``learn_insults`` for other languages.
    """
    return _evaluate_rules(
        docs.select("doc_id", text_or_empty().alias("text")), "doc_id", insults
    )


def filter_by_policy(
    docs: DataFrame, version: int = DEFAULT_POLICY, insults: Sequence[str] = INSULTS
) -> DataFrame:
    """Return the rows that pass a policy, including duplicates, with all columns unchanged."""
    rule_results = _evaluate_rules(packed(docs, text=text_or_empty()), "row", insults)
    return rule_results.where(passes_policy(version)).select("row.*")


def compute_rule_ablation(
    rule_results: DataFrame, version: int = DEFAULT_POLICY
) -> DataFrame:
    """Measure the impact of disabling or enabling each rule individually under a policy.

    Returns ``rule``, whether it is ``enforced``, the number of documents that fail it
    (``n_failing``), and the document and word counts of those that fail no other enforced rule
    (``n_decided`` and ``words_decided``). Empty input gives zero counts.
    """
    enforced_mask = policy_mask(version)
    failed_rules = col("failed_rules")
    counts_by_mask = rule_results.groupBy(failed_rules).agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )

    def build_rule_stats(name: str, rule_mask: int) -> Column:
        fails_rule = failed_rules.bitwiseAND(rule_mask) != 0
        is_sole_failure = (
            failed_rules.bitwiseAND(enforced_mask | rule_mask) == rule_mask
        )
        return struct(
            lit(name).alias("rule"),
            lit(bool(enforced_mask & rule_mask)).alias("enforced"),
            zeroifnull(F.sum(when(fails_rule, col("docs")))).alias("n_failing"),
            zeroifnull(F.sum(when(is_sole_failure, col("docs")))).alias("n_decided"),
            zeroifnull(F.sum(when(is_sole_failure, col("words")))).alias(
                "words_decided"
            ),
        )

    rule_stats = array(
        *(build_rule_stats(name, 1 << rule.bit) for name, rule in RULES.items())
    )
    return counts_by_mask.agg(rule_stats.alias("effects")).select(inline("effects"))


def _load_corpus_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_corpus_table(spark, data_dir, "documents")
    return evaluate_quality_rules(docs, build_insult_lexicon(docs, data_dir))


def quality_verdicts(
    spark: SparkSession, data_dir: str, version: int = DEFAULT_POLICY
) -> DataFrame:
    """Return each document's rule results, whether it fails the base rules and whether it is kept."""
    rule_results = _load_corpus_rule_results(spark, data_dir)
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return rule_results.select(
        *leading_cols,
        (~passes_policy(BASE_POLICY)).alias("base_failed"),
        passes_policy(version).alias("kept"),
        *(name for name in rule_results.columns if name not in leading_cols),
    )


def quality_rule_ablation(
    spark: SparkSession, data_dir: str, version: int = DEFAULT_POLICY
) -> DataFrame:
    """Count the corpus documents and words affected by toggling each quality rule individually."""
    return compute_rule_ablation(_load_corpus_rule_results(spark, data_dir), version)
