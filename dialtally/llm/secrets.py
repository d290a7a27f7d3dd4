"""Detect credentials using an inverted trigram index and only built-in Spark functions.

The index is built in a single pass, regardless of the number of rules. Each rule's regex is
compiled to a Boolean query over the postings and then run only on the documents that satisfy the
query. A rule with no required trigrams is run on every document.
"""

from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    arrays_zip,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from dialtally.llm.corpus import with_join_hint, read_corpus_table, text_or_empty
from dialtally.llm.trigram_queries import (
    MATCH_ALL,
    AllOf,
    Query,
    build_trigram_query,
    trigrams_in,
)
from dialtally.operators.columns import with_column_evaluated_once
from dialtally.sources.scratch import materialize


class SecretRule(NamedTuple):
    """A detection rule for one kind of secret, with a regex valid in both Java and Python.

    The pattern must not match the empty string. A match is reported only if its capture ``group``
    has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus publicly documented key and token formats.
RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s/@]{3,}@"),
)

# Chunk sizes for indexing texts and for computing prefix sums of match lengths.
_MAX_INDEXED_BYTES = 1024
_PREFIX_SUM_CHUNK_SIZE = 256


def build_trigram_index(
    docs: DataFrame, include_trigrams: Collection[str] | None = None
) -> DataFrame:
    """Return distinct (``trigram``, ``doc_id``) postings over each lowercased text's UTF-8 bytes.

    A full index can be stored and reused for future rules; ``include_trigrams`` restricts it to
    the given trigrams.
    """
    texts = docs.select("doc_id", lower("text").cast("binary").alias("lowered"))
    texts = with_column_evaluated_once(texts, "bytes", col("lowered")).where(
        length("bytes") >= 3
    )
    offsets = sequence(lit(1), length("bytes") - 2, lit(_MAX_INDEXED_BYTES))
    chunk = substring("bytes", col("offset"), _MAX_INDEXED_BYTES + 2)
    chunks = texts.withColumn("offset", explode(offsets)).withColumn("stretch", chunk)
    positions = chunks.withColumn(
        "at", explode(sequence(lit(1), length("stretch") - 2))
    )
    trigram = substring("stretch", col("at"), 3).cast("string")
    postings = positions.select(trigram.alias("trigram"), "doc_id")
    if include_trigrams is not None:
        postings = postings.where(col("trigram").isin(sorted(include_trigrams)))
    return postings.distinct()


def _query_to_predicate(query: Query) -> Column:
    if isinstance(query, str):
        return array_contains("trigrams", query)
    return reduce(
        and_ if isinstance(query, AllOf) else or_, map(_query_to_predicate, query.parts)
    )


def find_candidate_rules(index: DataFrame, queries: dict[int, Query]) -> DataFrame:
    """Return each candidate ``doc_id`` with the IDs of the ``rules`` whose query it satisfies.

    Postings are grouped by document rather than by trigram, so common trigrams do not cause skew.
    """
    query_trigrams = sorted(set().union(*map(trigrams_in, queries.values())))
    postings = index.where(col("trigram").isin(query_trigrams))
    doc_trigrams = postings.groupBy("doc_id").agg(
        collect_set("trigram").alias("trigrams")
    )
    rule_ids = array(
        *(
            when(_query_to_predicate(query), rule_id)
            for rule_id, query in queries.items()
        )
    )
    candidates = with_column_evaluated_once(
        doc_trigrams, "rules", array_compact(rule_ids.cast("array<int>"))
    )
    return candidates.where(size("rules") > 0).select("doc_id", "rules")


def _bind_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return get(transform(array(value), func), 0)


def _prefix_sums(steps: Column) -> Column:
    """Return an array's inclusive prefix sums, computed in chunks to keep long arrays cheap."""

    def sum_slice(values: Column, offset: Column, count: Column) -> Column:
        return aggregate(
            F.slice(values, offset + 1, count), lit(0), lambda acc, x: acc + x
        )

    def prefix_sum_at(i: Column, chunk_sums: Column) -> Column:
        full_chunks = (i / _PREFIX_SUM_CHUNK_SIZE).cast("int")
        remainder = i % _PREFIX_SUM_CHUNK_SIZE
        return sum_slice(chunk_sums, lit(0), full_chunks) + sum_slice(
            steps, i - remainder, remainder + 1
        )

    offsets = sequence(lit(0), size(steps), lit(_PREFIX_SUM_CHUNK_SIZE))
    return _bind_once(
        transform(
            offsets,
            lambda offset: sum_slice(steps, offset, lit(_PREFIX_SUM_CHUNK_SIZE)),
        ),
        lambda chunk_sums: transform(steps, lambda _, i: prefix_sum_at(i, chunk_sums)),
    )


def _match_lengths(rule: SecretRule) -> Column:
    """Return the lengths of each match in ``text``, its secret, and the preceding gap.

    The last element holds only the gap after the last match.
    """
    pattern = lit(rule.pattern)
    parts = {
        "gap": split("text", pattern),
        "size": regexp_extract_all("text", pattern, 0),
        "secret": regexp_extract_all("text", pattern, rule.group),
    }
    return arrays_zip(
        *(
            transform(texts, lambda t: length(t)).alias(name)
            for name, texts in parts.items()
        )
    )


def _verify_candidate(rule: SecretRule, rule_id: int, is_candidate: Column) -> Column:
    """Return the rule with its ``_match_lengths``, or null for a non-candidate or no match."""
    rule_matches = struct(
        lit(rule_id).alias("rule"),
        lit(rule.kind).alias("kind"),
        lit(rule.min_length).alias("min_length"),
        _match_lengths(rule).alias("matches"),
    )
    return when(is_candidate & col("text").rlike(rule.pattern), rule_matches)


def _compute_spans(found: Column) -> Column:
    """Convert a ``_verify_candidate`` result to spans via prefix sums of gap and match lengths."""

    def build_span(end: Column, match: Column) -> Column:
        start = end - match["size"]
        kind = found["kind"]
        rule = found["rule"]
        fields = (
            start.alias("start"),
            rule.alias("rule"),
            end.alias("end"),
            kind.alias("kind"),
        )
        return when(match["secret"] >= found["min_length"], struct(*fields))

    steps = transform(found["matches"], lambda match: match["gap"] + match["size"])
    return array_compact(
        zip_with(_bind_once(steps, _prefix_sums), found["matches"], build_span)
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of full rule matches for each row, including duplicates.

    A span has a ``start``, the index of its ``rule``, an exclusive ``end`` and a ``kind``. Offsets
    are zero-based and in code points. Spans are sorted by start, then by rule; each rule's matches
    are leftmost and non-overlapping. Texts are never truncated, and null or empty texts have no
    spans. Null or duplicate IDs only widen the candidate set. Other columns are ignored, and empty
    input gives empty output. ``index`` may be a stored ``build_trigram_index`` result for the same
    documents.
    """
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    indexed_queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    if index is None:
        index = build_trigram_index(
            docs, set().union(*map(trigrams_in, indexed_queries.values()))
        )
    join_key = struct("doc_id").alias("key")
    candidates = materialize(
        find_candidate_rules(index, indexed_queries).select(join_key, "rules")
    )
    texts = docs.select(join_key, text_or_empty().alias("text"))

    def is_candidate(rule_id: int) -> Column:
        has_rule = array_contains("rules", rule_id).eqNullSafe(True)
        return has_rule if rule_id in indexed_queries else lit(True)

    rule_matches = array(
        *(_verify_candidate(rule, i, is_candidate(i)) for i, rule in enumerate(rules))
    )
    spans = sort_array(flatten(transform(array_compact(rule_matches), _compute_spans)))
    joined = texts.join(with_join_hint(candidates), "key", "left")
    return with_column_evaluated_once(joined, "spans", spans).select(
        "key.doc_id", "spans"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans, with counts and a digest for the base rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
