"""Prepare raw documents for training: filter, deduplicate, decontaminate and mix sources.

Each stage consumes the previous stage's output. Results are materialized as Parquet in shared
storage, so recomputation after an executor failure is limited to one stage's tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from dialtally.llm.corpus import read_corpus_table
from dialtally.llm.curriculum import assign_schedules, order_for_training
from dialtally.llm.decontamination import drop_contaminated
from dialtally.llm.insults import build_insult_lexicon
from dialtally.llm.line_templates import drop_recurring_lines
from dialtally.llm.near_duplicates import drop_near_duplicates
from dialtally.llm.quality import filter_by_policy
from dialtally.sources.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including null or empty text.

    If ``sf_dir`` has a ``labels`` table, it is used to extend the insult lexicon.
    """
    return filter_by_policy(docs, insults=build_insult_lexicon(docs, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines, drop documents left empty, and recompute ``n_chars``.

    A recurring line is kept in the first document containing it and in that document's duplicates.
    Otherwise, near-duplicates would be reduced to fragments that the next stage could not match.
    """
    cleaned = drop_recurring_lines(docs, keep_first=True)
    return cleaned.withColumn("n_chars", length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of exact or near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with null text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per scheduled use of a document, with ``pass_no`` and ``position``.

    Documents with no words are excluded.
    """
    return order_for_training(docs, assign_schedules(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Extra columns are preserved, and empty input produces empty output.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
