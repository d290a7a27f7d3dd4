"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row key words lines found result size count node root spans rules dropped template position "
    "place queue target n_words"
).split() + ["with.dot"]


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random words, with almost no overlap between different seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnopqrstuvwxyz", k=6)) for _ in range(num_words)
    ]


def apply_random_edits(words: Sequence[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random replacements, insertions or deletions."""
    rng = random.Random(seed)
    edited_words = list(words)
    for new_word in generate_words(-seed - 10**6, num_edits):
        index = rng.randrange(len(edited_words))
        edited_words[index : index + 1] = rng.choice(
            [[new_word], [new_word], [], [new_word, edited_words[index]]]
        )
    return edited_words


# Null, empty, blank, special-character and very long texts; a duplicate row, a duplicate ID and
# a null ID.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\n"),
    (4, "!?"),
    (5, "naïve 𝒳 漢字 \x00 \x1c\x85\xa0  İß\r\nend\n"),
    (6, " ".join(generate_words(6, 120_000))),
    (7, "x" * 700_000),
    (8, "the same row twice"),
    (8, "the same row twice"),
    (8, "another text under that id"),
    (None, "a text without an id"),
]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus extra columns with conflicting names."""
    docs = make_df(spark, "doc_id bigint, text string", rows)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine")))


def sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    arrow_table = pq.read_table(
        Path(data_dir, f"{table}.parquet"), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))
