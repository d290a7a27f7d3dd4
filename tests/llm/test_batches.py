"""Test that texts are passed to Python in size-bounded chunks and that results preserve order."""

import pyarrow as pa

from dialtally.llm import batches
from tests.comparing import assert_same_rows


def test_chunks_preserve_whole_texts_and_order():
    texts = [None, "", "a" * 3 * batches.CHUNK_BYTES, *["b" * 1000] * 2000]
    chunks = [chunk.to_pylist() for chunk in batches.iter_chunks(pa.array(texts))]
    assert sum(chunks, []) == texts
    assert max(map(len, chunks)) <= batches.CHUNK_BYTES // 1000 + 2


def test_text_udf_buffer_size_is_bounded(spark):
    def measure_sizes(texts):
        return [
            (len(text), texts.get_total_buffer_size()) for text in texts.to_pylist()
        ]

    docs = spark.range(0, 300, 1, 1).selectExpr(
        "id", "repeat('x', 100000 + id) AS text"
    )
    sizes_udf = batches.make_text_udf(
        lambda: measure_sizes, "struct<length: int, held: bigint>"
    )
    rows = (
        docs.select("id", sizes_udf("text").alias("found"))
        .select("id", "found.*")
        .collect()
    )
    assert_same_rows([row[:2] for row in rows], [(n, 100_000 + n) for n in range(300)])
    assert max(row.held for row in rows) < 2 * batches.BATCH_BYTES
