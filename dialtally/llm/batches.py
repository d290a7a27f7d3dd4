"""Process Arrow batches of text within a task, in chunks of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Intermediate arrays are tens of times the chunk size, and are fastest when they fit in CPU cache.
CHUNK_BYTES = 2**19
# Each running task holds several off-heap copies of a batch, and Spark's default size is 64 MiB.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20

TextBatchFunction = Callable[[pa.Array], Sequence | pa.Array]


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``CHUNK_BYTES`` without splitting any text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = (np.flatnonzero(np.diff(end_offsets // CHUNK_BYTES)) + 1).tolist()
    for start, end in zip([0, *boundaries], [*boundaries, len(texts)]):
        yield texts[start:end]


def make_text_udf(
    factory: Callable[[], TextBatchFunction], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps an array of texts to one value per text.

    ``factory`` is called once per task to create that function; ``return_type`` is the SQL type of
    its values. Sets the session's Arrow batch size to ``BATCH_BYTES`` if it is not configured.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = factory()
        for texts in batches:
            yield pa.concat_arrays(
                [pa.array(func(chunk), arrow_type) for chunk in iter_chunks(texts)]
            )

    return arrow_udf(process_batches, spark_type)
