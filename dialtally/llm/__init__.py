"""Text corpus preparation for LLM training: profiling, cleaning, deduplication and mixing.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. Profiling operators return
their own output columns and ignore extra input columns. Filters and transforms preserve every
input column, regardless of its name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
