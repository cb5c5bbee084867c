"""Operators that turn a corpus of documents into training data for language models.

Each takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- Null text is treated as empty, and texts are never truncated.
- A null ``doc_id`` sorts last. Rows with the same id but different text are distinct documents.
- Rows with the same id and text are treated as one document and all get the same result.
- Other columns pass through regardless of name or content, unless an output column of the same name overwrites them.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
