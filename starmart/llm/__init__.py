"""Operators that prepare a text corpus for training a language model.

Documents are rows with a ``doc_id`` and a ``text``. Unless an operator states otherwise:

- Null text is treated as empty, and null ids sort last.
- Each input row produces one output row, and duplicate rows get identical results.
- Other columns are ignored regardless of their names.
- Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
