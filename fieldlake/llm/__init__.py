"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented
otherwise, every operator follows these rules:

- All input rows are returned, including duplicates and rows with a null ID, with results added as
  columns. A result column replaces any input column of the same name; all others pass through.
- Null text is treated as an empty string, and text is never truncated.
- Empty input produces empty output.
- Results do not depend on row order or partitioning.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
