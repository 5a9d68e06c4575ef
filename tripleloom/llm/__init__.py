"""Operators that turn web pages and raw documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- null text is treated as empty, and rows with a null ``doc_id`` are dropped;
- operators that compare texts treat rows with the same id as one document, using the longest text
  and never matching it against itself; other operators return a result for each row;
- other columns are never read, so their names cannot collide with an operator's own columns;
- empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
