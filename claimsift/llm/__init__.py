"""Operators that turn raw text into training data for language models.

Inputs are DataFrames of documents with an integer ``doc_id`` column and a ``text`` column. Operators that
add columns preserve all rows and other columns, and overwrite any existing column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value so executors need only the third-party libraries, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
