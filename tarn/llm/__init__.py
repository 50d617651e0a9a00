"""Operators that turn a table of documents into training data for language models.

Each takes a DataFrame with ``doc_id`` (an integer) and ``text``. Unless documented otherwise, it returns one row per
input row, with all input columns plus its output columns. An output column replaces an input column of the same name;
no other name collisions can occur. Empty input produces an empty result with the same columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
