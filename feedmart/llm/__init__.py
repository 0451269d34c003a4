"""Operators that turn a raw corpus into training data for language models.

Unless documented otherwise, each operator treats null text as empty, treats duplicate rows as separate
documents, returns empty output for empty input, and overwrites any input column that has the same name as
one of its output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
