"""Operators that turn a raw text corpus into training data for language models.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. ``llm.queries`` applies
the operators to a folder of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
