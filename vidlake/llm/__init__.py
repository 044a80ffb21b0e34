"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with the columns ``doc_id`` and ``text``, either of which may contain nulls or
duplicates. Other columns may have any names. Operators that return input columns pass them through
unchanged, except that documented output columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
