"""Operators that turn a text corpus into training data for language models.

Operators take documents as ``(doc_id, text)`` and read other columns only where documented, so
extra columns never cause name collisions. Null texts are treated as empty, texts are never
truncated, and empty input gives empty output. ``queries`` runs each operator on a data directory.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
