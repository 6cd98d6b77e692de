"""Operators that turn a text corpus into training data for language models.

They take a DataFrame of documents with an integer `doc_id` and a `text` column. Extra columns never
collide with an operator's internal ones: reports omit them and filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
