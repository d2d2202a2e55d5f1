"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column; any other columns are left unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
