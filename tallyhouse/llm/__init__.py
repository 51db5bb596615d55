"""Operators that score, filter, mix and encode text for language model training.

They take and return DataFrames. Documents have an integer ``doc_id`` and a ``text``. ``jobs`` runs
each operator on an input directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
