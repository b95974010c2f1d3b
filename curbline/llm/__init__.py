"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. ``queries`` applies each operator to the
tables in a directory, and ``corpus_pipeline.py`` in the repository root chains five of them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
