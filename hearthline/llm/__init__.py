"""Operators that turn a text corpus into training data for language models.

This package is pickled by value and shipped with each task, so executors only need its dependencies installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
