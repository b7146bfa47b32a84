"""Preparation of text corpora for language-model training.

Each module is one operator on Spark DataFrames; ``queries`` applies them to the tables
``documents``, ``pages`` and ``benchmark``.
"""

import sys

from pyspark import cloudpickle

# Functions for Python workers travel with their code: executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
