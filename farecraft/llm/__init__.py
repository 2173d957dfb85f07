"""Operators that prepare text corpora for training language models.

Each module holds one operator, and ``queries`` applies them to stored tables. Operators that add
columns preserve all input rows and columns, except that an output column overwrites an input column
with the same name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
