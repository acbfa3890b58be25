"""Operators that prepare text corpora for training language models.

Each module implements one operator, as a DataFrame transformation or a column function. ``queries`` applies
them to a directory of tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
