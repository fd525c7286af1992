"""Operators that prepare a text corpus for language model training.

Each module contains one operator or a shared helper. ``jobs`` applies the operators to a directory
of tables. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
