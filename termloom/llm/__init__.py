"""Operators that prepare a text corpus for training language models.

Each operator is a DataFrame function in its own module. ``jobs`` applies them to the tables in a
data directory. The rest of termloom does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need termloom installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
