"""Operators that prepare a text corpus for training language models.

`queries` applies each operator to its input table with production parameters. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
