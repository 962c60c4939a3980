"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them."""

import sys

from pyspark import cloudpickle

# Pickle Python worker code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
