"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Tasks carry this package's code with them, so that executors need only the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
