"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Python functions travel to the executors with their code, so this package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
