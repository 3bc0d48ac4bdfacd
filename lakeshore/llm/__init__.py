"""Operators that prepare text corpora for training language models.

Functions of this package that run inside tasks are pickled by value, so the
executors need numpy, pandas and the packages a module names, not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
