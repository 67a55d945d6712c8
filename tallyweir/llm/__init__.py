"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library imports this subpackage. Its executor-side functions are pickled by
value, so executors need NumPy, PyArrow, pandas, ``regex`` and ``xxhash``, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
