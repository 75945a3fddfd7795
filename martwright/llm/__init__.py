"""Operators that turn a raw corpus into training data for language models.

The rest of the library does not depend on this package. Its functions are pickled by value and shipped
with each task, so executors need NumPy, PyArrow and ``tokenizers`` installed, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
