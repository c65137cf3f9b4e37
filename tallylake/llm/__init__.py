"""Text corpus preparation for language model training: cleaning, deduplication and encoding.

Nothing else in the library depends on this package. Its executor-side code is pickled by value, so
executors need NumPy, pandas and PyArrow, but no installed copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
