"""Operators that turn a raw text corpus into training data for language models.

All operators process texts without truncation and return an empty result for empty input. Unreferenced
columns never affect an operator, and output columns overwrite existing columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions and models by value, so it does not need to be installed on the executors.
# Spark broadcasts the serialized payload once it exceeds one megabyte.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
