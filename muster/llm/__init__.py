"""Text corpus preparation for language-model training: filtering, deduplication, mixing and output formats."""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need its dependencies (NumPy, Arrow, etc.) but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
