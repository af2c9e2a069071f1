"""Executor-side kernels that process bounded blocks of texts, vectors or fingerprints."""

import sys

from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
