"""NumPy kernels that process bounded blocks of rows in the inner loops of Spark tasks."""

import sys

from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
