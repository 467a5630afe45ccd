"""Highway telemetry analytics on PySpark, in batch and Structured Streaming."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few NumPy kernels by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
