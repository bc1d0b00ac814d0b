"""Housing dashboard indicators computed from long-format survey estimates with PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few NumPy helpers used in tasks are serialized with them and this
# package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
