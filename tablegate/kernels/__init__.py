"""NumPy and Arrow kernels that run on executors, on size-bounded batches partitioned by Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors need numpy and pyarrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
