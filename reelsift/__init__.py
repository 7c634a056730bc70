"""Typo-tolerant movie search and recommendations as Spark jobs over Parquet tables."""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy helpers by value so that this package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
