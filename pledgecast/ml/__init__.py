"""Features, models, tuning and model persistence, as ``pyspark.ml`` stages and pipelines."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers used by UDFs by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
