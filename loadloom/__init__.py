"""Spark jobs that prepare, train and publish load forecasts for many time series at once."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers used inside tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
