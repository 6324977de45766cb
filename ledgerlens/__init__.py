"""Spark jobs for shop, stock, roster, database-catalog and request-log data."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle this package by value so it ships with each task and doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
