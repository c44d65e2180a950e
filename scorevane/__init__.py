"""Spark jobs for analyzing which external factors drive a regional customer-satisfaction score."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so executors need numpy and
# pyarrow but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
