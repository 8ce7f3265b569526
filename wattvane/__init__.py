"""Spark jobs for analysing how weather drives electricity demand."""

import sys

from pyspark import cloudpickle

# Pickle by value the few functions that run in Python workers, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
