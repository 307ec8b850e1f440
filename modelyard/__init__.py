"""Spark jobs for recommenders, mail campaigns, forecasts, and text and image models."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
