"""Starlift turns messy ticket-sales files into a star-schema warehouse and its KPIs, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in tasks by value, so executors don't need Starlift installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
