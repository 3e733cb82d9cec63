"""Spark jobs to consolidate a company register, tag it with business segments and publish it."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Serialize library code with each task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
