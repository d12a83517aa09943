"""A Spark data lake for a music service: loads staged JSON into a star schema, maintains it and builds reports."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle helpers by value with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
