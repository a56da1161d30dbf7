"""Hourly air-quality forecasting on Spark: ingest, features, ridge models, evaluation."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few numeric routines that run inside tasks are serialized with them.
# Executors then need NumPy and Arrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
