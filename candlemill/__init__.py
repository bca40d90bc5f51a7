"""Daily market data on Apache Spark: medallion tables, indicators, reports and a price direction model."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle UDFs and their helpers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
