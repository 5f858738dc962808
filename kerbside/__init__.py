"""Apache Spark pipeline that loads ride data from landing files and a message topic into a star schema and reports."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python UDFs by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
