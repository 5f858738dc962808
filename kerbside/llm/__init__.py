"""Text preprocessing for language model training: extraction, scoring, filtering, deduplication and output.

The rest of the library doesn't depend on this package. See README.md in this directory for details.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
