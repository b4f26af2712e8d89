"""Process, audit and summarise recorded HTTP function traffic with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run in Python workers by value, so this package only needs to be
# installed on the machine that submits the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
