"""Neural and linear regression models, trained and applied on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy task code by value, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
