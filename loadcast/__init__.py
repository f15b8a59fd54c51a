"""Weather-driven electricity demand forecasting for many zones, on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers used in tasks by value, so this package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
