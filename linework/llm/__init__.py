"""Operators for preparing text, page and vector tables as model training data."""

from pyspark import cloudpickle

import linework

# Functions sent to executors carry this package's code, so it need not be installed there.
cloudpickle.register_pickle_by_value(linework)
