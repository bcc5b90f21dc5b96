"""Predictive modelling and scan feature extraction on Spark DataFrames."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle helpers by value so that executors need numpy and pyarrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
