"""Operators for preparing language-model training data.

Their task functions travel to the executors with the tasks, so executors need numpy and
pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
