"""Preparation of text corpora for language-model training.

Functions that run in Python workers are sent to the executors by value, so
the package has to be installed where the job is started only.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
