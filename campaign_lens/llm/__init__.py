"""Preparing text, web pages and vectors for language-model training.

Each module holds one operator over DataFrames and the job that runs it over an
extract folder. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers are sent along with the job, so the
# executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
