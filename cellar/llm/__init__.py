"""Operators that prepare text corpora for training language models.

Each module holds one operator and the job that applies it to a folder of
tables.  Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so that executors need not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
