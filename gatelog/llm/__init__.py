"""Preparation of text corpora for language-model training.

One module per operator.  Each operator takes DataFrames and returns a
DataFrame; the functions named ``*_report`` (or after the table they judge)
read a folder of Parquet tables and return the operator's result in columns
that are easy to compare: counts, digests and ids.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so that this package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
