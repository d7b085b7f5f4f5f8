"""Preparing text corpora for training language models: filtering, deduplication, mixing, tokens.

Every operator takes DataFrames and returns DataFrames. Functions that run inside tasks are
shipped with each job, so executors need numpy, pyarrow and the libraries an operator names,
but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
