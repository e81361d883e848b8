"""Operators that prepare text corpora for language-model training.

Each module is one operator on DataFrames of texts; ``queries`` applies them
to the tables ``documents``, ``labels`` and ``benchmark``.
"""

import sys

from pyspark import cloudpickle

# Tasks get this package's functions with the job, so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
