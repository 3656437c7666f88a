"""Operators that prepare text corpora for training language models.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Other columns may have any name: an operator
that adds columns overwrites those with the same name and preserves the rest.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
