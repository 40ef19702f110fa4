"""Operators that prepare a text corpus for training language models.

They filter, deduplicate, scan, score, mix, batch and encode documents. `queries` runs each of them
over a directory of input tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
