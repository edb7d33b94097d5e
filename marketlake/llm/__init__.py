"""Operators that prepare text, web pages and embeddings as training data for language models.

Each module holds one operator; ``jobs`` applies them to stored tables. Functions that run inside
Spark tasks are shipped to the executors by value, so executors need the third-party libraries but
not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
