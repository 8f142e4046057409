"""Operators that turn a web crawl into training data for language models.

Every operator takes DataFrames and returns a DataFrame. It reads only its documented columns, so
extra input columns never cause name collisions. Ids are 64-bit integers; rows with a null id are
ignored, and rows that share an id must be exact duplicates.

The rest of the library does not import this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
