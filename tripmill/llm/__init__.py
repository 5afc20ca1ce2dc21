"""Operators that prepare a text corpus for training a language model.

Unless documented otherwise, operators read `doc_id` (an integer) and `text`, ignore all other columns regardless of
name, and treat null text as an empty string. IDs may be null or duplicated: each row is a separate document.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
