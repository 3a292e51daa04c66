"""Operators that turn crawled pages and documents into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
