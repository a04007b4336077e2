"""Operators that turn raw documents and chat logs into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed. This covers functions and
# classes but not modules, so code that runs in a task must import what it uses by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
