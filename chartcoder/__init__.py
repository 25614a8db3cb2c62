"""Spark jobs that assign diagnosis and procedure codes to clinical notes, from raw files to evaluated models."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need NumPy and PyArrow installed, but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
