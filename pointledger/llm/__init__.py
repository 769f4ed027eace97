"""Operators that prepare text corpora and their embeddings for training language models."""

from pyspark import cloudpickle

import pointledger

# Pickle the operators by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(pointledger)
