"""Operators that prepare text corpora for language-model training.

Functions of this package travel to the executors with their code, so a
cluster needs no copy of it on its workers.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
