"""Preparing text corpora for language-model training: deduplication, filtering, mixing and sharding."""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with their code, so workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
