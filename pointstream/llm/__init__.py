"""Corpus operators for preparing text to train language models on.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out) and one report function of ``(spark, root)`` that applies it to
the whole table it is meant for.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with their code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
