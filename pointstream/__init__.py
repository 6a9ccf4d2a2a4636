"""pointstream: sensor time-series analytics as ordinary Spark DataFrame functions.

Points (measurement, tags, fields, time) are rows. Every operator is a function
from DataFrame to DataFrame built on Spark SQL, Structured Streaming and MLlib,
so the same chain runs over stored history or a live stream.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the package's own functions to Python workers by value, so Arrow and
# pandas steps run on executors that do not have pointstream installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
