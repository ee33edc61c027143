"""Order and invoice analytics on Spark.

Functions of this package that run inside Spark tasks (pandas UDFs, the
per-task passes of ``mapInPandas`` and the stream state functions) are sent
to the Python workers by value, so workers need no copy of the package on
their path.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
