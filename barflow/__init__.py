"""barflow: open-high-low-close-volume (OHLCV) bar capture and analysis on Spark.

The package validates provider quote documents, packs them into topic messages, decodes
and types the bars they carry, and computes per-symbol indicators (RSI, moving averages)
and the datasets behind price, candlestick, volume and momentum charts, in batch and in
Structured Streaming.  Every transform is a ``DataFrame -> DataFrame`` function built
from Spark SQL expressions; I/O takes its locations as arguments.  Importing the package
starts nothing.
"""

__all__ = ["schemas"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Python workers (pandas UDFs, grouped maps)
# are shipped by value, so executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
