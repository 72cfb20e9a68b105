"""shoplens: online-shop data work (reports, pricing, stock, audits, change detection) on Spark DataFrames."""

import sys

__version__ = "0.1.0"

# Functions that run inside Python workers (mapInPandas scans) are shipped with the task by value,
# so executors need no installed copy of this package.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
