"""corvid: Spark-native curation and evaluation of image-classification catalogs.

The library works on a catalog of plain Parquet tables (assets, runs, features,
predictions, datasets, members, batch logs, ...).  Every operator is a
``DataFrame -> DataFrame`` function; the ``plans`` package wires catalog tables
to operators for whole jobs (ingest, labeling, curation, training, evaluation,
audit and export).
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]

import sys as _sys

# Functions that run in Python workers (Arrow batch decoders, per-item
# selectors) are shipped by value, so executors need not have this package
# installed.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
