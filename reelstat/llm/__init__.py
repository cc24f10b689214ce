"""Operators for preparing large text corpora: classify, filter, deduplicate, archive, pack.

Each module holds one operator with its own general interface. ``queries`` applies them to
a folder of Parquet tables (``documents``, ``labels``, ``pages``).
"""

import sys

from pyspark import cloudpickle

# Functions of this package run inside Python workers; ship them by value so executors need
# no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
