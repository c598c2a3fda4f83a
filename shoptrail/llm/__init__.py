"""Prepare text corpora for language-model training: counting, filtering, deduplicating, mixing.

The operators take DataFrames with ``doc_id`` and ``text`` and ignore other columns, whatever their
names. Operators that return documents preserve the input columns exactly.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
