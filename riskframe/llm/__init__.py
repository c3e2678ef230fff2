"""Operators that prepare text corpora for language-model training.

Unless documented otherwise, operators read only the ``doc_id`` (integer) and ``text`` columns, so
extra input columns never collide with internal ones. Null text is treated as empty, text is never
truncated, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
