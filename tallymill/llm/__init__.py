"""Text corpus preparation for language model training: filtering, deduplication and mixing.

Operators select only the columns they need, so extra input columns cannot cause name collisions.
Row-level operators return one row per input row, including duplicates and rows with a null ID.
Null text is treated as an empty string, and text is never truncated.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
