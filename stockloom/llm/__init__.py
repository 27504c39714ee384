"""Text corpus preparation for training: scans, filters, deduplication, decontamination, token counts and packing.

Unless documented otherwise, all operators handle edge cases the same way:

- Null text is treated as an empty string. Rows with a null id cannot be referenced and are dropped.
- Rows that share an id are separate documents. Each gets its own result, and identical rows count as duplicates.
- An empty table produces an empty result with the usual schema.
- Columns that an operator does not reference are never read, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
