"""Operators that prepare text corpora for training language models.

Document operators read the `doc_id` and `text` columns and follow these conventions:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
- Other input columns never affect the result. Operators that pass columns through overwrite any whose
  names collide with their output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
