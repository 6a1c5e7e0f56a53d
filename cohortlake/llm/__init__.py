"""Operators that turn web pages and documents into training data for a language model.

All operators follow the same conventions:

- They read only their documented input columns. Other columns are ignored, regardless of name,
  unless listed in `keep`. A result column replaces a passthrough column with the same name.
- Null text is treated as an empty string, and texts are always processed in full.
- Every input row gets its own result, including duplicate rows and rows without an id. Empty
  input produces an empty result with the usual schema.
- Tables backing a result are stored under `folder`, which the caller owns. It defaults to
  `spark.checkpoint.dir`. All other intermediate tables are deleted.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
