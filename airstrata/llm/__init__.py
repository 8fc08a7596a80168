"""Operators that prepare text, web pages and embeddings for training language models.

They share these conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD.
- Empty input produces an empty result with the usual schema.
- Operators that score or flag rows append result columns to their input. An input column with the same name as a
  result column is overwritten; all others pass through, regardless of name.
- Intermediate results are written as Parquet to `spark.checkpoint.dir`, so a lost executor only loses running tasks.
- Python tasks process about 1 MB of text at a time. Longer documents are loaded whole but processed in windows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only its dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
