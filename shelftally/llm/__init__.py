"""Operators that prepare a text corpus for language model training.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column, and reads no
other columns unless documented. All operators follow these conventions:

* Null text is treated as an empty string, and texts are always processed in full.
* Empty input produces an empty result with the usual schema.
* A "per row" result has one row for each input row, including duplicates. Findings are joined back
  to rows on ``doc_id`` and ``text_hash``, so rows with duplicate or null ids do not inherit each
  other's findings.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value into task closures so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
