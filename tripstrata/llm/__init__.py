"""Operators that prepare a text corpus for training language models.

A *document* is a row with an integer `doc_id` and a `text`. Operators pass all other columns
through unchanged, unless a column shares its name with an output column, which overwrites it.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need dependencies such as NumPy, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
