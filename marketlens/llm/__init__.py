"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns one; the functions in
``marketlens.llm.queries`` apply them to whole tables.  Python functions of this
subpackage travel to the executors by value, so workers need no copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
